"""The clinic network's input tables, each a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from auscult.schema import CATEGORY_MAX_CODES, FIELD_TYPES
from auscult.tuning import PARSE_TASKS

_TYPED_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
_INTAKE_FIELDS_DDL = ", ".join(
    f"{name} {'STRING' if name in CATEGORY_MAX_CODES else data_type}"
    for name, data_type in FIELD_TYPES.items()
)

# Timestamps are UTC stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
SCHEMAS = {
    "training_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "replay_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "exam_records": f"""
        record_id BIGINT, patient_id BIGINT, clinic_id BIGINT,
        examined_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, {_TYPED_FIELDS_DDL}""",
    "intake_forms": f"""
        form_id BIGINT, clinic_id BIGINT, written_at TIMESTAMP_NTZ,
        {_INTAKE_FIELDS_DDL}, remarks STRING""",
    "topic_messages": """
        message_id BIGINT, exam_id BIGINT, patient_id BIGINT, clinic_id BIGINT,
        sent_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, value BINARY""",
    "outcome_reports": """
        report_id BIGINT, exam_id BIGINT, label BIGINT,
        reported_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    "score_log": """
        record_id BIGINT, model_name STRING, clinic_id BIGINT,
        scored_at TIMESTAMP_NTZ, label BIGINT, score DOUBLE""",
    "clinics": "clinic_id BIGINT, clinic_name STRING, region_name STRING",
    "saved_models": """
        model_name STRING, kind STRING,
        code_widths ARRAY<STRUCT<field: STRING, width: INT>>,
        ranges ARRAY<STRUCT<field: STRING, lo: DOUBLE, hi: DOUBLE>>,
        weights ARRAY<DOUBLE>, intercept DOUBLE,
        nodes ARRAY<STRUCT<tree: INT, node: INT, slot: INT, threshold: DOUBLE,
                           left_node: INT, right_node: INT, share: DOUBLE>>,
        layers ARRAY<STRUCT<weights: ARRAY<ARRAY<DOUBLE>>, biases: ARRAY<DOUBLE>>>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning to ``spark.auscult.parseTasks`` partitions if set."""
    df = load_table(spark, data_dir, name)
    num_partitions = PARSE_TASKS.of(spark)
    return df.repartition(num_partitions) if num_partitions else df
