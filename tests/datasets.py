"""Build test variants of the input tables. All values added here are synthetic."""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from auscult.schema import CATEGORY_MAX_CODES, FIELDS
from auscult.sources.catalog import SCHEMAS, table_path
from auscult.tuning import (
    BATCH_BYTES_PER_TASK,
    BROADCAST_BYTES,
    TASKS_PER_SKETCH,
    MAX_SINGLE_PARTITION_ROWS,
)

SAMPLE_EXAM = dict(zip(FIELDS, (50, 1, 2, 120, 210, 0, 1, 155, 0, 0.7, 2, 0, 2, 1)))
CSV_HEADER = ",".join(FIELDS)

# Force small inputs through the large-data paths for partitioning, salting, batching and fitting.
LOW_LIMITS_CONFIG = {
    MAX_SINGLE_PARTITION_ROWS.setting: "20",
    BROADCAST_BYTES.setting: "0",
    TASKS_PER_SKETCH.setting: "3",
    BATCH_BYTES_PER_TASK.setting: "8192",
}


def make_message(**overrides) -> bytes:
    """Serialize the sample exam as a well-formed JSON message, with optional field overrides."""
    return json.dumps(
        {name: str(value) for name, value in (SAMPLE_EXAM | overrides).items()}
    ).encode()


def make_csv_line(**overrides) -> str:
    return ",".join(str(value) for value in (SAMPLE_EXAM | overrides).values())


def create_truncated_dataset(source_dir, output_dir, rows: int) -> str:
    """Copy the first ``rows`` rows of each table. The model store is copied in full."""
    for table_name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, table_name))
        output_table = table if table_name == "saved_models" else table.slice(0, rows)
        pq.write_table(output_table, table_path(output_dir, table_name))
    return str(output_dir)


def create_adversarial_dataset(source_dir, output_dir) -> str:
    """Copy the tables with shuffled rows, edge-case values and hot keys on a third of the rows."""
    corruptors = {
        "training_lines": _corrupt_lines,
        "replay_lines": _corrupt_lines,
        "exam_records": _corrupt_exams,
        "intake_forms": _corrupt_forms,
        "topic_messages": _corrupt_messages,
        "outcome_reports": _corrupt_reports,
        "score_log": _corrupt_scores,
    }
    for table_name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, table_name))
        rng = random.Random(table_name)
        rows = table.to_pylist()
        if table_name in corruptors:
            corruptors[table_name](rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(output_dir, table_name)
        )
    return str(output_dir)


def _corrupt_lines(rows, chance):
    lines_by_file = {
        -1: {2: make_csv_line(), 3: make_csv_line(age=61)},
        2: {1: CSV_HEADER, 7: make_csv_line(), 10**12: make_csv_line(chol=" +300 ")},
        3: {1: "\N{BYTE ORDER MARK}" + CSV_HEADER, 2: make_csv_line()},
        4: {
            1: CSV_HEADER + ",age,,note",
            2: make_csv_line(),
            3: make_csv_line() + ',70,x,"a ""b"", c",extra',
        },
        5: {
            1: "",
            2: make_csv_line(),
            3: "\t",
            4: ",",
            5: make_csv_line(age="\t50"),
            6: make_csv_line() + "\r",
        },
        6: {
            1: CSV_HEADER,
            2: make_csv_line(oldpeak="1d"),
            3: make_csv_line(oldpeak=".5e1"),
            4: make_csv_line(age=2**63),
        },
    }
    for file_id, lines in lines_by_file.items():
        rows += [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in lines.items()
        ]


def _corrupt_exams(rows, chance):
    for row in rows:
        if chance.random() < 1 / 3:
            row["clinic_id"] = rows[0]["clinic_id"]
        if chance.random() < 1 / 3:
            row.update(SAMPLE_EXAM, output=chance.choice([0, 1]))
        for column in ("patient_id", "clinic_id", "examined_at", *FIELDS):
            if chance.random() < 0.01:
                row[column] = None
        if row["caa"] == 4:
            row["caa"] = 3
    for row, oldpeak in zip(rows, (float("-inf"), float("nan"), -0.0, 1e-300)):
        row.update(oldpeak=oldpeak, age=-7)


def _corrupt_forms(rows, chance):
    edge_case_categories = [
        "\tmale",
        "Ünïcode ",
        "😀",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "it's",
        "${env:HOME}",
        "a  b",
        "\N{NO-BREAK SPACE}",
    ]
    for form_id, category in enumerate(edge_case_categories):
        rows.append(
            rows[0]
            | dict.fromkeys(CATEGORY_MAX_CODES, category)
            | {"form_id": form_id, "output": 1}
        )
    for row in rows:
        row.update(fbs=None, chol=None, trtbps=120)
    rows += [rows[1]] * (len(rows) // 2)


def _corrupt_messages(rows, chance):
    payloads = [
        make_message() + b" x",
        make_message() * 2,
        b"[" + make_message() + b"]",
        b"{}",
        b"null",
        b" ",
        None,
    ]
    payloads += [
        make_message().replace(b'"', b"'"),
        make_message(note="x").replace(b'x"}', b'\xff"}'),
    ]
    payloads += [
        make_message(age="\t50"),
        make_message(oldpeak="inf"),
        make_message(output=7),
        b"\n" + make_message(),
    ]
    for row, payload in zip(rows, payloads):
        row["value"] = payload
    for row in rows:
        for column in ("patient_id", "exam_id", "clinic_id"):
            row[column] = chance.choices([row[column], 1, None], [6, 3, 1])[0]
        if chance.random() < 0.2:
            row["sent_at"] = chance.choice(
                [None, rows[0]["received_at"] + timedelta(days=400)]
            )


def _corrupt_reports(rows, chance):
    rows[:] = {row["report_id"]: row for row in rows}.values()
    for row in rows[:12]:
        row.update(
            exam_id=1, reported_at=chance.choice([None, rows[20]["reported_at"]])
        )
    rows += [rows[30]] * (len(rows) // 2)


def _corrupt_scores(rows, chance):
    scores_by_model = {
        "unusable": [(1, 7.0), (None, 0.5), (0, float("nan"))],
        "Constant": [(label, 0.25) for label in (0, 1, 1, 0, 1) * 7],
        "crowded": [
            (chance.randrange(2), 0.5 + chance.randrange(99) * 2**-53)
            for _ in range(300)
        ],
        "separated": [(0, -0.0), (0, 0.0), (0, 0.29), (1, 0.57), (1, 1.0)],
        "healthy ": [(0, 0.1), (0, 0.7)],
    }
    for model_name, labelled_scores in scores_by_model.items():
        for row, (label, score) in zip(rows, labelled_scores):
            record_id = row["record_id"] if model_name == "separated" else -len(rows)
            rows.append(
                row
                | {
                    "model_name": model_name,
                    "record_id": record_id,
                    "label": label,
                    "score": score,
                }
            )
    rows[:] = {(row["model_name"], row["record_id"]): row for row in rows}.values()
    duplicate_row = next(
        row for row in rows if row["label"] == 1 and 0.3 < (row["score"] or 0) < 0.7
    )
    rows += [duplicate_row] * (len(rows) // 2)
