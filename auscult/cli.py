"""Command-line interface. Run with ``python -m auscult <command>`` or via ``spark-submit``."""

import dataclasses
import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from auscult.jobs.forms import score_forms, train_on_forms
from auscult.jobs.labels import merge_reports, store_message_labels
from auscult.jobs.loading import CSV_MESSAGE_SCHEMA, export_csv, load_csv, publish_csv
from auscult.jobs.migration import migrate_model
from auscult.jobs.portable import train_portable
from auscult.jobs.preparation import prepare_forms
from auscult.jobs.scoring import merge_predictions, report_models, score_table
from auscult.jobs.selection import (
    challenge_model,
    select_model,
    tune_forest,
    tune_logistic,
)
from auscult.jobs.training import train_and_serve, train_from_csv
from auscult.models.store import load_model
from auscult.models.training import MODEL_SPECS, MissingLabel, Recipe
from auscult.operators.records import trainable, filter_valid, with_label
from auscult.operators.splitting import SEED, TRAIN_PERCENT
from auscult.plans import (
    evaluation,
    ingestion,
    monitoring,
    preparation,
    scoring,
    streams,
    training,
)
from auscult.schema import TARGET
from auscult.sources.catalog import SCHEMAS
from auscult.sources.stored import StoredTable, read_table, replace_table
from auscult.sources.topics import EXAM_MESSAGE_SCHEMA, open_topic
from auscult.streaming import monitors, outcomes, patients, retraining
from auscult.streaming.runner import StreamOptions
from auscult.streaming.scoring import (
    print_scores,
    score_csv_folder,
    score_each_exam_once,
    score_topic,
)
from auscult.tuning import session_builder

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingestion,
        preparation,
        training,
        scoring,
        evaluation,
        monitoring,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

_TRACKING_JOBS = {
    "first-scores": score_each_exam_once,
    "latest-risk": patients.track_latest_risk,
    "alerts": patients.raise_risk_alerts,
    "daily-risk": monitors.track_daily_risk,
    "confusion": monitors.track_confusion,
    "feed-health": monitors.track_feed_health,
    "shadows": monitors.track_shadow_models,
    "outcomes": outcomes.match_outcomes,
    "retraining": retraining.score_and_retrain,
}
_SELECTION_JOBS = {
    "kind": select_model,
    "forest": tune_forest,
    "strength": tune_logistic,
    "challenger": challenge_model,
}
_ENVELOPE_SCHEMAS = {"csv": CSV_MESSAGE_SCHEMA, "exam": EXAM_MESSAGE_SCHEMA}

_PATH_ARGUMENTS = {
    "csv": "folder of headed CSV files, or one such file",
    "held_back": "folder of the CSV files to publish and score",
    "records": "Parquet table of typed exam records",
    "forms": "Parquet table of hand-typed intake forms",
    "reports": "Parquet table with one delivery of diagnoses",
    "topic": "a folder, or kafka://host:port/name",
    "model": "model folder",
    "mllib": "folder of a saved MLlib PipelineModel",
    "output": "folder for the job's tables and checkpoint",
    "data": "folder that holds the input tables",
}
_SETTING_ARGUMENTS = {
    "strength": {"type": float, "help": "L2 strength of a logistic model"},
    "max_iterations": {"type": int, "help": "for a logistic model or perceptron"},
    "trees": {"type": int, "help": "size of a forest"},
    "max_depth": {"type": int, "help": "depth of a forest"},
    "hidden": {
        "type": int,
        "nargs": "+",
        "help": "units in a perceptron's hidden layers",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder("auscult").getOrCreate()
    try:
        args.run(spark, args)
    except (AnalysisException, FileNotFoundError, MissingLabel) as exc:
        raise SystemExit(f"auscult {args.command}: {exc}") from exc


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a typed table."""
    print(f"{load_csv(spark, args.csv, args.output).count()} records in {args.output}")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table of records to train and test CSV folders."""
    records = read_table(spark, args.records).withColumnRenamed("label", TARGET)
    export_csv(records, args.key, args.output).groupBy("split").count().show()


def _prepare_forms(spark: SparkSession, args: Namespace) -> None:
    """Preprocess raw intake forms into a training table."""
    prepared_df = prepare_forms(
        with_label(read_table(spark, args.forms)), "form_id", args.output
    )
    print(f"{prepared_df.count()} forms in {args.output}/prepared")


def _merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Upsert diagnoses into the label table, initializing it from the topic on the first run."""
    if not StoredTable(spark, args.output).exists():
        store_message_labels(open_topic(args.topic).read(spark), args.output)
    merge_reports(read_table(spark, args.reports), args.output).groupBy(
        "source"
    ).count().show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on CSV files, then evaluate and save it."""
    paths = args.csv, args.model, args.output
    train_from_csv(
        spark,
        *paths,
        _build_recipe(args),
        portable=args.portable,
        **_get_split_options(args),
    )


def _train_records(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a table of records and save it in native MLlib format."""
    train_portable(
        _read_labelled_records(spark, args),
        args.key,
        MODEL_SPECS[args.kind],
        args.model,
        args.output,
    )


def _train_forms(spark: SparkSession, args: Namespace) -> None:
    """Train a model on raw intake forms, then evaluate and save it."""
    train_on_forms(
        with_label(read_table(spark, args.forms)), "form_id", args.model, args.output
    )


def _score_forms(spark: SparkSession, args: Namespace) -> None:
    """Score raw intake forms with a model trained on forms."""
    scores_df = score_forms(
        read_table(spark, args.forms), args.model, args.output, ["form_id"]
    )
    scores_df.groupBy("prediction").count().show()


def _choose(spark: SparkSession, args: Namespace) -> None:
    """Compare model types or hyperparameters on a table of records and save the best model."""
    records = trainable(_read_labelled_records(spark, args))
    _SELECTION_JOBS[args.name](records, args.key, args.model, args.output).show()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Evaluate saved models on the train and test splits of a table of records."""
    models = [load_model(spark, folder) for folder in args.models]
    report_models(
        trainable(_read_labelled_records(spark, args)), models, args.key, args.output
    ).show()


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a saved MLlib model after verifying score parity on a table of records."""
    scores_df = migrate_model(
        _read_labelled_records(spark, args),
        args.key,
        args.mllib,
        args.model,
        args.output,
    )
    print(f"{scores_df.count()} scores are unchanged; the model is in {args.model}")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV rows to a topic as JSON messages."""
    publish_csv(spark, args.csv, open_topic(args.topic, CSV_MESSAGE_SCHEMA))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of records with a saved model."""
    records = _read_labelled_records(spark, args)
    _show_status_counts(
        score_table(records, args.model, args.output, args.keep or records.columns)
    )


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore a table, upserting only new records and changed predictions."""
    model = load_model(spark, args.model)
    records = filter_valid(_read_labelled_records(spark, args), model.layout.features)
    merge_predictions(records, model, args.key, args.output).groupBy(
        "action"
    ).count().show()


def _score_topic(spark: SparkSession, args: Namespace) -> None:
    """Score messages from a topic with a saved model."""
    topic = open_topic(args.topic, _ENVELOPE_SCHEMAS[args.envelope])
    options = StreamOptions(args.every)
    if args.console:
        print_scores(spark, topic, args.model, args.output, options)
    else:
        _show_status_counts(score_topic(spark, topic, args.model, args.output, options))


def _score_folder(spark: SparkSession, args: Namespace) -> None:
    """Score the CSV files that have landed in a folder since the last run."""
    options = StreamOptions(args.every)
    _show_status_counts(
        score_csv_folder(spark, args.csv, args.model, args.output, options)
    )


def _track(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a topic of exam messages."""
    job = _TRACKING_JOBS[args.name]
    reports_topic = args.reports and open_topic(
        args.reports, SCHEMAS["outcome_reports"]
    )
    optional_args = {
        "model_folder": ("--model", args.model),
        "shadow_folders": ("--shadows", args.shadows),
        "reports_topic": ("--reports", reports_topic),
    }
    job_kwargs = {}
    for name in optional_args.keys() & inspect.signature(job).parameters:
        flag, job_kwargs[name] = optional_args[name]
        if not job_kwargs[name]:
            raise SystemExit(f"auscult track: {args.name} needs {flag}")
    if args.max_lateness:
        if job is not outcomes.match_outcomes:
            raise SystemExit(f"auscult track: {args.name} has no --max-lateness")
        job_kwargs["max_lateness"] = args.max_lateness
    options = StreamOptions(args.every)
    job(
        spark, open_topic(args.topic), output=args.output, options=options, **job_kwargs
    ).show()


def _train_and_serve(spark: SparkSession, args: Namespace) -> None:
    """Train a model, publish the holdout files and score the resulting stream."""
    job_args = (
        args.csv,
        args.held_back,
        open_topic(args.topic, CSV_MESSAGE_SCHEMA),
        args.model,
        args.output,
    )
    _show_status_counts(
        train_and_serve(
            spark, *job_args, _build_recipe(args), **_get_split_options(args)
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    (replace_table(result_df, args.output) if args.output else result_df).show(
        truncate=40
    )


def _read_labelled_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return with_label(read_table(spark, args.records))


def _show_status_counts(validated_df: DataFrame) -> None:
    counts_df = validated_df.groupBy("status", "reason").count()
    counts_df.orderBy("status", "reason").show(truncate=False)


def _get_split_options(args: Namespace) -> dict[str, float]:
    return {"train_percent": args.train_percent, "seed": args.seed}


def _build_recipe(args: Namespace) -> Recipe:
    spec = MODEL_SPECS[args.kind]
    supported = {field.name for field in dataclasses.fields(spec.settings)}
    overrides = {
        name: value
        for name in _SETTING_ARGUMENTS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(set(overrides) - supported):
        raise SystemExit(f"{spec.name} has no setting {', '.join(unsupported)}")
    if "seed" in supported:
        overrides["seed"] = args.seed
    return dataclasses.replace(
        spec, settings=dataclasses.replace(spec.settings, **overrides)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="auscult", description="Cardiac risk models on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                _to_cli_flag(path_arg), required=True, help=_PATH_ARGUMENTS[path_arg]
            )
        return subparser

    common_args = "model", "output"
    add_command("load", _load, "csv", "output")
    export_cmd = add_command("export", _export, "records", "output")
    add_command("prepare-forms", _prepare_forms, "forms", "output")
    add_command("merge-labels", _merge_labels, "topic", "reports", "output")
    train_cmd = add_command("train", _train, "csv", *common_args)
    train_records_cmd = add_command(
        "train-records", _train_records, "records", *common_args
    )
    add_command("train-forms", _train_forms, "forms", *common_args)
    add_command("score-forms", _score_forms, "forms", *common_args)
    choose_cmd = _add_function_choices(
        add_command("choose", _choose, "records", *common_args), _SELECTION_JOBS
    )
    report_cmd = add_command("report", _report, "records", "output")
    migrate_cmd = add_command("migrate", _migrate, "records", "mllib", *common_args)
    add_command("publish", _publish, "csv", "topic")
    score_cmd = add_command("score", _score, "records", *common_args)
    rescore_cmd = add_command("rescore", _rescore, "records", *common_args)
    score_topic_cmd = add_command("score-topic", _score_topic, "topic", *common_args)
    score_folder_cmd = add_command("score-folder", _score_folder, "csv", *common_args)
    track_cmd = _add_function_choices(
        add_command("track", _track, "topic", "output"), _TRACKING_JOBS
    )
    train_and_serve_cmd = add_command(
        "train-and-serve", _train_and_serve, "csv", "held_back", "topic", *common_args
    )
    query_cmd = _add_function_choices(add_command("query", _query, "data"), QUERIES)

    for cmd in (train_cmd, train_records_cmd, train_and_serve_cmd):
        cmd.add_argument("--kind", choices=MODEL_SPECS, default="logistic_full")
    for cmd in (train_cmd, train_and_serve_cmd):
        cmd.add_argument("--train-percent", type=float, default=TRAIN_PERCENT)
        cmd.add_argument("--seed", type=int, default=SEED)
        for name, kwargs in _SETTING_ARGUMENTS.items():
            cmd.add_argument(_to_cli_flag(name), **kwargs)
    for keyed_cmd in (
        export_cmd,
        train_records_cmd,
        choose_cmd,
        report_cmd,
        migrate_cmd,
        rescore_cmd,
    ):
        keyed_cmd.add_argument(
            "--key", default="record_id", help="column that identifies a record"
        )
    for streaming_cmd in (score_topic_cmd, score_folder_cmd, track_cmd):
        streaming_cmd.add_argument(
            "--every", help="keep running, with a batch this often: '10 seconds'"
        )
    train_cmd.add_argument(
        "--portable", action="store_true", help="save in Spark's own format"
    )
    report_cmd.add_argument(
        "--models", nargs="+", required=True, help="folders of the models"
    )
    score_cmd.add_argument(
        "--keep", nargs="+", help="columns to store beside the score; default all"
    )
    score_topic_cmd.add_argument(
        "--envelope", choices=_ENVELOPE_SCHEMAS, default="csv", help="a message's ids"
    )
    score_topic_cmd.add_argument(
        "--console", action="store_true", help="print predictions and store none"
    )
    track_cmd.add_argument("--model", help="folder of the serving model")
    track_cmd.add_argument(
        "--shadows", nargs="+", help="folders of the models to run beside it"
    )
    track_cmd.add_argument("--reports", help="topic of the diagnoses")
    track_cmd.add_argument(
        "--max-lateness", help="forget exams and diagnoses after, say, '90 days'"
    )
    query_cmd.add_argument(
        "--output", help="store the whole result as a table in this folder"
    )
    return parser


def _add_function_choices(
    parser: ArgumentParser, registry: Mapping[str, Callable]
) -> ArgumentParser:
    """Add a positional argument that selects a function, and describe each choice in the help."""
    parser.add_argument(
        "name", choices=registry, metavar="NAME", help="one of those below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    summaries = {
        name: inspect.getdoc(func).splitlines()[0] for name, func in registry.items()
    }
    help_text = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    parser.epilog = help_text.replace("``", "'")
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
