"""The command line: one sub-command per job, each taking the paths that it reads and writes."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from wearcast import defaults, schema
from wearcast.models.forest import ForestSettings
from wearcast.plans import (
    baselines,
    channels,
    fleet,
    forest,
    histories,
    scoring,
    uploads,
)
from wearcast.reports import reports
from wearcast.session import build_session
from wearcast.sources.datasets import read_dataset
from wearcast.sources.saved_models import DamagedModelError, load_model
from wearcast.sources.store import Table
from wearcast.sources.upload_files import read_upload_stream
from wearcast.streaming import monitoring
from wearcast.streaming import scoring as live
from wearcast.streaming.feeds import read_parquet_stream
from wearcast.streaming.sinks import StreamJob

log = logging.getLogger("wearcast")

_SCORING_STREAMS = {
    "scores": live.score_feed,
    "health": monitoring.track_health,
    "alerts": monitoring.raise_alerts,
    "bands": monitoring.count_bands,
}


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the forest on run-to-failure histories and save it."""
    forest.run_training(
        spark, args.data, args.model, _build_forest_settings(args), args.all_columns
    )


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train the forest again with the engines that failed in service, and replace the saved one."""
    forest.run_retraining(
        spark,
        args.data,
        args.readings,
        args.reports,
        args.model,
        _build_forest_settings(args),
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Choose the forest's size, depth and leaf size by cross-validation, and save the winner."""
    search = {
        name: value
        for name in ("sizes", "depths", "leaf_sizes", "folds")
        if (value := getattr(args, name))
    }
    forest.run_tuning(spark, args.data, args.model, **search).show(100)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare the logistic and the linear baseline on held-out engines."""
    baselines.run_comparison(spark, args.data, args.horizon, args.cap).show()


def evaluate_engines(spark: SparkSession, args: Namespace) -> None:
    """Fit the linear baseline and store its error on every engine."""
    Table(spark, args.output).replace(baselines.run_engine_evaluation(spark, args.data))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load histories of either naming dialect into one typed table."""
    histories.run_ingestion(spark, dict(args.source), args.output)


def label(spark: SparkSession, args: Namespace) -> None:
    """Store histories with the remaining life of each reading."""
    Table(spark, args.output).replace(
        histories.run_labelling(spark, args.data, args.cap)
    )


def split(spark: SparkSession, args: Namespace) -> None:
    """Split histories by whole engines into OUTPUT/train and OUTPUT/test."""
    for side, rows in zip(
        ("train", "test"),
        baselines.run_split(spark, args.data, args.test_share, args.seed),
    ):
        Table(spark, f"{args.output}/{side}").replace(rows)


def browse(spark: SparkSession, args: Namespace) -> None:
    """Answer browse requests into OUTPUT/answers and OUTPUT/unanswered."""
    for part, rows in (
        histories.run_browsing(spark, args.requests, args.data, args.model)
        ._asdict()
        .items()
    ):
        Table(spark, f"{args.output}/{part}").replace(rows)


def score_uploads(spark: SparkSession, args: Namespace) -> None:
    """Score CSV files into OUTPUT/exports and OUTPUT/scores; account for them in OUTPUT/manifest."""
    records = uploads.run_upload_scoring(spark, args.input, args.model, args.output)
    Table(spark, f"{args.output}/scores").replace(records)


def export_folder(spark: SparkSession, args: Namespace) -> None:
    """Score a folder of CSV files, export each under its own name, and print the folder that holds the exports."""
    print(uploads.run_folder_export(spark, args.input, args.model, args.output).folder)


def fill_outages(spark: SparkSession, args: Namespace) -> None:
    """Store service readings with each missing feature bridged by the engine's last known value."""
    scoring.run_outage_filling(spark, args.input, args.output)


def score_scenarios(spark: SparkSession, args: Namespace) -> None:
    """Score what-if readings; features that are left out count as normal."""
    Table(spark, args.output).replace(
        scoring.run_scenario_scoring(spark, args.input, args.model)
    )


def score_raw(spark: SparkSession, args: Namespace) -> None:
    """Score readings in physical units, by the scale saved at SCALE; the first run fits it."""
    Table(spark, args.output).replace(
        scoring.run_raw_scoring(spark, args.input, args.scale, args.model)
    )


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Score all service readings anew, replacing the stored scores."""
    scoring.run_rescoring(spark, args.input, args.model, args.output)


def merge_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge new, late and corrected readings into OUTPUT/scores; keep keyless ones in OUTPUT/quarantine."""
    scoring.run_score_merge(spark, args.input, args.model, args.output)


def fleet_health(spark: SparkSession, args: Namespace) -> None:
    """Store each engine's latest estimate and maintenance band."""
    fleet.run_fleet_report(spark, args.input, args.model, args.output)


def wear_index(spark: SparkSession, args: Namespace) -> None:
    """Learn one index of wear from all sensors and store it for each reading."""
    channels.run_wear_index(spark, args.data, args.output).show()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that land in INPUT: CSV for uploads, else Parquet."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _build_stream_job(spark, args).start(**trigger).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a folder of the standard tables; store it, or show its first rows."""
    rows = reports()[args.name](spark, args.data_dir)
    if args.output:
        Table(spark, args.output).replace(rows)
    else:
        rows.show()


def show(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a stored table."""
    read_dataset(spark, args.table).show(args.rows)


def build_parser() -> ArgumentParser:
    """The parser for all sub-commands."""
    parser = ArgumentParser(
        prog="wearcast", description="Predictive maintenance for engine fleets."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *paths: str, scorer: bool = False) -> ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=inspect.getdoc(job),
            description=job.__doc__,
        )
        sub.set_defaults(run=job)
        for path in paths:
            sub.add_argument(path, metavar=path.upper())
        if scorer:
            sub.add_argument(
                "--model",
                help="where the forest is saved; without one the heuristic scores",
            )
        return sub

    training = command(train, "data", "model")
    training.add_argument(
        "--all-columns",
        action="store_true",
        help="also learn from columns that are no channels",
    )
    for sub in (training, command(retrain, "data", "readings", "reports", "model")):
        for setting in fields(ForestSettings):
            sub.add_argument(
                f"--{setting.name.replace('_', '-')}", type=int, default=setting.default
            )

    sub = command(tune, "data", "model")
    for option in ("--sizes", "--depths", "--leaf-sizes"):
        sub.add_argument(option, type=int, nargs="+")
    sub.add_argument("--folds", type=int)

    sub = command(compare, "data")
    sub.add_argument("--horizon", type=int, default=defaults.HORIZON)
    sub.add_argument("--cap", type=int, default=defaults.RUL_CAP)

    sub = command(ingest, "output")
    sub.add_argument(
        "--source", nargs=2, metavar=("NAME", "PATH"), action="append", required=True
    )

    command(label, "data", "output").add_argument(
        "--cap", type=int, default=defaults.RUL_CAP
    )

    sub = command(split, "data", "output")
    sub.add_argument("--test-share", type=float, default=defaults.TEST_FRACTION)
    sub.add_argument("--seed", type=int, default=defaults.SEED)

    command(browse, "requests", "data", "output", scorer=True)
    for job in (
        score_uploads,
        export_folder,
        score_scenarios,
        rescore,
        merge_scores,
        fleet_health,
    ):
        command(job, "input", "output", scorer=True)
    command(score_raw, "input", "scale", "output", scorer=True)
    command(fill_outages, "input", "output")
    for job in (wear_index, evaluate_engines):
        command(job, "data", "output")

    sub = command(follow, scorer=True)
    sub.add_argument(
        "job", choices=[*_SCORING_STREAMS, "sensors", "failures", "uploads", "linear"]
    )
    sub.add_argument("input", metavar="INPUT")
    sub.add_argument("output", metavar="OUTPUT")
    sub.add_argument(
        "--reports",
        help="landing folder of the failure reports; the failures job needs it",
    )
    sub.add_argument(
        "--every",
        help='keep running, with a batch every e.g. "1 minute"; by default catch up and stop',
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = command(report)
    sub.add_argument(
        "name", choices=sorted(reports()), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir", metavar="DATA_DIR")
    sub.add_argument("--output")

    command(show, "table").add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Faulty input is reported in a line, with exit status 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is follow and args.job == "failures" and not args.reports:
        parser.error("the failures job needs --reports")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(build_session(args.master), args)
    except (FileNotFoundError, schema.MissingColumnsError, DamagedModelError) as fault:
        log.error("%s", fault)
        return 2
    return 0


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(ForestSettings)
        }
    )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    model = load_model(spark, args.model)
    if args.job == "uploads":
        arriving = read_upload_stream(spark, args.input, args.files_per_batch)
        return live.score_upload_stream(arriving, args.output, model, inbox=args.input)
    if args.job == "linear":
        labelled = read_parquet_stream(
            spark,
            args.input,
            spark.read.parquet(args.input).schema,
            args.files_per_batch,
        )
        return live.refit_linear(
            labelled, args.output, schema.get_unit_column(labelled)
        )

    readings = read_parquet_stream(
        spark, args.input, schema.READING_SCHEMA, args.files_per_batch
    )
    if args.job == "sensors":
        return monitoring.monitor_sensor_drift(readings, args.output)
    if args.job == "failures":
        failures = read_parquet_stream(
            spark, args.reports, schema.FAILURE_REPORT_SCHEMA, args.files_per_batch
        )
        backlog = spark.read.schema(schema.READING_SCHEMA).parquet(args.input)
        return live.join_failure_reports(
            readings, failures, args.output, model, backlog=backlog
        )
    return _SCORING_STREAMS[args.job](readings, args.output, model)
