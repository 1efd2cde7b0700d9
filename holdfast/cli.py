"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from holdfast.plans import ingest, scoring, training
from holdfast.plans.feature_store import FeatureStore
from holdfast.plans.offers import OfferLedger
from holdfast.plans.resumable import ResumableRun
from holdfast.plans.retention_run import report_with_saved_model, run_retention
from holdfast.plans.tuning import FULL_BUDGET, Budget
from holdfast.queries import get_all_queries
from holdfast.schema import TEST, TRAIN
from holdfast.session import start_session
from holdfast.sources import roles
from holdfast.sources.csv_exports import Dialect, IncompleteInputError, read_exports
from holdfast.sources.deliveries import read_delivered_files
from holdfast.sources.models import load_model, read_trees
from holdfast.sources.outputs import Outputs
from holdfast.sources.settings import Settings
from holdfast.sources.tables import SourceTables, read_table
from holdfast.streaming.job import AVAILABLE_NOW, StreamJob, read_stream
from holdfast.streaming.payments import CountryRiskStream, PaymentLinkStream
from holdfast.streaming.quiz import FirstQuizStream
from holdfast.streaming.risk import RiskScoreStream
from holdfast.streaming.usage import DailyUsageStream, UsageFeatureStream

Arguments = argparse.Namespace

_STANDALONE_STREAMS = {
    "usage-features": UsageFeatureStream,
    "daily-usage": DailyUsageStream,
    "first-quiz": FirstQuizStream,
    "payment-links": PaymentLinkStream,
}
_STREAMS = (*_STANDALONE_STREAMS, "country-risk", "risk-scores")


def _build_dialect(args: Arguments) -> Dialect:
    return Dialect(args.null_word, args.time_layout)


def _read_tables(spark: SparkSession, args: Arguments, *cohorts: str) -> SourceTables:
    if args.format == "csv":
        return read_exports(
            spark, args.input, cohorts, _build_dialect(args), Outputs(args.output)
        )
    return SourceTables.read(spark, args.input).cohort(*cohorts)


def _build_budget(args: Arguments) -> Budget:
    limits = args.trials, args.max_trees, args.parallel_fits, args.max_fit_rows
    return Budget(*limits, args.max_split_gain)


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def run(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Train on a folder of CSV exports and write the retention report for its test users."""
    run_retention(
        spark,
        args.input,
        settings,
        args.output,
        _build_budget(args),
        _build_dialect(args),
    )


def features(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build and write the feature table from a folder of CSV exports."""
    ingest.build_features_from_exports(
        spark, args.input, settings.tiers, args.output, _build_dialect(args)
    )


def train(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Train both models on the train cohort, save them to a new folder and evaluate them."""
    tables = _read_tables(spark, args, TRAIN)
    training.train_and_save(
        tables, settings, args.output, _build_budget(args)
    ).evaluate()


def predict(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Score the test cohort with a saved model and write the retention report and status file."""
    if args.format == "csv":
        report_with_saved_model(
            spark, args.model, args.input, settings, args.output, _build_dialect(args)
        )
    else:
        users = scoring.build_user_recommendations(
            _read_tables(spark, args, TEST), settings
        )
        scoring.export_predictions(
            users, load_model(spark, args.model), settings, args.output
        )


def campaign(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Add a month's risk scores and first-time discount offers to the output folder's ledger."""
    model = load_model(spark, args.model)
    tables = SourceTables.read(spark, args.input)
    OfferLedger(spark, args.output).run_month(args.month, tables, model, settings.tiers)


def report(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Write the retention report using pretrained trees and thresholds from the labelled cohort."""
    tables = _read_tables(spark, args, TRAIN, TEST)
    scoring.export_report(tables, read_trees(spark, args.model), settings, args.output)


def resume(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build the report in stages checkpointed to a work folder, skipping completed stages."""
    tables = _read_tables(spark, args, TRAIN, TEST)
    ResumableRun(spark, args.output).run(
        tables, read_trees(spark, args.model), settings
    )


def update_features(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Incrementally merge newly loaded events into a stored feature table."""
    tables = _read_tables(spark, args, TRAIN, TEST)
    FeatureStore(spark, args.output, settings.tiers).apply(args.update, tables)


def load_deliveries(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Parse a table of delivered CSV files into one table per role."""
    ingest.load_deliveries(read_delivered_files(spark, args.input), args.output)


def delivery_features(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Write the feature table for every complete folder in a table of delivered CSV files."""
    files = read_delivered_files(spark, args.input)
    ingest.build_features_from_deliveries(files, settings.tiers, args.output)


def query(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Run a predefined query on a folder of Parquet tables and settings and write the result."""
    query_fn = get_all_queries()[args.name]
    accepts_budget = "budget" in inspect.signature(query_fn).parameters
    options = {"budget": _build_budget(args)} if accepts_budget else {}
    Outputs(args.output).parquet(args.name, query_fn(spark, args.input, **options))


def _create_stream_job(
    spark: SparkSession, settings: Settings, args: Arguments
) -> StreamJob:
    if args.job == "country-risk":
        return CountryRiskStream(
            spark, args.output, read_table(spark, args.input, roles.PURCHASES)
        )
    if args.job == "risk-scores":
        job = RiskScoreStream(spark, args.output, read_trees(spark, args.input))
        job.prepare(SourceTables.read(spark, args.input), settings.tiers)
        return job
    return _STANDALONE_STREAMS[args.job](spark, args.output)


def stream(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in the input Parquet tables."""
    job = _create_stream_job(spark, settings, args)
    sources = (
        read_stream(spark, f"{args.input}/{role.table}.parquet", role)
        for role in job.inputs
    )
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    job.start(*sources, trigger=trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common_opts = {
        "input": {"help": "the folder to read"},
        "output": {"help": "the folder to write to"},
        "--settings": {"help": "a folder of settings tables that replace the defaults"},
        "--master": {"help": "the Spark master, unless spark-submit sets it"},
    }
    dialect_opts = {
        "--null-word": {
            "action": "append",
            "default": [],
            "help": "a further word for 'missing'",
        },
        "--time-layout": {
            "action": "append",
            "default": [],
            "help": "such as 'yyyy-MM-dd HH:mm'",
        },
    }
    source_opts = {
        "--format": {"choices": ("csv", "parquet"), "default": "csv"},
        **dialect_opts,
    }
    model_opts = {
        "--model": {
            "required": True,
            "help": "the folder that holds tree_nodes.parquet",
        }
    }
    budget_opts = {
        "--trials": {
            "type": int,
            "default": FULL_BUDGET.trials,
            "help": "0 skips the search",
        },
        "--max-trees": {
            "type": int,
            "default": FULL_BUDGET.max_trees,
            "help": "per model",
        },
        "--parallel-fits": {
            "type": int,
            "help": "by default as many as fill the cluster",
        },
        "--max-fit-rows": {
            "type": int,
            "default": FULL_BUDGET.max_fit_rows,
            "help": "per model",
        },
        "--max-split-gain": {
            "type": float,
            "default": 0.0,
            "help": "search this penalty too",
        },
    }
    commands = {
        run: dialect_opts | budget_opts,
        features: dialect_opts,
        train: source_opts | budget_opts,
        predict: source_opts | model_opts,
        campaign: {
            **model_opts,
            "--month": {"type": _month, "required": True, "help": "as YYYY-MM"},
        },
        report: source_opts | model_opts,
        resume: source_opts | model_opts,
        update_features: {
            **source_opts,
            "--update": {
                "type": int,
                "required": True,
                "help": "a number above all earlier ones",
            },
        },
        load_deliveries: {},
        delivery_features: {},
        query: {
            "--name": {
                "required": True,
                "choices": sorted(get_all_queries()),
                "metavar": "NAME",
            },
            "--settings": None,
            **budget_opts,
        },
        stream: {
            "--job": {"required": True, "choices": _STREAMS},
            "--every": {
                "help": "such as '1 minute'; by default the job stops once caught up"
            },
        },
    }
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn and retention jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in commands.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command, settings=None)
        for flag, kwargs in (common_opts | options).items():
            if kwargs:
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 2 for incomplete input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = start_session(args.master)
    try:
        args.command(spark, Settings(spark, args.settings), args)
    except IncompleteInputError as error:
        print(error, file=sys.stderr)
        return 2
    return 0
