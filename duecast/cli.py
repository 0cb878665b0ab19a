"""Command-line interface: one subcommand per pipeline stage, plus ``query`` for jobs that start from raw tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from duecast.features.incremental import MasterStore
from duecast.models.bundle import Bundle
from duecast.plans import data_stages, model_stages, serving
from duecast.plans.queries import full_retrain_run
from duecast.plans.workspace import Workspace
from duecast.preparation.publishing import export_sets
from duecast.scoring.decisions import assess_with_training_features, publish_decisions
from duecast.session import build_session
from duecast.sources.database import Database, OrderViews
from duecast.sources.raw_files import load_raw_files
from duecast.sources.schemas import SCHEMAS
from duecast.sources.storage import write_table
from duecast.sources.tables import Tables
from duecast.tuning.recipes import HOLDOUT_TUNING, PENALIZED_TUNING
from duecast.tuning.search import PRODUCTION_TRIALS

PASSWORD_VARIABLE = "DUECAST_DB_PASSWORD"
MAX_DISPLAY_ROWS = 40

_QUERY_PACKAGES = (
    "orders",
    "reports",
    "features",
    "preparation",
    "selection",
    "resampling",
    "models",
    "evaluation",
    "tuning",
    "scoring",
    "streaming",
    "plans",
)
_TUNING_CONFIGS = {"holdout": HOLDOUT_TUNING, "penalized": PENALIZED_TUNING}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [
        import_module(f"duecast.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV exports into the data folder."""
    return load_raw_files(spark, args.csv, args.data)


def master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the master table from the data folder."""
    data_stages.run_master(
        Workspace(spark, args.workspace),
        args.data,
        known_outcomes_only=args.known_outcomes_only,
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the master table from a database's order views. The password is read from DUECAST_DB_PASSWORD."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    database = Database(
        args.url, {name: value for name, value in credentials.items() if value}
    )
    workspace = Workspace(spark, args.workspace)
    views = OrderViews(*args.views)
    data_stages.run_master_from_database(
        workspace, database, views, known_outcomes_only=args.known_outcomes_only
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load a batch of newly delivered orders into a stored master table, updating affected rows."""
    orders_df = spark.read.schema(SCHEMAS["shop_orders"]).parquet(args.orders)
    MasterStore(spark, args.store).refresh(
        args.load_no, orders_df, Tables(spark, args.data)
    )


def splits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split and prepare the stored master table."""
    workspace = Workspace(spark, args.workspace)
    data_stages.run_splits(workspace)
    return data_stages.stored_inventory(workspace)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored splits as five plain Parquet tables."""
    export_sets(
        data_stages.stored_splits(Workspace(spark, args.workspace)), args.output
    )


def select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Select features from the stored master table and splits."""
    workspace = Workspace(spark, args.workspace)
    data_stages.run_selection(workspace)
    return data_stages.stored_step_log(workspace)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the standard models on the stored splits and publish the champion."""
    workspace = Workspace(spark, args.workspace)
    model_stages.run_training(workspace)
    return model_stages.stored_comparison(workspace, model_stages.TRAINING)


def tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune both model families on the stored splits and publish the champion."""
    workspace = Workspace(spark, args.workspace)
    tuning_config = _TUNING_CONFIGS[args.objective].with_trials(args.trials)
    model_stages.run_tuning(workspace, tuning_config)
    return model_stages.stored_comparison(workspace, tuning_config.name)


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refit the latest logged trials on the stored splits."""
    return model_stages.run_audit(
        Workspace(spark, args.workspace), Tables(spark, args.data)["trial_log"]
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit the trials of a tuning stage in the workspace."""
    return model_stages.run_audit_of_tuning(
        Workspace(spark, args.workspace), _TUNING_CONFIGS[args.objective].name
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline, resuming after the last completed stage."""
    return full_retrain_run(spark, args.data, args.workspace, args.trials)


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score quote requests with a published champion and write the decisions."""
    bundle = Bundle.load(spark, args.bundle)
    quotes_df = Tables(spark, args.data)["quote_requests"]
    return publish_decisions(
        quotes_df,
        assess_with_training_features(quotes_df, bundle),
        bundle.threshold,
        args.output,
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Revalidate a stage's champion on the latest orders and score the quote requests received since the last run."""
    quotes_stream = Tables(spark, args.data).stream("quote_requests")
    return serving.serve(Workspace(spark, args.workspace), args.stage, quotes_stream)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any query, report or stream by name, and store its result as OUTPUT/NAME.parquet."""
    query_fn = available_queries()[args.name]
    output_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query_fn).parameters
        else {}
    )
    return write_table(
        query_fn(spark, args.data, **output_kwargs),
        f"{args.output}/{args.name}.parquet",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand takes its name and help text from a function above."""
    options = {
        "name": {
            "choices": sorted(available_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "--csv": {"required": True, "help": "folder of NAME.csv exports"},
        "--data": {"required": True, "help": "folder of NAME.parquet tables"},
        "--workspace": {
            "required": True,
            "help": "folder in which the stages store their results",
        },
        "--output": {"required": True, "help": "folder for the results"},
        "--orders": {"required": True, "help": "Parquet rows of shop_orders"},
        "--load-no": {
            "required": True,
            "type": int,
            "help": "the load's number; a known one is skipped",
        },
        "--store": {"required": True, "help": "folder of the master table's versions"},
        "--bundle": {
            "required": True,
            "help": "the bundle folder of a training or tuning stage",
        },
        "--stage": {
            "default": PENALIZED_TUNING.name,
            "help": "the stage that published (default: %(default)s)",
        },
        "--url": {"required": True, "help": "JDBC URL"},
        "--user": {"help": "database user"},
        "--views": {
            "nargs": 3,
            "default": OrderViews(),
            "metavar": ("BASE", "ITEMS", "PAYMENTS"),
        },
        "--known-outcomes-only": {
            "action": "store_true",
            "help": "count only delivered orders as seller history",
        },
        "--objective": {"choices": list(_TUNING_CONFIGS), "default": "penalized"},
        "--trials": {
            "type": int,
            "default": PRODUCTION_TRIALS,
            "help": "trials per family (default: %(default)s)",
        },
    }
    commands = {
        load: ["--csv", "--data"],
        master: ["--data", "--workspace", "--known-outcomes-only"],
        extract: ["--url", "--user", "--views", "--workspace", "--known-outcomes-only"],
        refresh: ["--data", "--orders", "--load-no", "--store"],
        splits: ["--workspace"],
        export: ["--workspace", "--output"],
        select: ["--workspace"],
        train: ["--workspace"],
        tune: ["--workspace", "--objective", "--trials"],
        audit: ["--data", "--workspace"],
        replay: ["--workspace", "--objective"],
        retrain: ["--data", "--workspace", "--trials"],
        score: ["--data", "--bundle", "--output"],
        serve: ["--data", "--workspace", "--stage"],
        query: ["name", "--data", "--output"],
    }
    parser = argparse.ArgumentParser(
        prog="duecast", description="Predicts which orders will arrive late."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    if (result_df := args.command(build_session(), args)) is not None:
        result_df.show(MAX_DISPLAY_ROWS)
