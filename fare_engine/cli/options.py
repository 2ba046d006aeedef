"""Shared CLI arguments and helpers that build stores, tables and settings from their parsed values."""

import os
from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from fare_engine.columns import DEPARTURE_COLUMN
from fare_engine.functions.issues import MIN_QUALITY_SCORE
from fare_engine.model.forest import WITHOUT_FARE_INPUTS, ForestSettings
from fare_engine.plans.ingest import FeedOptions
from fare_engine.sources.tables import Store, Table
from fare_engine.sources.warehouse import (
    FACT_TABLE,
    STAGING_TABLE,
    fact_table,
    open_store,
    staging_table,
)

_FOREST_SIZE_OPTIONS = ("tree_count", "max_depth", "max_bins", "max_categories")


def add_store_arguments(parser: ArgumentParser, layer: str) -> None:
    """Add location and database user arguments for the 'staging' or 'analytics' layer."""
    parser.add_argument(
        f"--{layer}",
        required=True,
        metavar="LOCATION",
        help="a folder or a JDBC address",
    )
    parser.add_argument(
        f"--{layer}-user",
        help=f"database user; the password is read from ${_password_env_var(layer)}",
    )


def build_store(spark: SparkSession, args: Namespace, layer: str) -> Store:
    """Open the layer's store. The password is read from the environment to keep it out of process listings."""
    arg_values = vars(args)
    return open_store(
        spark,
        arg_values[layer],
        arg_values[f"{layer}_user"],
        os.environ.get(_password_env_var(layer)),
    )


def add_staging_arguments(parser: ArgumentParser) -> None:
    """Add arguments for the staging table's location and name."""
    add_store_arguments(parser, "staging")
    parser.add_argument(
        "--staging-table", default=STAGING_TABLE, help="default: %(default)s"
    )


def get_staging_table(spark: SparkSession, args: Namespace) -> Table:
    """Return the staging table specified by the ``add_staging_arguments`` options."""
    return staging_table(build_store(spark, args, "staging"), args.staging_table)


def add_fact_arguments(parser: ArgumentParser) -> None:
    """Add arguments for the fact table's location and name."""
    add_store_arguments(parser, "analytics")
    parser.add_argument("--fact-table", default=FACT_TABLE, help="default: %(default)s")


def get_fact_table(spark: SparkSession, args: Namespace) -> Table:
    """Return the fact table specified by the ``add_fact_arguments`` options."""
    return fact_table(build_store(spark, args, "analytics"), args.fact_table)


def add_feed_arguments(parser: ArgumentParser) -> None:
    """Add arguments for the CSV feed's path and parsing options."""
    parser.add_argument("--input", required=True, help="a CSV file, folder or pattern")
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no cell has a line break, so files can be split",
    )
    parser.add_argument(
        "--keep-sign", action="store_true", help="keep the minus signs of amounts"
    )
    parser.add_argument(
        "--require-some-key",
        action="store_true",
        help="drop rows without airline and airports",
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further pattern, such as dd/MM/yyyy",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="for rows without one; default: today",
    )


def feed(args: Namespace) -> FeedOptions:
    """Build the feed settings from the ``add_feed_arguments`` options."""
    return FeedOptions(
        not args.single_line,
        args.keep_sign,
        args.require_some_key,
        args.time_format,
        args.run_date,
    )


def add_quality_gate_argument(parser: ArgumentParser) -> None:
    """Add the quality gate threshold argument."""
    parser.add_argument(
        "--min-score",
        type=float,
        default=MIN_QUALITY_SCORE,
        help="default: %(default)s",
    )


def add_date_columns_argument(parser: ArgumentParser) -> None:
    """Add the argument listing candidate date columns for deriving a booking's season."""
    parser.add_argument(
        "--date-columns",
        nargs="+",
        default=[DEPARTURE_COLUMN],
        help="the first that exists gives the season",
    )


def add_detailed_argument(parser: ArgumentParser) -> None:
    """Add the flag that enables extra columns in the KPI tables."""
    parser.add_argument(
        "--detailed",
        action="store_true",
        help="add route ranks, peak variation and a time stamp",
    )


def add_forest_arguments(parser: ArgumentParser) -> None:
    """Add arguments for the random forest's features and hyperparameters."""
    parser.add_argument(
        "--without-fare-inputs",
        action="store_true",
        help="hide base fare and tax from the model",
    )
    for name in _FOREST_SIZE_OPTIONS:
        default = getattr(ForestSettings, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=default,
            help="default: %(default)s",
        )


def forest(args: Namespace) -> ForestSettings:
    """Build the random forest settings from the ``add_forest_arguments`` options."""
    hyperparams = {name: vars(args)[name] for name in _FOREST_SIZE_OPTIONS}
    return replace(
        WITHOUT_FARE_INPUTS if args.without_fare_inputs else ForestSettings(),
        **hyperparams,
    )


def _password_env_var(layer: str) -> str:
    return f"FARE_ENGINE_{layer.upper()}_PASSWORD"
