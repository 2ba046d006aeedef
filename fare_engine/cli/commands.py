"""CLI subcommands. Each registers its arguments and returns a handler that runs the job and returns a report."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from fare_engine.cli import options
from fare_engine.operators.profiling import preview
from fare_engine.plans import fact_load
from fare_engine.plans import retrain as training
from fare_engine.plans import validate as validation
from fare_engine.plans.daily_run import DailyRun
from fare_engine.plans.ingest import ingest_feed
from fare_engine.plans.kpi_refresh import refresh_kpis
from fare_engine.queries.catalog import all_queries
from fare_engine.sources.csv_feed import stream_feed
from fare_engine.sources.parquet import ParquetFolder, ParquetTable
from fare_engine.streaming.feed import start_fact_ingest
from fare_engine.streaming.gate import start_gated_ingest
from fare_engine.streaming.sinks import StreamConfig

Action = Callable[[SparkSession, Namespace], dict]


def ingest(parser: ArgumentParser) -> Action:
    """Clean the CSV feed and overwrite the staging table with the result."""
    options.add_feed_arguments(parser)
    options.add_staging_arguments(parser)

    def run(spark: SparkSession, args: Namespace) -> dict:
        staging_table = options.get_staging_table(spark, args)
        counts = ingest_feed(args.input, staging_table, options.feed(args))
        return {
            **counts,
            "preview": [
                row.asDict() for row in preview(staging_table.read()).collect()
            ],
        }

    return run


def validate(parser: ArgumentParser) -> Action:
    """Validate and profile the staging table, failing if its quality score is below the threshold."""
    options.add_staging_arguments(parser)
    options.add_quality_gate_argument(parser)

    def run(spark: SparkSession, args: Namespace) -> dict:
        result = validation.validate(
            options.get_staging_table(spark, args).read(), args.min_score
        )
        return {**result.counters, **result.profile}

    return run


def transform(parser: ArgumentParser) -> Action:
    """Label the valid staged records with their season and load them into the fact table."""
    options.add_staging_arguments(parser)
    options.add_fact_arguments(parser)
    options.add_date_columns_argument(parser)
    idempotency_group = parser.add_mutually_exclusive_group()
    idempotency_group.add_argument(
        "--load-id", help="replace what an earlier attempt loaded under this id"
    )
    idempotency_group.add_argument(
        "--reload",
        action="store_true",
        help="replace all facts of the staged run dates",
    )
    idempotency_group.add_argument(
        "--only-unseen",
        action="store_true",
        help="skip records that the table holds already",
    )

    def run(spark: SparkSession, args: Namespace) -> dict:
        staged_df = options.get_staging_table(spark, args).read()
        fact_table = options.get_fact_table(spark, args)
        if args.reload:
            return {
                "fact_rows": fact_load.reload_run_dates(
                    staged_df, fact_table, args.date_columns
                )
            }
        load_fn = (
            fact_load.insert_unseen if args.only_unseen else fact_load.append_facts
        )
        return {
            "fact_rows": load_fn(staged_df, fact_table, args.load_id, args.date_columns)
        }

    return run


def kpis(parser: ArgumentParser) -> Action:
    """Rebuild the airline, season and route KPI tables from the fact table."""
    options.add_fact_arguments(parser)
    parser.add_argument(
        "--target", help="a folder for the KPI tables; default: beside the fact table"
    )
    options.add_detailed_argument(parser)

    def run(spark: SparkSession, args: Namespace) -> dict:
        target = (
            ParquetFolder(spark, args.target)
            if args.target
            else options.build_store(spark, args, "analytics")
        )
        return refresh_kpis(
            options.get_fact_table(spark, args).read(), target, detailed=args.detailed
        )

    return run


def retrain(parser: ArgumentParser) -> Action:
    """Train the fare model on the fact table, evaluate it on a holdout set and save it."""
    options.add_fact_arguments(parser)
    options.add_forest_arguments(parser)
    parser.add_argument("--model", required=True, help="the model's folder")

    def run(spark: SparkSession, args: Namespace) -> dict:
        return training.retrain(
            options.get_fact_table(spark, args).read(), args.model, options.forest(args)
        )

    return run


def score(parser: ArgumentParser) -> Action:
    """Predict the total fare of quote requests with the saved model."""
    parser.add_argument("--quotes", required=True, help="a Parquet table of requests")
    parser.add_argument("--model", required=True, help="the model's folder")
    parser.add_argument(
        "--output",
        required=True,
        help="a folder in which the table scored_quotes is replaced",
    )

    def run(spark: SparkSession, args: Namespace) -> dict:
        quotes = ParquetTable(spark, args.quotes)
        target = ParquetFolder(spark, args.output).table("scored_quotes")
        return {
            "scored_quotes": training.score_quotes(quotes.read(), args.model, target)
        }

    return run


def daily_run(parser: ArgumentParser) -> Action:
    """Run ingest, validate, transform, kpis and retrain in order, or resume an interrupted load with the same ID."""
    parser.add_argument(
        "--load-id", required=True, help="names this load, for instance by its date"
    )
    options.add_feed_arguments(parser)
    options.add_store_arguments(parser, "staging")
    options.add_store_arguments(parser, "analytics")
    options.add_quality_gate_argument(parser)
    options.add_date_columns_argument(parser)
    options.add_detailed_argument(parser)
    options.add_forest_arguments(parser)
    parser.add_argument(
        "--model", help="the model's folder; without it there is no retraining"
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=DailyRun.retries,
        help="per stage; default: %(default)s",
    )
    parser.add_argument(
        "--retry-seconds", type=float, default=DailyRun.retry_delay.total_seconds()
    )

    def run(spark: SparkSession, args: Namespace) -> dict:
        return DailyRun(
            load_id=args.load_id,
            source=args.input,
            staging_store=options.build_store(spark, args, "staging"),
            analytics_store=options.build_store(spark, args, "analytics"),
            model_path=args.model,
            feed=options.feed(args),
            forest=options.forest(args),
            min_score=args.min_score,
            retries=args.retries,
            retry_delay=timedelta(seconds=args.retry_seconds),
            detailed=args.detailed,
            date_columns=args.date_columns,
        ).run()

    return run


def stream(parser: ArgumentParser) -> Action:
    """Stream incoming CSV files with the standard header into the fact table, loading each exactly once."""
    parser.add_argument("--input", required=True, help="the folder in which files land")
    options.add_store_arguments(parser, "analytics")
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream stops when it has caught up",
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--min-score", type=float, help="hold files that score below this for review"
    )
    parser.add_argument(
        "--by-folder",
        action="store_true",
        help="score and hold the files of each folder together",
    )

    def run(spark: SparkSession, args: Namespace) -> dict:
        feed_df = stream_feed(spark, args.input, files_per_batch=args.files_per_batch)
        store = options.build_store(spark, args, "analytics")
        config = StreamConfig(args.checkpoint, args.interval)
        if args.min_score is None:
            streaming_query = start_fact_ingest(feed_df, store, config)
        else:
            streaming_query = start_gated_ingest(
                feed_df, store, config, args.min_score, args.by_folder
            )
        streaming_query.awaitTermination()
        return {"stream_id": streaming_query.id}

    return run


def query(parser: ArgumentParser) -> Action:
    """Run a predefined query against a data directory and save its result."""
    queries = all_queries()
    parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a folder in which the table NAME is replaced"
    )

    def run(spark: SparkSession, args: Namespace) -> dict:
        result_df = queries[args.name](spark, args.data)
        return {
            "rows": ParquetFolder(spark, args.output)
            .table(args.name)
            .replace(result_df)
        }

    return run


COMMANDS = (ingest, validate, transform, kpis, retrain, score, daily_run, stream, query)
