"""CLI command handlers. Their arguments are defined in ``starcart.cli``."""

import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcart import tables
from starcart.catalog import JOBS, STREAMS
from starcart.operators import star
from starcart.operators.cleaning import CleaningRules, KeyPolicy
from starcart.plans import backfill, order_changes, read_back, stages
from starcart.plans.live_star import IncrementalStarSchema
from starcart.plans.reconcile import reconcile
from starcart.plans.refresh import TIME_LIMITS, Refresh
from starcart.shop import Shop
from starcart.sources import files
from starcart.sources.landed import read_drops
from starcart.sources.layers import Lake, replace_parquet
from starcart.sources.warehouse import Warehouse
from starcart.streaming.sinks import Sink, read_parquet_stream

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "STARCART_WAREHOUSE_PASSWORD"


class CheckFailed(RuntimeError):
    """Raised when a command runs to completion but its validation check fails."""


def _build_manifest(args: Namespace) -> dict[str, str]:
    return tables.build_manifest(args.file_prefix, dict(args.file))


def _rules(args: Namespace) -> CleaningRules:
    return CleaningRules(KeyPolicy(args.key_policy), args.strict)


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        args.url,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR),
        dict(args.jdbc_option),
        tables_at_once=args.tables_at_once,
        connections_per_table=args.connections_per_table,
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the CSV files to the raw layer."""
    stages.extract(spark, args.source, args.raw, _build_manifest(args))


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw layer and cast its columns to their target types."""
    stages.clean(spark, args.raw, args.processed, _rules(args), args.compression)


def transform(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema."""
    stages.transform(spark, args.processed, args.output, args.compression)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema into the warehouse."""
    stages.load(spark, args.output, _build_warehouse(args))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the extract, clean, transform and load stages."""
    lake = Lake(args.lake)
    warehouse = _build_warehouse(args)
    Refresh(
        spark,
        args.source,
        lake,
        warehouse,
        manifest=_build_manifest(args),
        rules=_rules(args),
        compression=args.compression,
        retries=args.retries,
        retry_wait=args.retry_wait,
        time_limits={stage: getattr(args, f"{stage}_limit") for stage in TIME_LIMITS},
    ).run(resume=not args.from_start)
    if args.ledger:
        read_back.row_ledger(spark, lake, warehouse).orderBy("table_name").show(
            truncate=False
        )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Check that the warehouse exactly matches the output layer."""
    results = sorted(reconcile(spark, args.output, _build_warehouse(args)).collect())
    for table, layer_rows, warehouse_rows, status, columns, *_ in results:
        mismatch_message = f"differs in {columns or 'how its values form rows'}"
        message = {"equal": "matches", "missing": "is missing"}.get(
            status, mismatch_message
        )
        log.info(
            "%s %s (%d rows, %d loaded)",
            table,
            message,
            layer_rows,
            warehouse_rows or 0,
        )
    mismatched_tables = [row.table_name for row in results if row.status != "equal"]
    if mismatched_tables:
        raise CheckFailed(f"the warehouse differs in {', '.join(mismatched_tables)}")


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the previous version of a layer or table."""
    log.info("restored %s", files.restore(spark, args.target))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge order updates into stored tables."""
    orders = order_changes.order_table(spark, args.orders)
    last_orders = None
    if args.last_orders:
        last_orders = order_changes.last_order_table(spark, args.last_orders)
    if args.start_from:
        order_changes.start_tables(
            spark.read.parquet(args.start_from), orders, last_orders
        )
    order_changes.merge_updates(spark.read.parquet(args.updates), orders, last_orders)
    if args.publish:
        order_changes.publish_tables(args.publish, orders, last_orders)


def merge_drops(spark: SparkSession, args: Namespace) -> None:
    """Merge landed file drops into a stored star schema."""
    star_schema = IncrementalStarSchema(spark, args.star)
    if args.start_from:
        star_schema.start(args.start_from)
    star_schema.merge(read_drops(spark, args.drops))
    log.info("%d files have been refused so far", star_schema.refused_files().count())
    if args.publish:
        star_schema.publish(args.publish)


def backfill_months(spark: SparkSession, args: Namespace) -> None:
    """Backfill the orders fact table, partitioned by purchase month."""
    fact_orders = star.FACT_ORDERS.build(Shop(spark, args.data).cleaned(tables.ORDERS))
    if args.month:
        backfill.reload_months(fact_orders, args.table, args.month, args.load_no)
    else:
        backfill.write_by_month(fact_orders, args.table, args.load_no)


def _get_default_settings(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's parameter defaults, excluding the session and data directory."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _parse_job_settings(
    job: Callable[..., DataFrame], overrides: Sequence[tuple[str, str]]
) -> dict:
    """Parse each ``--set`` value as the type of that parameter's default."""
    defaults = _get_default_settings(job)
    parsers = {date: date.fromisoformat, int: int, float: float}
    unknown = [name for name, _ in overrides if name not in defaults]
    if unknown:
        known = ", ".join(defaults) or "none"
        raise ValueError(
            f"{job.__name__} has no setting {unknown[0]}; its settings are: {known}"
        )
    return {
        name: parsers.get(type(defaults[name]), str)(value) for name, value in overrides
    }


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, report or model."""
    job = JOBS[args.job]
    result = job(spark, args.data, **_parse_job_settings(job, args.set))
    if args.out:
        replace_parquet(result, args.out)
    else:
        result.show(args.rows, truncate=40)


def describe_jobs(name: str | None) -> str:
    """Return a summary of all jobs, or the full description and settings of the named job."""
    if name is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        return "\n".join(f"{name:32} {summary}" for name, summary in summaries.items())
    settings = [
        f"--set {key}={value}"
        for key, value in _get_default_settings(JOBS[name]).items()
    ]
    return "\n".join(
        [inspect.getdoc(JOBS[name]), "", *(settings or ["It has no settings."])]
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    start_queries, source_types = STREAMS[args.job]
    if len(args.source) != len(source_types):
        raise ValueError(
            f"{args.job} needs one source folder for each of: {', '.join(source_types)}"
        )
    schemas = {
        "lines": tables.ORDER_ITEMS.raw_schema,
        "orders": tables.ORDERS.raw_schema,
        "reviews": tables.REVIEWS.raw_schema,
        "updates": order_changes.update_schema(),
    }
    sources = [
        (
            read_drops(
                spark, source_dir, as_stream=True, files_per_batch=args.files_per_batch
            )
            if source_type == "drops"
            else read_parquet_stream(
                spark, source_dir, schemas[source_type], args.files_per_batch
            )
        )
        for source_type, source_dir in zip(source_types, args.source)
    ]
    kwargs = {"drops_dir": args.source[0]} if source_types == ["drops"] else {}
    queries = start_queries(
        *sources, Sink(args.table, args.checkpoint, args.every), **kwargs
    )
    try:
        # Poll every query so that a failure in one is raised while the others are still running.
        while not all([query.awaitTermination(timeout=5) for query in queries]):
            log.debug("%s is running", args.job)
    finally:
        for query in queries:
            query.stop()
