"""Run the shop's data jobs. Paths can be on any file system that Spark can access."""

import inspect
import logging
import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from ordermart import files
from ordermart.jobs import incremental, maintenance
from ordermart.jobs.change_refresh import ChangeBatch, ChangeRefresh
from ordermart.jobs.documents import build_order_documents
from ordermart.jobs.ingest import land_extract
from ordermart.jobs.publishing import MARTS, publish_marts
from ordermart.jobs.refresh import (
    DAILY_MART,
    compute_control_totals,
    daily_run,
    refresh,
)
from ordermart.marts.sql_models import plan_models, publish_model
from ordermart.operators.changes import apply_changes, get_deleted_keys
from ordermart.quality.gates import (
    QualityGateError,
    require_published_rows,
    enforce_quality_rules,
)
from ordermart.quality.rules import check_extract
from ordermart.registry import get_all_queries
from ordermart.session import build_session
from ordermart.sources import lake
from ordermart.sources.csv_files import read_extract, write_extract
from ordermart.sources.json_files import publish_json
from ordermart.sources.synthetic import SyntheticShop
from ordermart.sources.tables import ShopTables
from ordermart.sources.warehouse import Warehouse, open_warehouse
from ordermart.streaming.launch import STREAMING_JOBS, launch

logger = logging.getLogger(__name__)

# Read JDBC credentials from the environment, because command-line arguments are visible to other users.
_JDBC_VARIABLES = {"user": "ORDERMART_JDBC_USER", "password": "ORDERMART_JDBC_PASSWORD"}


def _run_generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a synthetic CSV extract of any size."""
    shop = SyntheticShop(
        args.num_customers, args.num_products, args.num_orders, args.seed
    )
    write_extract(shop.extract(spark), args.raw_dir)
    logger.info("Wrote %s to %s", shop, args.raw_dir)


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Fail if too many rows of a CSV extract violate a key, date, range or status rule."""
    enforce_quality_rules(
        check_extract(read_extract(spark, args.raw_dir, parse_dates=False)),
        args.tolerance,
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake datasets and warehouse tables from a CSV extract."""
    warehouse = _warehouse(spark, args)
    refresh(
        spark,
        args.raw_dir,
        args.lake_dir,
        warehouse,
        args.top_n,
        args.allow_empty,
        _get_jdbc_credentials(),
    )
    compute_control_totals(spark, args.lake_dir, warehouse).show(truncate=False)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run the refresh with retries, then check the published daily mart."""
    warehouse = _warehouse(spark, args)
    daily_run(
        spark,
        args.raw_dir,
        args.lake_dir,
        warehouse,
        args.top_n,
        args.retries,
        args.retry_delay,
        _get_jdbc_credentials(),
    )


def _run_apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a CDC batch to the lake and the warehouse, bootstrapping them from the raw tables on the first run."""
    batch_tables = [
        table
        for table in ChangeBatch._fields
        if files.exists(spark, f"{args.batch_dir}/{table}.parquet")
    ]
    if not batch_tables:
        raise FileNotFoundError(f"{args.batch_dir} holds no change log")
    warehouse = _warehouse(spark, args)
    refresh_job = ChangeRefresh(spark, args.lake_dir, warehouse, args.top_n)
    if not refresh_job.is_started():
        refresh_job.start(ShopTables(spark, args.data_dir).extract)
    refresh_job.apply(
        ChangeBatch(
            **{
                table: ShopTables(spark, args.batch_dir).read(table)
                for table in batch_tables
            }
        )
    )
    compute_control_totals(spark, args.lake_dir, warehouse).show(truncate=False)


def _run_export_orders(spark: SparkSession, args: Namespace) -> None:
    """Export all orders as JSON documents with nested order lines, replacing the previous export."""
    shop = ShopTables(spark, args.data_dir)
    publish_json(build_order_documents(shop.orders, shop.order_items), args.export_dir)


def _publish_marts(spark: SparkSession, args: Namespace) -> None:
    """Publish additional marts from the lake datasets of the last refresh."""
    publish_marts(spark, args.lake_dir, _warehouse(spark, args), args.marts)


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """Fail if a published table has no rows."""
    require_published_rows(_warehouse(spark, args), args.table)


def _run_preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a published table."""
    _warehouse(spark, args).preview(args.table, args.limit).show(
        args.limit, truncate=False
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Show the result of a SELECT over published tables."""
    plan_models(spark, _warehouse(spark, args), {"_result": args.statement})[
        "_result"
    ].show(args.rows, truncate=False)


def _run_build_model(spark: SparkSession, args: Namespace) -> None:
    """Publish one model from a directory of layered SQL models as a warehouse table."""
    models = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(args.models_dir).glob("*.sql")
    }
    publish_model(spark, _warehouse(spark, args), models, args.model)


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Ingest a CSV extract into the raw tables as one delivery."""
    land_extract(
        spark, args.raw_dir, args.data_dir, args.delivery_date, _get_jdbc_credentials()
    )


def _run_load_delivery(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load a delivery into the day-partitioned fact table and its daily mart."""
    shop = ShopTables(spark, args.data_dir)
    delivery_args = shop.orders, shop.order_items, args.delivery_date
    report = incremental.load_delivery(
        lake.order_day_dataset(spark, args.fact_dir), *delivery_args
    )
    incremental.update_daily_mart(
        lake.order_day_dataset(spark, args.mart_dir), *delivery_args
    )
    report.orderBy("order_day", ascending=False).show(args.rows)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range of the day-partitioned fact table from the updated orders."""
    shop = ShopTables(spark, args.data_dir)
    updated_orders = apply_changes(shop.orders, shop.read("order_updates"), "order_id")
    fact = lake.order_day_dataset(spark, args.fact_dir)
    incremental.backfill(
        fact, updated_orders, shop.order_items, args.first_day, args.last_day
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the day-partitioned fact table."""
    report = maintenance.compact(
        lake.order_day_dataset(spark, args.fact_dir), args.target_mb * 1024 * 1024
    )
    report.orderBy("files_before", ascending=False).show(args.rows)


def _run_forget_customers(spark: SparkSession, args: Namespace) -> None:
    """Erase the IDs of deleted customers from the day-partitioned fact table."""
    deleted_ids = get_deleted_keys(
        ShopTables(spark, args.data_dir).read("customer_updates"), "customer_id"
    )
    maintenance.forget_customers(
        lake.order_day_dataset(spark, args.fact_dir), deleted_ids
    ).orderBy("order_day").show(args.rows)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    active_queries = launch(
        spark,
        args.job,
        args.landing_dir,
        args.data_dir,
        f"{args.streams_dir}/{args.job}",
        args.interval,
    )
    # Poll each query with a short timeout so that a failure in any of them ends the command.
    while active_queries := [
        query for query in active_queries if not query.awaitTermination(1)
    ]:
        pass


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query (see the 'list' command) and show or save its result."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.out:
        lake.save(result, args.out, args.mode)
    else:
        result.show(args.rows, truncate=40)


def _get_jdbc_credentials() -> dict[str, str]:
    return {
        option: os.environ[env_var]
        for option, env_var in _JDBC_VARIABLES.items()
        if env_var in os.environ
    }


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return open_warehouse(spark, args.warehouse, _get_jdbc_credentials())


_ARGUMENTS = {
    "--raw-dir": dict(
        default="data/raw",
        help="folder of the four CSV extracts, or a JDBC address to load from",
    ),
    "--lake-dir": dict(default="data/processed", help="folder of the Parquet datasets"),
    "--warehouse": dict(
        default="data/warehouse", help="folder for catalog tables, or a JDBC address"
    ),
    "--data-dir": dict(
        default="data/tables", help="folder of the raw tables, each as <table>.parquet"
    ),
    "--fact-dir": dict(
        default="data/processed/fact_orders_by_day", help="the day-partitioned fact"
    ),
    "--mart-dir": dict(
        default="data/processed/daily_revenue_by_day",
        help="the day-partitioned daily mart",
    ),
    "--export-dir": dict(
        default="data/exports/orders", help="folder of the JSON documents"
    ),
    "--models-dir": dict(
        default="models", help="local folder with one <model>.sql per model"
    ),
    "--landing-dir": dict(
        default="data/landing", help="folder in which new files arrive"
    ),
    "--streams-dir": dict(
        default="data/streams",
        help="folder for the outputs and checkpoints of streaming jobs",
    ),
    "--num-customers": dict(
        type=int, default=SyntheticShop.num_customers, help="customers to make up"
    ),
    "--num-products": dict(
        type=int, default=SyntheticShop.num_products, help="products to make up"
    ),
    "--num-orders": dict(
        type=int, default=SyntheticShop.num_orders, help="orders to make up"
    ),
    "--seed": dict(
        type=int, default=0, help="the same seed gives the same rows on the same day"
    ),
    "--tolerance": dict(
        type=float, default=0.05, help="share of rows on which a rule may fail"
    ),
    "--marts": dict(
        nargs="+",
        choices=MARTS,
        default=list(MARTS),
        metavar="MART",
        help="marts to publish",
    ),
    "--top-n": dict(type=int, default=10, help="rows of the top-products mart"),
    "--allow-empty": dict(
        action="store_true", help="publish even if the extract has no sales"
    ),
    "--retries": dict(type=int, default=1, help="further attempts after a failure"),
    "--retry-delay": dict(type=float, default=300, help="seconds between attempts"),
    "--table": dict(default=DAILY_MART, help="name of a warehouse table"),
    "--limit": dict(type=int, default=5, help="rows to preview"),
    "--rows": dict(type=int, default=20, help="rows to show"),
    "--target-mb": dict(
        type=int,
        default=lake.TARGET_FILE_BYTES // 1024 // 1024,
        help="size of a compacted file",
    ),
    "--interval": dict(
        help="keep running with a batch every so often, such as '1 hour'; else stop when caught up"
    ),
    "--out": dict(help="store the result as Parquet here instead of showing it"),
    "--mode": dict(
        default="error",
        choices=("error", "overwrite", "append", "ignore"),
        help="if --out exists",
    ),
    "statement": dict(
        help="tables are named in braces: SELECT * FROM {daily_revenue_mart}"
    ),
    "model": dict(help="name of the model to publish"),
    "batch_dir": dict(
        help="folder with new rows of any of the change logs, each as <table>.parquet"
    ),
    "delivery_date": dict(
        type=date.fromisoformat, help="the delivery's extract_date, as yyyy-mm-dd"
    ),
    "first_day": dict(type=date.fromisoformat, help="first order day to recompute"),
    "last_day": dict(type=date.fromisoformat, help="last order day to recompute"),
    "job": dict(choices=STREAMING_JOBS, help="which job to run"),
    "name": dict(choices=get_all_queries(), metavar="name", help="which query to run"),
}

_COMMANDS = {
    "generate": (
        _run_generate,
        "--raw-dir --num-customers --num-products --num-orders --seed",
    ),
    "validate": (_run_validate, "--raw-dir --tolerance"),
    "refresh": (_run_refresh, "--raw-dir --lake-dir --warehouse --top-n --allow-empty"),
    "daily-run": (
        _run_daily,
        "--raw-dir --lake-dir --warehouse --top-n --retries --retry-delay",
    ),
    "apply-changes": (
        _run_apply_changes,
        "batch_dir --data-dir --lake-dir --warehouse --top-n",
    ),
    "export-orders": (_run_export_orders, "--data-dir --export-dir"),
    "publish-marts": (_publish_marts, "--lake-dir --warehouse --marts"),
    "check": (_run_check, "--warehouse --table"),
    "preview": (_run_preview, "--warehouse --table --limit"),
    "sql": (_run_sql, "statement --warehouse --rows"),
    "build-model": (_run_build_model, "model --models-dir --warehouse"),
    "land": (_run_land, "delivery_date --raw-dir --data-dir"),
    "load-delivery": (
        _run_load_delivery,
        "delivery_date --data-dir --fact-dir --mart-dir --rows",
    ),
    "backfill": (_run_backfill, "first_day last_day --data-dir --fact-dir"),
    "compact": (_run_compact, "--fact-dir --target-mb --rows"),
    "forget-customers": (_run_forget_customers, "--data-dir --fact-dir --rows"),
    "stream": (_stream, "job --landing-dir --data-dir --streams-dir --interval"),
    "query": (_run_query, "name --data-dir --out --mode --rows"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="ordermart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser(
        "list", help="Name the ready-made queries and say what each returns."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a quality gate fails."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session(f"ordermart {args.command}")
    try:
        args.handler(spark, args)
    except QualityGateError as exc:
        logger.error("Quality gate failed: %s", exc)
        return 1
    finally:
        if existing_session is None:
            spark.stop()
    return 0
