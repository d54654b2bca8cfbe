"""Data quality gates that fail a job when a check does not pass."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class QualityGateError(ValueError):
    """Raised when data fails a quality gate and must not be published."""


class EmptyTableError(QualityGateError):
    """Raised when a table that must contain rows is empty."""


def build_row_count_report(df: DataFrame, table: str) -> DataFrame:
    """Return one row with ``table_name``, ``row_count`` and ``passed`` (true if the table is non-empty)."""
    return df.agg(
        lit(table).alias("table_name"),
        expr("count(*) AS row_count"),
        expr("count(*) > 0 AS passed"),
    )


def require_rows(df: DataFrame, table: str) -> int:
    """Return the row count, or raise ``EmptyTableError`` if it is zero."""
    report = build_row_count_report(df, table).first()
    if not report.passed:
        raise EmptyTableError(f"{table} has no rows")
    logger.info("%s has %d rows", table, report.row_count)
    return report.row_count


def require_published_rows(warehouse: Warehouse, table: str) -> int:
    """Run ``require_rows`` on a published warehouse table."""
    return require_rows(warehouse.read(table), table)


def enforce_quality_rules(report: DataFrame, tolerance: float = 0.0) -> None:
    """Raise ``QualityGateError`` if any rule in a ``check_extract`` report has a failure rate above ``tolerance``."""
    violations = report.filter(
        col("failed_rows") > tolerance * col("checked_rows")
    ).collect()
    if violations:
        raise QualityGateError(
            "; ".join(
                f"{row.table_name} {row.rule}: {row.failed_rows} of {row.checked_rows} rows"
                for row in violations
            )
        )
    logger.info("No rule fails on more than %g%% of its rows", 100 * tolerance)
