"""Revenue ledger of dated entries. Refunds are booked on the day they occur, so closed days are never restated."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when, zeroifnull

from ordermart.functions.dates import to_utc_date
from ordermart.functions.money import multiply_by_count
from ordermart.operators.changes import (
    snapshot_to_changes,
    is_not_deleted,
    scan_change_log,
)
from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.scans import max_before
from ordermart.plans.facts import count_header_copies, order_amounts
from ordermart.schemas import CANCELLED, COMPLETED, RETURNED

_SALE = "sale"


def build_ledger_entries(
    orders: DataFrame,
    lines: DataFrame,
    order_updates: DataFrame,
    changes_per_task: int = 100_000,
) -> DataFrame:
    """Build ledger entries with ``order_id``, ``change_id``, ``booking_day``, ``entry_type`` and exact ``amount``.

    An order's *weight* is the multiplier applied to its line total. It starts as the order's number of completed
    rows, which are booked as sales on their order days. Changes apply in effective order, setting the weight to 1
    if the new status is completed and to 0 otherwise. A change that alters the weight is booked on the change date
    as a ``sale``, ``return``, ``cancellation`` or ``correction``. An order's entries therefore sum to its final
    weight times its line total.

    Orders without an id or without lines are not booked, and duplicate change events count once.
    """
    headers = count_header_copies(orders, ["order_day"])
    opening_entries = headers.selectExpr(
        "order_id",
        "order_day AS booking_day",
        f"'{_SALE}' AS entry_type",
        "copies AS step",
    )
    entries = union_all(
        [
            opening_entries,
            _compute_weight_changes(orders, order_updates, changes_per_task),
        ]
    )
    amount = multiply_by_count(zeroifnull("amount"), col("step"))
    with_amounts = splittable_join(entries, order_amounts(lines), "order_id")
    return with_amounts.select(
        "order_id", "change_id", "booking_day", "entry_type", amount.alias("amount")
    )


def _compute_weight_changes(
    orders: DataFrame, order_updates: DataFrame, changes_per_task: int
) -> DataFrame:
    status = when(is_not_deleted(), col("order_status"))
    reason = (
        when(status == RETURNED, "return")
        .when(status == CANCELLED, "cancellation")
        .otherwise("correction")
    )
    weight = status.eqNullSafe(COMPLETED).cast("bigint").alias("weight")
    changes = order_updates.select(
        "order_id", "changed_at", "change_id", weight, reason.alias("reason")
    )
    opening_weights = snapshot_to_changes(
        count_header_copies(orders).withColumnRenamed("copies", "weight")
    ).drop("change_type")
    log = union_all([opening_weights, changes]).filter("order_id IS NOT NULL")
    return scan_change_log(
        log, order_updates, "order_id", _steps, changes_per_task
    ).select(
        "order_id",
        "change_id",
        to_utc_date("changed_at").alias("booking_day"),
        when(col("step") > 0, _SALE).otherwise(col("reason")).alias("entry_type"),
        "step",
    )


def _steps(log: DataFrame, scanned: Callable[..., DataFrame]) -> DataFrame:
    """Return the changes with a non-zero weight delta (``step``).

    A duplicate change sorts right after the original and has a zero delta, so the log needs no deduplication.
    """
    sort_columns = ["changed_at", "change_id"]
    with_previous = scanned(
        log,
        ["order_id"],
        sort_columns,
        previous=max_before(struct(*sort_columns, "weight")),
    )
    with_delta = with_previous.withColumn(
        "step", expr("weight - zeroifnull(previous.weight)")
    )
    return with_delta.filter("change_id IS NOT NULL AND step != 0")
