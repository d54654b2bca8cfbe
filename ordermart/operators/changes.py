"""Operators for CDC logs, whose rows hold ``change_id``, ``changed_at``, ``change_type``, a key and its new values."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermart.operators.dedupe import top_per_group
from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.scans import (
    max_before,
    min_after,
    sum_before,
    with_scans,
    with_window_scans,
)
from ordermart.operators.skew import find_hot_keys, split_by_hot_keys

DELETE = "delete"
LOG_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "change_type": "string",
}


def is_not_deleted() -> Column:
    """Return a null-safe predicate that matches every change except deletes."""
    return ~col("change_type").eqNullSafe(DELETE)


def snapshot_to_changes(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to change records with null metadata, which are treated as older than any change."""
    return snapshot.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in LOG_COLUMNS.items()}
    )


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key by ``changed_at``, even if logged out of order. ``change_id`` breaks ties."""
    newest_first = [desc_nulls_last("changed_at"), desc_nulls_last("change_id")]
    return top_per_group(changes, keys, newest_first, 1, "_position").drop("_position")


def get_deleted_keys(changes: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys whose latest change is a delete."""
    return (
        get_latest_changes(changes.filter(col(key).isNotNull()), key)
        .filter(~is_not_deleted())
        .select(key)
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply each key's latest change to ``snapshot`` as an upsert or delete of all rows with that key."""
    latest = get_latest_changes(changes.filter(col(key).isNotNull()), key)
    unchanged = splittable_join(snapshot, latest.select(key), key, "left_anti")
    return union_all([unchanged, latest.filter(is_not_deleted())]).select(
        *snapshot.columns
    )


def split_change_log(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change log into ``num_batches`` ordered, equal-width ``change_id`` ranges. Some may be empty."""
    min_id, max_id = changes.agg(
        zeroifnull(F.min("change_id")), zeroifnull(F.max("change_id"))
    ).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        changes.filter(col("change_id").between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]


def build_scd2_history(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    changes_per_task: int = 100_000,
) -> DataFrame:
    """Build an SCD Type 2 history: one row per period in which a key existed with unchanged ``tracked_cols``.

    Periods are numbered by ``version`` and run from ``valid_from`` (inclusive, null for the snapshot row) to
    ``valid_to`` (exclusive, null while current). Timestamp ties are resolved by the highest ``change_id``.
    Hot keys with more than ``changes_per_task`` changes are processed in slices across multiple tasks.
    """
    change_log = union_all([snapshot_to_changes(snapshot), changes]).filter(
        col(key).isNotNull()
    )
    states = top_per_group(
        change_log, [key, "changed_at"], [desc("change_id")], 1, "_position"
    ).select(
        key, "changed_at", when(is_not_deleted(), struct(*tracked_cols)).alias("state")
    )
    return scan_change_log(
        states, changes, key, partial(_build_validity_periods, key), changes_per_task
    )


def scan_change_log(
    change_log: DataFrame,
    changes: DataFrame,
    key: str,
    transform: Callable[..., DataFrame],
    changes_per_task: int,
) -> DataFrame:
    """Apply ``transform(df, scanned)`` to a log, using sliced scans for hot keys in ``changes`` and window scans otherwise."""
    hot_keys = find_hot_keys(changes, key, changes_per_task)
    if hot_keys.isEmpty():
        return transform(change_log, with_window_scans)
    ordinary_df, hot_df = split_by_hot_keys(change_log, hot_keys, key)
    return transform(ordinary_df, with_window_scans).unionByName(
        transform(hot_df, with_scans)
    )


def _build_validity_periods(
    key: str, states: DataFrame, scanned: Callable[..., DataFrame]
) -> DataFrame:
    with_previous = scanned(
        states,
        [key],
        ["changed_at"],
        previous=max_before(struct("changed_at", "state")),
    )
    transitions = with_previous.filter("state IS DISTINCT FROM previous.state").drop(
        "previous"
    )
    periods = scanned(
        transitions,
        [key],
        ["changed_at"],
        earlier_versions=sum_before(col("state").isNotNull().cast("int")),
        valid_to=min_after("changed_at"),
    )
    return periods.filter("state IS NOT NULL").selectExpr(
        key,
        "CAST(earlier_versions + 1 AS int) AS version",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
