"""As-of (point-in-time) joins: look up the version of a record that was valid at a given time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, struct, unix_micros

from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.scans import max_before, with_scans
from ordermart.operators.skew import find_hot_keys, split_by_hot_keys
from ordermart.scratch import materialize

MAX_SHORT_HISTORY_ROWS = 64
_MAX_TIMESTAMP = 2**63 - 1


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time_col: str,
    output_col: str,
    hot_key_threshold: int = MAX_SHORT_HISTORY_ROWS,
) -> DataFrame:
    """Join each event to its key's latest change at or before ``event_time_col``, as the struct ``output_col``.

    Changes are ordered by ``changed_at``, where null is the earliest possible time, and then by ``change_id``.
    The struct is null if there is no such change, or if the event's key or time is null.

    Keys with at most ``hot_key_threshold`` versions use a range join. For hot keys, events and changes are
    unioned and scanned in time order, so the cost scales with the sum of their row counts, not the product.
    """
    value_cols = [
        name for name in changes.columns if name not in (key, "changed_at", "change_id")
    ]
    valid_from = coalesce(unix_micros("changed_at"), lit(-_MAX_TIMESTAMP)).alias(
        "_since"
    )
    versions = changes.filter(col(key).isNotNull()).select(
        key, valid_from, "change_id", struct(*value_cols).alias(output_col)
    )
    hot_keys = find_hot_keys(versions, key, hot_key_threshold)
    if hot_keys.isEmpty():
        return _as_of_by_range_join(events, versions, key, event_time_col, output_col)
    split_events = split_by_hot_keys(materialize(events), hot_keys, key)
    split_versions = split_by_hot_keys(versions, hot_keys, key)
    ordinary_df = _as_of_by_range_join(
        split_events.ordinary, split_versions.ordinary, key, event_time_col, output_col
    )
    hot_df = _as_of_by_union_scan(
        split_events.hot, split_versions.hot, key, event_time_col, output_col
    )
    return ordinary_df.unionByName(hot_df).select(*events.columns, output_col)


def _as_of_by_range_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    output_col: str,
) -> DataFrame:
    valid_to = lead("_since", default=_MAX_TIMESTAMP).over(
        Window.partitionBy(key).orderBy("_since", "change_id")
    )
    periods = versions.select(key, "_since", valid_to.alias("_until"), output_col)
    event_micros = unix_micros(event_time_col)
    in_period = (col("_since") <= event_micros) & (event_micros < col("_until"))
    return splittable_join(events, periods, key, "left", also=in_period).drop(
        "_since", "_until"
    )


def _as_of_by_union_scan(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    output_col: str,
) -> DataFrame:
    timeline = union_all(
        [
            events.withColumns(
                {"_since": unix_micros(event_time_col), "_is_event": lit(True)}
            ),
            versions.select(
                key,
                "_since",
                struct("_since", "change_id", output_col).alias("_version"),
            ),
        ]
    )
    # Nulls sort first: changes precede events with the same timestamp, and an event with a null time precedes all changes.
    scanned = with_scans(
        timeline, [key], ["_since", "_is_event"], _latest=max_before("_version")
    )
    return scanned.filter("_is_event").select(
        *events.columns, col("_latest")[output_col].alias(output_col)
    )
