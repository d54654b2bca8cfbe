"""Assemble CSV lines into records in parallel when quoted fields contain line breaks.

Spark parses a multiline CSV file in a single task. However, each line is a transition between two states (inside or
outside a quoted field), and transitions can be composed: first over the lines of each split, then across splits.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    instr,
    lag,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
)

# Zero or more complete fields, then an unclosed quoted field. An opening quote only counts at the start of a field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_SPLIT_KEYS = ("file", "split")


def has_only_single_line_records(lines_df: DataFrame) -> bool:
    """Return True if no line has an unclosed quoted field or an embedded carriage return."""
    value = col("value")
    has_embedded_cr = value.contains("\r") & (instr(value, "\r") < length(value))
    return (
        lines_df.filter(_has_unclosed_quote(value) | has_embedded_cr).limit(1).count()
        == 0
    )


def assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return each non-blank record's text (``value``) and zero-based position in its file (``number``).

    ``lines_df`` must be a scan of LF-delimited text files. The query fails if a file ends inside a quoted field.
    """
    states_df = _track_quote_states(lines_df)
    # Avoid a broadcast join: start states have one partition per file, so each file would be parsed in a single task.
    joined_df = states_df.join(
        _resolve_split_start_states(states_df).hint("shuffle_hash"), list(_SPLIT_KEYS)
    ).selectExpr(
        *_SPLIT_KEYS,
        "line",
        "value",
        "has_text",
        "records_before + IF(starts_inside, ended_if_inside, ended_if_outside) AS ended",
        "IF(starts_inside, if_inside, if_outside) AS is_open",
    )
    fragments_df = joined_df.filter("is_open OR has_text").withColumn(
        "number", expr("ended - IF(is_open, 0, 1)")
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    record = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "")
    return (
        fragments_df.groupBy("file", "number").agg(record.alias("value")).drop("file")
    )


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _compose_quote_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row ``if_outside`` and ``if_inside`` transitions with cumulative ones over ``window``.

    Each row preserves, toggles or resets the state to a constant. Only the last reset and later toggles matter.
    """
    parity_df = df.withColumn(
        "swapped", count_if(expr("if_outside AND NOT if_inside")).over(window) % 2 == 1
    )
    reset = last(
        expr("IF(if_outside = if_inside, if_outside != swapped, NULL)"),
        ignorenulls=True,
    ).over(window)
    start_states = {"if_outside": False, "if_inside": True}
    end_states = {
        name: coalesce("fixed", lit(start)) != col("swapped")
        for name, start in start_states.items()
    }
    return (
        parity_df.withColumn("fixed", reset)
        .withColumns(end_states)
        .drop("swapped", "fixed")
    )


def _track_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute the quote state and completed record count after each line, for both start states of its split."""
    value = col("value")
    transitions_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
        value.rlike(r"[^\x00-\x20]").alias("has_text"),
        _has_unclosed_quote(value).alias("if_outside"),
        (~value.contains('"') | _has_unclosed_quote(concat(lit('"'), value))).alias(
            "if_inside"
        ),
    )
    window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    record_counts = {
        f"ended_{state}": count_if(~col(state) & col("has_text")).over(window)
        for state in ("if_outside", "if_inside")
    }
    return _compose_quote_transitions(transitions_df, window).withColumns(
        record_counts | {"is_last": lead("line").over(window).isNull()}
    )


def _resolve_split_start_states(states_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``) and record offset (``records_before``)."""
    window = Window.partitionBy("file").orderBy("split")
    splits_df = _compose_quote_transitions(states_df.filter("is_last"), window)
    is_truncated = col("if_outside") & lead("split").over(window).isNull()
    truncation_error = raise_error(concat("file", lit(" ends inside a quoted field")))
    starts_inside = when(is_truncated, truncation_error).otherwise(
        lag("if_outside", 1, False).over(window)
    )
    record_count = expr("IF(starts_inside, ended_if_inside, ended_if_outside)")
    record_offset = (F.sum(record_count).over(window) - record_count).alias(
        "records_before"
    )
    return splits_df.withColumn("starts_inside", starts_inside).select(
        *_SPLIT_KEYS, "starts_inside", record_offset
    )
