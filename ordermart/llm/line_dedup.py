"""Deduplicate runs of lines across a corpus using a suffix array, in pure Spark SQL.

Lines are split on line feeds and compared verbatim using a 63-bit hash. Blank lines have no position: they neither
count towards a run nor interrupt one. *Earlier* means a smaller ``doc_id``, or a smaller position in the same document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    min_by,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermart.llm.frames import (
    broadcast_if_small,
    get_document_texts,
    deduplicate_by_id,
    stored,
)
from ordermart.llm.suffix_array import (
    compute_lcp,
    find_lcp_intervals,
    find_candidate_suffixes,
    sort_suffixes,
)
from ordermart.operators.joins import splittable_join
from ordermart.scratch import scratch_scope, create_session_folder


def find_repeated_line_runs(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Find maximal runs in which every line is part of ``min_lines`` consecutive lines that also occur earlier.

    Returns ``doc_id``, the run's ``start`` and ``stop`` among the non-blank lines, and ``source_id``, the first
    document containing the run's leading lines. Nulls and duplicate ids are handled as in ``delete_repeated_lines``.
    """
    return _find_duplicate_runs(get_document_texts(docs), min_lines)


def delete_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove the runs found by ``find_repeated_line_runs`` from each ``text``, preserving all other columns.

    The first occurrence of a run is kept. Blank lines inside a run are removed with it, and a document is dropped
    if only blank lines would remain. Null, empty and blank texts are unchanged, and there is no limit on the line
    count. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated (see ``deduplicate_by_id``).
    Empty input produces empty output.
    """
    deduplicated = deduplicate_by_id(docs, "doc_id", "text")
    runs = _find_duplicate_runs(deduplicated.select("doc_id", "text"), min_lines)
    runs_by_doc = runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("runs")
    )
    runs_by_doc = broadcast_if_small(runs_by_doc, gathered_from=runs)
    joined = deduplicated.select("doc_id", struct("*").alias("row")).join(
        runs_by_doc, "doc_id", "left"
    )
    # Wrap each expression in explode so that Spark does not re-evaluate it at every reference.
    for name, value in (
        ("lines", split("row.text", "\n")),
        ("numbers", _line_numbers()),
        ("rest", _text_without_runs()),
    ):
        joined = joined.withColumn(
            name, explode(array(when(col("runs").isNotNull(), value)))
        )
    filtered = joined.filter(col("rest").isNull() | _has_content(col("rest")))
    return filtered.select(
        col("row").withField("text", coalesce("rest", "row.text")).alias("row")
    ).select("row.*")


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _find_duplicate_runs(texts: DataFrame, min_lines: int) -> DataFrame:
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    spark = texts.sparkSession
    lines = texts.select(
        "doc_id", posexplode(F.filter(split("text", "\n"), _has_content))
    )
    symbols = lines.select("doc_id", "pos", shiftrightunsigned(xxhash64("col"), 1))
    output_path = f"{create_session_folder(spark)}/runs"
    with scratch_scope(spark):
        suffixes = find_candidate_suffixes(
            stored(symbols.toDF("doc_id", "position", "symbol")), min_lines
        )
        ranked = sort_suffixes(suffixes)
        intervals = find_lcp_intervals(compute_lcp(ranked, suffixes), min_lines)
        matches = splittable_join(ranked, intervals, "rank")
        return stored(
            _merge_overlapping_runs(
                matches.filter("doc_id != source_id OR position != source_position")
            ),
            output_path,
        )


def _merge_overlapping_runs(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    by_position = Window.partitionBy("doc_id").orderBy("position")
    matches = matches.withColumn("stop", expr("position + depth"))
    prev_max_stop = F.max("stop").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn(
        "opens", col("position") > coalesce(prev_max_stop, lit(-1))
    )
    runs = matches.withColumn("run", count_if("opens").over(by_position)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(
        F.min("position").alias("start"),
        F.max("stop").alias("stop"),
        min_by("source_id", "position").alias("source_id"),
    ).drop("run")


def _line_numbers() -> Column:
    """Return the original zero-based line number of each non-blank line."""
    return array_compact(
        transform("lines", lambda line, index: when(_has_content(line), index))
    )


def _text_without_runs() -> Column:
    """Rebuild the text from the lines outside the duplicate runs."""
    starts = array_prepend(
        transform("runs.stop", lambda stop: get("numbers", stop - 1) + 1), 0
    )
    ends = array_append(
        transform("runs.start", lambda start: get("numbers", start)), size("lines")
    )
    segments = zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return array_join(flatten(segments), "\n")
