"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008) in pure Spark SQL.

A *window* is a span of consecutive words in a benchmark item, represented as a set of positional shingles.
A document span of the same length matches the window if it has enough of those shingles at the same positions.
Requiring all of them gives an exact match. Any matching span must include some of the window's rarest shingles,
so only those are joined with the corpus, and common phrases produce no candidates.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ordermart.llm.frames import broadcast_if_small, get_document_texts, stored
from ordermart.operators.joins import splittable_join

# Matches runs of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Report which words of each document fall within a match of a benchmark window.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``hit_positions`` (zero-based word indices) and the sorted
    ``item_ids`` of the matched windows. ASCII letters are lowercased, and words are split on ASCII punctuation and
    whitespace. An item with fewer than ``window_words`` words forms a single window. ``containment`` is the
    fraction of a window's shingles that must match; values below 1 also detect windows with substituted words.

    Null and empty texts have no words. Documents and items with a null id are dropped. Documents are deduplicated
    by ``doc_id`` (see ``deduplicate_by_id``), whereas every text of an ``item_id`` is used. Other columns are
    ignored, and an empty benchmark produces no hits.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    texts = get_document_texts(docs)
    item_windows = stored(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    min_overlap = ceil(
        size("shingles") * lit(containment).cast("decimal(10, 9)")
    ).alias("required")
    windows = stored(
        item_windows.select(
            "window_id", "length", "width", "shingles", min_overlap
        ).distinct()
    )
    window_shingles = windows.select(
        "*", posexplode("shingles").alias("place", "shingle")
    )

    scanned = stored(_find_shingle_hits(texts, window_shingles))
    hits = scanned.filter("shingle IS NOT NULL")
    candidates = stored(
        _generate_candidates(hits, _build_prefix_index(window_shingles, hits))
    )
    matches = stored(_verify_candidates(candidates, texts, windows))
    return _build_report(
        scanned.filter("shingle IS NULL").select("doc_id", "n_words"),
        matches,
        item_windows,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is flagged by ``detect_contamination``, preserving all columns."""
    flagged_ids = stored(
        detect_contamination(docs, benchmark, **options)
        .filter("n_hit > 0")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(flagged_ids),
        docs["doc_id"] == flagged_ids["doc_id"],
        "left_anti",
    )


def _tokenize(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``words`` array. The explode stops Spark from re-tokenizing at every reference."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumn(
        "words", explode(array(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)))
    ).drop("text")


def _hash_shingle(position: Column, width: Column, max_width: int) -> Column:
    """Hash ``width`` words starting at ``position``. Null padding up to ``max_width`` does not affect the hash."""
    return xxhash64(
        *(
            when(width > offset, get("words", position + offset))
            for offset in range(max_width)
        )
    )


def _extract_shingles(start: Column, length: Column, width: Column) -> Column:
    """Return the shingles of a span, each as an array of words."""
    return transform(
        sequence(start + 1, start + 1 + length - width),
        lambda pos: F.slice("words", pos, width),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    items = _tokenize(benchmark.select("item_id", "text").dropna()).filter(
        "size(words) > 0"
    )
    items = items.withColumn("length", least(size("words"), lit(window_words)))
    spans = items.withColumn(
        "start", explode(expr("sequence(0, size(words) - length)"))
    )
    width = least("length", lit(shingle_words))
    return spans.select(
        "item_id",
        unhex(md5(expr("array_join(slice(words, start + 1, length), ' ')"))).alias(
            "window_id"
        ),
        "length",
        width.alias("width"),
        _extract_shingles(col("start"), col("length"), width).alias("shingles"),
    )


def _find_shingle_hits(texts: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return every occurrence of a benchmark shingle in the documents, plus one null-shingle row per document."""
    # Only items shorter than a shingle introduce additional widths.
    widths = [
        width for (width,) in window_shingles.select("width").distinct().collect()
    ] or [1]
    lookup = stored(
        window_shingles.select(
            xxhash64("shingle").alias("shingle"), lit(True).alias("known")
        ).distinct()
    )
    positions = _tokenize(texts).withColumn("width", explode(lit([0, *widths])))
    last_pos = when(col("width") > 0, size("words") - col("width")).otherwise(0)
    positions = positions.filter(last_pos >= 0).withColumn(
        "position", explode(sequence(lit(0), last_pos))
    )
    shingle = when(
        col("width") > 0, _hash_shingle(col("position"), col("width"), max(widths))
    )
    shingles = positions.select(
        "doc_id", size("words").alias("n_words"), "position", shingle.alias("shingle")
    )
    return (
        shingles.join(broadcast_if_small(lookup), "shingle", "left")
        .filter("known OR shingle IS NULL")
        .drop("known")
    )


def _build_prefix_index(window_shingles: DataFrame, hits: DataFrame) -> DataFrame:
    """Index each window by its rarest shingles in the corpus. ``unseen`` counts the shingles outside this prefix.

    A match can miss at most ``size - required`` shingles, so any longer prefix must contain a hit. The prefix
    includes one extra shingle, so that a single chance hit is not enough to produce a candidate.
    """
    frequencies = hits.groupBy("shingle").agg(count("*").alias("frequency"))
    hashed = window_shingles.withColumns(
        {"shingle": xxhash64("shingle"), "size": size("shingles")}
    ).drop("shingles")
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("frequency"), "shingle", "place"
    )
    ranked = splittable_join(hashed, frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = ranked.withColumn("unseen", expr("greatest(required - 2, 0)")).filter(
        "rank <= size - unseen"
    )
    columns = "shingle", "window_id", "place", "length", "width", "required", "unseen"
    return stored(prefixes.filter("frequency IS NOT NULL").select(*columns))


def _generate_candidates(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the spans that lie within their document and can still reach a window's required overlap."""
    in_bounds_hits = (
        hits.join(broadcast_if_small(prefixes), "shingle")
        .withColumn("start", expr("position - place"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
    )
    spans = in_bounds_hits.groupBy(
        "doc_id", "start", "window_id", "length", "width", "required", "unseen"
    ).count()
    return spans.filter("count + unseen >= required").select(
        "doc_id", "start", "window_id", "length", "width"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep the candidates that reach the required overlap when comparing actual words rather than hashes."""
    spans_by_doc = candidates.groupBy("doc_id").agg(
        collect_set(struct("start", "length")).alias("runs")
    )
    candidate_docs = texts.join(
        broadcast_if_small(spans_by_doc.select("doc_id")), "doc_id", "left_semi"
    )
    spans = _tokenize(candidate_docs.join(spans_by_doc.hint("merge"), "doc_id")).select(
        "doc_id", "words", inline("runs")
    )
    spans = spans.withColumn("words", expr("slice(words, start + 1, length)"))
    pairs = candidates.join(spans, ["doc_id", "start", "length"])
    pairs = splittable_join(
        pairs, windows.select("window_id", "shingles", "required"), "window_id"
    )
    match_flags = zip_with(
        "shingles",
        _extract_shingles(lit(0), col("length"), col("width")),
        lambda a, b: a == b,
    )
    overlap = size(array_remove(match_flags, False))
    return pairs.filter(overlap >= col("required")).select(
        "doc_id", "start", "length", "window_id"
    )


def _build_report(
    word_counts: DataFrame, matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    hit_words = matches.select(
        "doc_id", explode(expr("sequence(start, start + length - 1)")).alias("position")
    )
    positions = hit_words.groupBy("doc_id").agg(
        sort_array(collect_set("position")).alias("hit_positions")
    )
    item_matches = splittable_join(
        matches, item_windows.select("window_id", "item_id"), "window_id"
    )
    items = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return word_counts.join(positions.join(items, "doc_id"), "doc_id", "left").select(
        "doc_id",
        col("n_words").cast("long"),
        coalesce(array_size("hit_positions"), lit(0)).cast("long").alias("n_hit"),
        coalesce("hit_positions", array()).alias("hit_positions"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
