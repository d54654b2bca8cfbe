"""Detect and remove exact and near-duplicate passages in a corpus using seed-chain-align.

1. Every short word n-gram is a *seed*. Seeds are short enough that the allowed edits cannot break all of a passage's.
2. Each occurrence of a seed is joined to its first occurrence, so a passage in a million documents costs a million
   rows. In tandem repeats, a seed is joined to its previous occurrence instead, which produces one long match.
3. The matches between a document and each source are grouped into collinear chains, with gap penalties.
4. The words around each chain are fetched from both documents and aligned.
5. A seed's first occurrence may be only a fragment of a passage. Where shared seeds are not covered by an exact
   match, n-grams of the minimum passage length are also looked up, so no exact duplicate is missed.
6. Where shared seeds could still form a near duplicate, their other earlier occurrences are also aligned, earliest
   first, until a passage covers them or the sources are exhausted (``seed_pairs``).

Only A-Z are lowercased, and words are split on ASCII whitespace. *Earlier* means a smaller ``doc_id``, or a smaller
offset in the same document.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    expr,
    inline,
    octet_length,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordermart.llm.arrays import (
    NOT_SPACE,
    sizes_to_offsets,
    to_byte_strings,
    extend_hashes,
    flatten,
    hash_ngrams,
    find_run_starts,
    same_item_mask,
    hash_words,
    find_word_spans,
)
from ordermart.llm.chaining import (
    MAX_GAP_EDITS,
    Alignment,
    Match,
    align,
    align_through,
    find_collinear_chains,
    extend_matches,
)
from ordermart.llm.frames import get_document_texts, stored
from ordermart.llm.seed_pairs import SeedPairs
from ordermart.llm.shared_seeds import (
    Seeds,
    get_duplicate_runs,
    decode_seed_runs,
    find_shared_seeds,
)
from ordermart.llm.tasks import (
    Batches,
    map_batches,
    map_rows,
    iter_text_batches,
    rebatch_by_key,
)
from ordermart.operators.joins import splittable_join, union_all, with_possible_match
from ordermart.scratch import scratch_scope, create_session_folder
from ordermart.session import get_shuffle_partitions

# There is one seed per word, so seeds are shuffled one shard at a time and only the shared ones stay on disk.
_SEED_SHARDS = 4
# Target input per seed comparison task, in bytes of word hashes.
_BUCKET_BYTES = 4 << 20
# The combined chain excerpts are larger than the corpus, so they are also shuffled one shard at a time.
_CHAIN_SHARDS = 3
# A seed that recurs within this many words is treated as a tandem repeat.
_MAX_PERIOD = 10
# Growth factor for the number of secondary sources tried in each pass.
_SOURCE_GROWTH = 32
_WORD_HASH_DTYPE = np.dtype("<u4")
_CHAIN_SCHEMA = "doc_id long, chain long, source_id long, matches array<array<long>>"
_ALIGNMENT_FIELDS = (
    "start: long, stop: long, source_start: long, source_stop: long, edits: long"
)

_Chains = Iterator[tuple[int, int, list[list[int]]]]
_ChainFinder = Callable[[pa.RecordBatch], _Chains]


@dataclass(frozen=True)
class PassageConfig:
    """Matching thresholds: a passage has at least ``min_words`` words and at most ``1 - min_identity`` edits per word.

    ``seed_words`` is the seed length. It defaults to the largest value that leaves two seeds intact in every passage,
    since an edit breaks only the seeds that contain it. Longer seeds, or subsampling with ``seed_spacing``, still
    find all exact duplicates but may miss near duplicates.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int | None = None
    seed_spacing: int = 1

    def __post_init__(self):
        if self.seed_words is None:
            max_seed_words = int(
                (self.min_words - 1) / (self.edit_rate * self.min_words + 1)
            )
            object.__setattr__(self, "seed_words", max(max_seed_words, 1))
        if self.seed_words + 2 * self.seed_spacing - 1 > self.min_words:
            raise ValueError("The shortest passage must be sure to hold two seeds")

    @property
    def edit_rate(self) -> float:
        """Maximum number of edits per word in a passage."""
        return round(1 - self.min_identity, 9)


def find_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return duplicate passages with their ``doc_id``, ``source_id``, word range in each, and number of ``edits``.

    Ranges are half-open: ``[start, stop)`` and ``[source_start, source_stop)``. Ranges in the same document may
    partially overlap. Nulls and duplicate ids are handled as in ``remove_repeated_passages``.
    """
    return _find_passages(get_document_texts(docs), rules)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove duplicate passages from each document, keeping the first occurrence.

    Returns ``doc_id``, the remaining ``text``, the ``n_removed`` word count, the ``source_ids`` of the removed words,
    and the ``passages`` reported by ``find_repeated_passages``. Null and fully duplicated texts become empty. Texts
    are never truncated. Rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``
    (``deduplicate_by_id``), other columns are ignored, and empty input returns no rows.
    """
    texts = get_document_texts(docs)
    sorted_passages = sort_array(
        collect_set(struct(*Alignment._fields, "source_id"))
    ).alias("passages")
    passages_by_doc = (
        _find_passages(texts, rules)
        .groupBy("doc_id")
        .agg(sorted_passages)
        .hint("merge")
    )
    joined = texts.join(passages_by_doc, "doc_id", "left").withColumn(
        "passages", coalesce("passages", array())
    )
    # Avoid serializing unchanged texts to the Python workers.
    affected_text = when(size("passages") > 0, col("text").cast("binary"))
    cleaned = arrow_udf(_remove_passages, "text binary, n_removed long")(
        affected_text, "passages.start", "passages.stop"
    )
    return joined.withColumn("cut", cleaned).selectExpr(
        "doc_id",
        "coalesce(string(cut.text), text) AS text",
        "cut.n_removed",
        "sort_array(array_distinct(passages.source_id)) AS source_ids",
        "passages",
    )


def _find_passages(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    spark = texts.sparkSession
    output_path = f"{create_session_folder(spark)}/passages"
    with scratch_scope(spark):
        texts = stored(map_batches(texts, _hash_texts, "doc_id long, text binary"))
        seeds = _materialize_shared_seeds(texts, rules)
        chains = stored(
            map_batches(seeds, partial(_chain_seed_batches, rules=rules), _CHAIN_SCHEMA)
        )
        shards = (
            chains.filter(pmod(xxhash64("doc_id"), _CHAIN_SHARDS) == shard_id)
            for shard_id in range(_CHAIN_SHARDS)
        )
        aligned = union_all(
            _align_chains(shard, texts, rules.min_words, rules) for shard in shards
        )
        passages = aligned.select("doc_id", "source_id", inline("passages"))
        primary_passages = stored(
            passages.unionByName(_find_exact_repeats(aligned, rules.min_words))
        )
        return stored(
            _drop_nested_passages(
                _add_secondary_source_passages(primary_passages, seeds, texts, rules)
            ),
            output_path,
        )


def _hash_texts(batches: Batches) -> Batches:
    """Replace each text with its word hashes, which are all the search needs."""
    for doc_ids, texts in iter_text_batches(batches, 1 << 20):
        hashed = [hash_words(text).tobytes() for text in to_byte_strings(texts)]
        yield pa.record_batch(
            [doc_ids, pa.array(hashed, pa.binary())], ["doc_id", "text"]
        )


def _add_secondary_source_passages(
    passages: DataFrame, seeds: DataFrame, texts: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Add the passages whose source is not the first occurrence of their seeds."""
    search = SeedPairs(rules.min_words, rules.seed_words, rules.edit_rate)
    pairs = stored(search.open_pairs(seeds, passages))
    if pairs.isEmpty():
        return passages
    sources = search.sources(pairs, seeds, passages.filter("edits = 0"))
    ranks = range(1)
    pairs, witnesses = search.with_witnesses(
        search.with_source(pairs, sources, 0), sources, texts
    )
    while not pairs.isEmpty():
        chains = _build_chains(
            search.anchors(pairs, sources, witnesses, ranks),
            partial(_find_secondary_chains, rules=rules),
        )
        new_passages = _align_chains(chains, texts, 3 * rules.min_words, rules).select(
            "doc_id", "source_id", inline("passages")
        )
        passages = passages.unionByName(new_passages)
        pairs = search.untried(pairs, sources, ranks)
        ranks = range(ranks.stop, ranks.stop * _SOURCE_GROWTH)
        if not (pairs.isEmpty() or new_passages.isEmpty()):
            pairs = stored(search.still_open(pairs, seeds, passages, new_passages))
    return passages


def _build_chains(anchors: DataFrame, find_chains: _ChainFinder) -> DataFrame:
    sorted_anchors = anchors.repartition("doc_id").sortWithinPartitions(
        *anchors.columns
    )
    return stored(
        map_batches(
            sorted_anchors,
            lambda batches: _build_chain_batches(
                rebatch_by_key(batches, "doc_id"), find_chains
            ),
            _CHAIN_SCHEMA,
        )
    )


def _align_chains(
    chains: DataFrame, texts: DataFrame, margin: int, rules: PassageConfig
) -> DataFrame:
    schema = f"doc_id long, source_id long, passages array<struct<{_ALIGNMENT_FIELDS}>>, unexplained map<long, long>"
    return stored(
        map_rows(
            _add_excerpts(chains, texts, margin),
            partial(_align_chain, rules=rules),
            schema,
        )
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are fully contained in another passage."""
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", desc("stop"), "edits", "source_id", "source_start"
    )
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", prev_max_stop)
        .filter("stop > zeroifnull(reached)")
        .drop("reached")
    )


def _materialize_shared_seeds(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    """Store the occurrences of the seeds that occur more than once, a row for each text."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_extractors = [
        partial(_extract_seeds, rules=rules, share=shard_id)
        for shard_id in range(_SEED_SHARDS)
    ]
    return stored(
        find_shared_seeds(
            texts,
            shard_extractors,
            _buckets(texts.sparkSession, total_bytes // _SEED_SHARDS),
        )
    )


def _buckets(spark: SparkSession, word_bytes: int) -> int:
    return max(word_bytes // _BUCKET_BYTES + 1, spark.sparkContext.defaultParallelism)


def _extract_seeds(
    batches: Batches, rules: PassageConfig, share: int
) -> Iterator[Seeds]:
    """Yield each document's seeds in shard ``share``. A spacing above 1 selects minimizers (Schleimer et al., 2003).

    For a seed in a tandem repeat, ``period`` is the distance to its previous occurrence.
    """
    for doc_ids, texts in iter_text_batches(batches, 1 << 20):
        words, byte_offsets = flatten(texts)
        doc_offsets = byte_offsets // _WORD_HASH_DTYPE.itemsize
        hashes = hash_ngrams(words.view(_WORD_HASH_DTYPE), rules.seed_words).view(
            np.int64
        )
        if len(hashes) < rules.seed_spacing:
            continue
        positions = np.flatnonzero(
            same_item_mask(doc_offsets, rules.seed_words + rules.seed_spacing - 1)
        )
        if rules.seed_spacing > 1:
            positions += sliding_window_view(hashes, rules.seed_spacing).argmin(axis=1)[
                positions
            ]
            positions = positions[find_run_starts(positions)]
        positions = positions[hashes[positions] % _SEED_SHARDS == share]
        rows = np.searchsorted(doc_offsets, positions, "right") - 1
        seeds = hashes[positions]
        order = np.argsort(seeds, kind="stable")
        is_repeat = np.zeros(len(positions), bool)
        is_repeat[order[1:]] = (np.diff(seeds[order]) == 0) & (
            np.diff(rows[order]) == 0
        )
        starts = (positions - doc_offsets[rows]).astype(np.int32)
        distances = np.diff(starts[order])
        periods = np.zeros(len(positions), np.int32)
        periods[order[1:]] = distances * (
            is_repeat[order[1:]] & (distances <= _MAX_PERIOD)
        )
        yield Seeds(doc_ids[rows], starts, seeds, periods, is_repeat)


def _chain_seed_batches(batches: Batches, rules: PassageConfig) -> Batches:
    return _build_chain_batches(
        filter(len, _find_primary_anchors(batches)),
        partial(_find_primary_chains, rules=rules),
    )


def _find_primary_anchors(batches: Batches) -> Batches:
    """Pair each repeated seed with its first occurrence, or with its previous occurrence in a tandem repeat."""
    for _, seeds in decode_seed_runs(batches):
        repeat_indices = np.flatnonzero(seeds.is_later())
        _, doc_ids, starts, periods, source_ids, source_starts = (
            values[repeat_indices] for values in seeds
        )
        sources = np.where(periods, doc_ids, source_ids), np.where(
            periods, starts - periods, source_starts
        )
        yield pa.record_batch(
            [doc_ids, starts, *sources],
            ["doc_id", "start", "source_id", "source_start"],
        )


def _build_chain_batches(doc_batches: Batches, find_chains: _ChainFinder) -> Batches:
    for batch in doc_batches:
        counters = defaultdict(count)
        rows = [
            {
                "doc_id": doc_id,
                "chain": next(counters[doc_id]),
                "source_id": source_id,
                "matches": matches,
            }
            for doc_id, source_id, matches in find_chains(batch)
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _find_primary_chains(anchors: pa.RecordBatch, rules: PassageConfig) -> _Chains:
    """Chain anchors that pair each seed with a single source, its first occurrence."""
    matches = _merge_anchors(anchors, rules)
    dense_starts = {
        (doc_id, start) for doc_id, _, start, *_ in matches[matches[:, -1] > 0].tolist()
    }
    pair_keys = extend_hashes(
        extend_hashes(matches[:, 0].view(np.uint64), np.uint64(1)),
        matches[:, 1].view(np.uint64),
    )
    matches_by_pair = defaultdict(list)
    for doc_id, source_id, *match, _ in matches[
        np.isin(pair_keys, pair_keys[matches[:, -1] > 0])
    ].tolist():
        matches_by_pair[doc_id, source_id].append(match)
    for (doc_id, source_id), matches in matches_by_pair.items():
        for match_chain in _group_into_chains(matches, rules):
            if not _is_isolated_seed(match_chain, rules) and any(
                (doc_id, match[0]) in dense_starts for match in match_chain
            ):
                yield doc_id, source_id, match_chain


def _find_secondary_chains(anchors: pa.RecordBatch, rules: PassageConfig) -> _Chains:
    """Chain anchors that may pair a seed with multiple sources. All exact duplicates have already been found."""
    matches_by_pair = defaultdict(list)
    last_by_diagonal = {}
    for doc_id, start, source_id, source_start in zip(
        *(column.to_numpy().tolist() for column in anchors.columns)
    ):
        diagonal = doc_id, source_id, start - source_start
        if (match := last_by_diagonal.get(diagonal)) and start <= match[0] + match[2]:
            match[2] = start + rules.seed_words - match[0]
        else:
            last_by_diagonal[diagonal] = [start, source_start, rules.seed_words, 0, 0]
            matches_by_pair[doc_id, source_id].append(last_by_diagonal[diagonal])
    return (
        (*pair, match_chain)
        for pair, matches in matches_by_pair.items()
        for match_chain in _group_into_chains(matches, rules)
    )


def _group_into_chains(
    matches: list[list[int]], rules: PassageConfig
) -> Iterator[list[list[int]]]:
    if len(matches) == 1:
        yield matches
        return
    for indices in find_collinear_chains(
        [Match(*match[:3]) for match in matches], rules.min_words
    ):
        yield [matches[index] for index in indices]


def _is_isolated_seed(matches: list[list[int]], rules: PassageConfig) -> bool:
    """Return whether the chain is one seed that cannot be in an exact duplicate. A passage has at least two seeds."""
    *_, length, low, high = matches[0]
    return len(matches) == 1 and length == rules.seed_words and low >= high


def _merge_anchors(anchors: pa.RecordBatch, rules: PassageConfig) -> np.ndarray:
    """Merge overlapping anchors on the same diagonal and drop those too isolated to be part of a passage.

    Each row holds ``doc_id``, ``source_id``, the ``Match`` fields, the range of start offsets of ``min_words``-grams
    that contain one of its seeds and may have only shared seeds, and a flag for sufficient shared seed density.
    """
    doc_ids, starts, source_ids, source_starts = (
        column.to_numpy().astype(np.int64) for column in anchors.columns
    )
    isolation_gap = rules.min_words + 1
    gaps = np.concatenate(
        [
            [isolation_gap],
            np.where(np.diff(doc_ids) == 0, np.diff(starts), isolation_gap),
            [isolation_gap],
        ]
    )
    # Adjacent seeds are at most seed_spacing apart, so a wider gap implies a seed that is not shared.
    run_offsets = np.flatnonzero(gaps > rules.seed_spacing)
    # Include the first period of a tandem repeat in its run, even though those seeds may be first occurrences.
    lows = np.repeat(
        starts[run_offsets[:-1]] - _MAX_PERIOD - 2 * (rules.seed_spacing - 1),
        np.diff(run_offsets),
    )
    highs = (
        np.repeat(starts[run_offsets[1:] - 1], np.diff(run_offsets))
        + rules.seed_words
        + rules.seed_spacing
        - 1
    )

    can_merge = (
        (gaps[1:-1] <= rules.seed_words)
        & (np.diff(source_ids) == 0)
        & (np.diff(starts - source_starts) == 0)
    )
    match_offsets = np.flatnonzero(np.concatenate([[True], ~can_merge, [True]]))
    first = match_offsets[:-1]
    last = match_offsets[1:] - 1
    columns = (
        doc_ids[first],
        source_ids[first],
        starts[first],
        source_starts[first],
        starts[last] + rules.seed_words - starts[first],
        np.maximum(lows[first], starts[first] + rules.seed_words - rules.min_words),
        np.minimum(highs[last] - rules.min_words, starts[last]) + 1,
    )
    is_dense = _seed_density_mask(doc_ids, starts, rules)[first] | (
        columns[-2] < columns[-1]
    )
    return np.stack([*columns, is_dense], axis=1)[
        np.minimum(gaps[first], gaps[first + 1]) < isolation_gap
    ]


def _seed_density_mask(
    doc_ids: np.ndarray, starts: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Flag repeated seeds that lie in a range with enough repeated seeds for a passage of that length.

    An edit breaks at most ``seed_words`` seeds, and every intact seed has an earlier occurrence in the source.
    """
    min_density = 1 - rules.edit_rate * rules.seed_words
    if min_density <= 0 or rules.seed_spacing > 1:
        return np.ones(len(starts), bool)
    indices = np.arange(len(starts))
    gap_costs = np.where(
        np.diff(doc_ids) == 0,
        min_density * np.diff(starts),
        len(starts) + rules.seed_words,
    )
    surplus = indices - np.cumsum(np.append(0, gap_costs))
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    ends = np.searchsorted(
        -suffix_max, (1 - min_density) * rules.seed_words + 0.01 - surplus
    )
    is_long_enough = (
        ends - indices + rules.seed_words - 1 + 0.01 >= min_density * rules.min_words
    )
    return np.maximum.accumulate(ends * is_long_enough) > indices


def _add_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add the word hashes each chain spans in the document and its source, plus ``margin`` words on each side."""
    chains = chains.selectExpr(
        "*",
        f"greatest(matches[0][0] - {margin}, 0) AS origin",
        f"greatest(matches[0][1] - {margin}, 0) AS source_origin",
    )
    excerpt_ranges = chains.withColumn("last", element_at("matches", -1)).selectExpr(
        "doc_id",
        "chain",
        f"""stack(2, doc_id, false, origin, last[0] + last[2] + {margin},
                     source_id, true, source_origin, last[1] + last[2] + {margin}) AS (holder, of_source, low, high)""",
    )
    # Also group by partition so that requests for a heavily copied document do not all end up in one skewed row.
    requests = excerpt_ranges.groupBy("holder", spark_partition_id()).agg(
        collect_list(struct("doc_id", "chain", "of_source", "low", "high")).alias(
            "wanted"
        )
    )
    requested_ids = chains.selectExpr("explode(array(doc_id, source_id)) AS holder")
    candidate_texts = with_possible_match(
        texts.toDF("holder", "text"), requested_ids, "holder", "is_asked"
    ).filter("is_asked")
    joined = splittable_join(
        requests.select("holder", "wanted"), candidate_texts, "holder"
    ).select("wanted", "text")
    excerpts = map_rows(
        joined,
        _extract_excerpts,
        "doc_id long, chain long, of_source boolean, words binary",
    )
    by_chain = excerpts.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_id", "chain"
    ).groupBy("doc_id", "chain")
    excerpt_pairs = by_chain.agg(
        expr("max(words) FILTER (WHERE NOT of_source)").alias("words"),
        expr("max(words) FILTER (WHERE of_source)").alias("source_words"),
    )
    return excerpt_pairs.join(chains, ["doc_id", "chain"]).drop("chain")


def _extract_excerpts(wanted: list[dict], text: bytes) -> Iterator[tuple]:
    for request in wanted:
        words = text[
            request["low"]
            * _WORD_HASH_DTYPE.itemsize : request["high"]
            * _WORD_HASH_DTYPE.itemsize
        ]
        yield request["doc_id"], request["chain"], request["of_source"], words


def _align_chain(
    doc_id: int,
    source_id: int,
    matches: list[list[int]],
    origin: int,
    source_origin: int,
    words: bytes,
    source_words: bytes,
    rules: PassageConfig,
) -> Iterator[tuple]:
    """Yield a chain's aligned passages and the hashes of nearby ``min_words``-grams not covered by an exact match."""
    hashes = np.frombuffer(words, _WORD_HASH_DTYPE)
    text = hashes.tolist()
    source = np.frombuffer(source_words, _WORD_HASH_DTYPE).tolist()
    local_matches = [
        Match(start - origin, source_start - source_origin, length)
        for start, source_start, length, *_ in matches
    ]
    exact_matches = extend_matches(local_matches, text, source)

    def is_far_from_source(candidate: Alignment | Match) -> bool:
        # Repetitive text matches itself at small offsets without being a true duplicate.
        return (
            doc_id != source_id
            or origin + candidate.start - source_origin - candidate.source_start
            >= rules.min_words
        )

    def is_valid_passage(alignment: Alignment) -> bool:
        return (
            is_far_from_source(alignment)
            and alignment.stop - alignment.start >= rules.min_words
        )

    blocks = list(dict.fromkeys(exact_matches))
    passages = []
    # An alignment starts on one of the blocks, or is shifted from it by its leading edits.
    may_be_valid = any(
        is_far_from_source(Match(start + MAX_GAP_EDITS, source_start, 0))
        for start, source_start, _ in blocks
    )
    has_long_block = any(block.length >= rules.min_words for block in blocks)
    if has_long_block or (may_be_valid and _has_enough_words(text, set(source), rules)):
        if may_be_valid:
            passages += filter(
                is_valid_passage, align(blocks, text, source, rules.edit_rate)
            )
        for block in blocks:
            start, source_start, length = block
            if any(p.start <= start <= p.stop - length for p in passages):
                continue
            limits = rules.edit_rate, rules.min_words, rules.seed_words
            if (
                is_far_from_source(block)
                and (alignment := align_through(block, text, source, *limits))
                and is_far_from_source(alignment)
            ):
                passages.append(alignment)
            elif length >= rules.min_words:
                passages.append(
                    Alignment(
                        start, start + length, source_start, source_start + length, 0
                    )
                )

    starts = set()
    for (*_, low, high), block in zip(matches, exact_matches):
        low = max(low - origin, 0)
        high = min(high - origin, len(text) - rules.min_words + 1)
        covered_stop = block.start + block.length - rules.min_words + 1
        starts.update(
            chain(
                range(low, min(high, block.start)), range(max(low, covered_stop), high)
            )
        )
    uncovered_hashes = {
        origin + start: xxh64_intdigest(hashes[start : start + rules.min_words]) >> 1
        for start in starts
    }
    if passages or uncovered_hashes:
        offsets = origin, origin, source_origin, source_origin, 0
        yield doc_id, source_id, [
            tuple(map(sum, zip(passage, offsets))) for passage in passages
        ], uncovered_hashes


def _has_enough_words(
    text: list[int], source_vocab: set[int], rules: PassageConfig
) -> bool:
    """Return whether any passage-length range fits the edit budget, at one edit per word not in ``source_vocab``."""
    in_source = np.frombuffer(
        bytes(chain([True], map(source_vocab.__contains__, text))), bool
    )
    edit_budget = (in_source + (rules.edit_rate - 1)).cumsum()
    return bool(
        (
            edit_budget[rules.min_words :]
            >= np.minimum.accumulate(edit_budget)[: -rules.min_words] - 1e-6
        ).any()
    )


def _find_exact_repeats(aligned: DataFrame, length: int) -> DataFrame:
    """Find duplicates among the ``unexplained`` n-grams of ``length`` words, merging consecutive ones into passages."""
    ngrams = aligned.selectExpr(
        "doc_id", "map_keys(unexplained) AS starts", "map_values(unexplained) AS hashes"
    )
    num_buckets = _buckets(
        ngrams.sparkSession,
        (ngrams.agg(F.sum(size("starts"))).first()[0] or 0) * _WORD_HASH_DTYPE.itemsize,
    )
    ngrams_by_doc = (
        ngrams.filter("size(starts) > 0")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return get_duplicate_runs(
        find_shared_seeds(ngrams_by_doc, [_runs_to_seeds], num_buckets)
    ).selectExpr(
        "doc_id",
        "source_id",
        "start",
        f"start + size + {length - 1} AS stop",
        "source_start",
        f"source_start + size + {length - 1} AS source_stop",
        "0L AS edits",
    )


def _runs_to_seeds(batches: Batches) -> Iterator[Seeds]:
    """Convert hashed n-grams to seeds, deduplicating by document and offset since several chains may emit each one."""
    for batch in rebatch_by_key(batches, "doc_id"):
        doc_ids = (
            batch["doc_id"].take(batch["starts"].value_parent_indices()).to_numpy()
        )
        starts, hashes = (
            batch[name].flatten().to_numpy() for name in ("starts", "hashes")
        )
        _, unique_idx = np.unique(
            (sizes_to_offsets(np.diff(doc_ids) != 0) << 32) + starts, return_index=True
        )
        yield Seeds(
            doc_ids[unique_idx],
            starts[unique_idx],
            hashes[unique_idx],
            np.zeros(len(unique_idx), np.int8),
            np.zeros(len(unique_idx), bool),
        )


def _remove_passages(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    results = [
        (None, 0) if text is None else _remove_word_ranges(text, doc_starts, doc_stops)
        for text, doc_starts, doc_stops in zip(
            to_byte_strings(texts), starts.to_pylist(), stops.to_pylist()
        )
    ]
    return pa.array(results, pa.struct({"text": pa.binary(), "n_removed": pa.int64()}))


def _remove_word_ranges(
    text: bytes, starts: list[int], stops: list[int]
) -> tuple[bytes, int]:
    """Remove sorted word ranges and their trailing whitespace. Return the remaining text and the removed word count."""
    offsets, _ = find_word_spans(
        NOT_SPACE[np.frombuffer(text, np.uint8)], np.array([0, len(text)])
    )
    offsets = np.concatenate([[0], offsets[1:], [len(text)]])
    segments, num_removed, cursor = [], 0, 0
    for start, stop in zip(starts, stops):
        segments.append(text[offsets[cursor] : offsets[start]])
        num_removed += max(stop - max(start, cursor), 0)
        cursor = max(cursor, stop)
    return b"".join([*segments, text[offsets[cursor] :]]), num_removed
