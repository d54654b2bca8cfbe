"""Find sources missed by first-occurrence matching, using pairs of seeds that are one passage length apart.

A seed may occur in any number of short fragments, such as excerpts and frequent lines. No fragment contains two
seeds a full passage length apart, so joining on such pairs excludes all fragments at once.
A pair shared by many documents is looked up only in those that also contain one of its ``witnesses``.

Seeds are the output of ``find_shared_seeds``; passages are rows of ``doc_id``, ``start`` and ``stop``. A pair has
the ``doc_id``, ``start`` and ID of its first ``seed``, the ``far_seed``, and the ``distance`` between the two. If
extending it by one word on either side gives another pair, ``before`` or ``after`` holds the seed ID at that end.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from ordermart.llm.arrays import sizes_to_offsets, concat_ranges
from ordermart.llm.chaining import MAX_GAP_EDITS
from ordermart.llm.frames import stored
from ordermart.llm.shared_seeds import decode_seed_runs
from ordermart.llm.tasks import Batches, map_batches, rebatch_by_key
from ordermart.llm.witnesses import Witnesses
from ordermart.operators.joins import splittable_join, with_possible_match
from ordermart.operators.scans import sum_before, with_scans
from ordermart.session import get_shuffle_partitions

_PAIR_SCHEMA = "doc_id long, start long, distance long, seed long, far_seed long, before long, after long"
_JOIN_KEYS = ["seed", "far_seed"]
_SPAN_COLUMNS = ["doc_id", "start", "distance"]
_EXTENSION_COLUMNS = ["before", "after"]
_SOURCE_ALIASES = {
    name: f"source_{name.removeprefix('doc_')}"
    for name in (*_SPAN_COLUMNS, *_EXTENSION_COLUMNS)
}
_MASK_COLUMNS = ["far_bits", "near_bits"]
_SEED_BATCH_SIZE = 4096
# Up to this many occurrences of a pair, checking them all is cheaper than filtering them first.
_FEW_SOURCES = 8
# The documents of a batch share one range of positions (``places``), spaced so that no pair spans two documents.
_DOC_POSITION_STRIDE = 1 << 32

# Maps each position to the maximum stop of the passages that start at or before it.
_CoverageLookup = Callable[[np.ndarray], np.ndarray]
# Maps each seed to the index range of the seeds it is paired with.
_PartnerFinder = Callable[[np.ndarray, _CoverageLookup], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SeedPairs:
    """Pairs each unedited seed with every seed that could be the first unedited one at the minimum passage length."""

    min_words: int
    seed_words: int
    edit_rate: float

    def open_pairs(self, seeds: DataFrame, passages: DataFrame) -> DataFrame:
        """Return pairs of duplicate seeds that could belong to a passage and span a seed not covered by ``passages``."""
        coverage = passages.groupBy("doc_id").agg(
            sort_array(collect_set(struct("start", "stop"))).alias("covers")
        )
        seeds_with_coverage = seeds.join(coverage, "doc_id", "left").withColumn(
            "covers", coalesce("covers", array())
        )
        return map_batches(seeds_with_coverage, self._open_pairs, _PAIR_SCHEMA)

    def still_open(
        self,
        pairs: DataFrame,
        seeds: DataFrame,
        passages: DataFrame,
        updated_docs: DataFrame,
    ) -> DataFrame:
        """Return the ``pairs`` that remain uncovered after the documents in ``updated_docs`` gained passages."""
        updated_docs = updated_docs.select("doc_id").distinct()
        flagged_dfs = (
            with_possible_match(df, updated_docs, "doc_id", "is_likely")
            for df in (seeds, passages)
        )
        recomputed = self.open_pairs(
            *(df.filter("is_likely").drop("is_likely") for df in flagged_dfs)
        )
        remaining = pairs.join(updated_docs, "doc_id", "left_semi").join(
            recomputed, ["doc_id", "start", "far_seed"], "left_semi"
        )
        return pairs.join(updated_docs, "doc_id", "left_anti").unionByName(remaining)

    def sources(
        self, pairs: DataFrame, seeds: DataFrame, exact_copies: DataFrame
    ) -> DataFrame:
        """Materialize the occurrences of ``pairs``, each with the count of earlier occurrences as its ``rank``.

        Occurrences within ``exact_copies`` are excluded because their originals represent them. Each seed carries
        bitmasks of its required partners, so few irrelevant pairs are generated and shuffled.
        """
        bit_exprs = {name: f"shiftleft(1L, int({name} & 63))" for name in _JOIN_KEYS}
        partner_bits = pairs.selectExpr(
            f"stack(2, seed, {bit_exprs['far_seed']}, 0L, far_seed, 0L, {bit_exprs['seed']})"
        )
        by_seed = partner_bits.toDF("seed", *_MASK_COLUMNS).groupBy("seed")
        seed_masks = stored(
            by_seed.agg(*(bit_or(name).alias(name) for name in _MASK_COLUMNS))
        )
        seed_ids = map_batches(
            seeds, _explode_seed_ids, "doc_id long, start long, seed long"
        )
        prefiltered = with_possible_match(
            seed_ids, seed_masks, "seed", "is_likely"
        ).filter("is_likely")
        candidates = _build_source_pairs(
            splittable_join(prefiltered, seed_masks, "seed"),
            exact_copies,
            self._source_partners,
        )
        matches = stored(
            splittable_join(
                candidates,
                pairs.select(*_JOIN_KEYS).distinct(),
                _JOIN_KEYS,
                "left_semi",
            )
        )
        return stored(
            with_scans(
                matches, _JOIN_KEYS, _SPAN_COLUMNS, rank=sum_before(lit(1))
            ).withColumnsRenamed(_SOURCE_ALIASES)
        )

    def with_source(self, pairs: DataFrame, sources: DataFrame, rank: int) -> DataFrame:
        """Materialize the pairs whose source at ``rank`` precedes them.

        Ranks follow corpus order, so the other pairs have no earlier sources left.
        """
        return stored(
            splittable_join(
                pairs,
                sources.filter(col("rank") == rank),
                _JOIN_KEYS,
                "left_semi",
                self._earlier,
            )
        )

    def with_witnesses(
        self, pairs: DataFrame, sources: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, Witnesses]:
        """Materialize ``pairs``, adding ``occurrences`` and the witnesses' ``place`` and ``holders`` to frequent ones."""
        high_ranks_by_pair = sources.filter(col("rank") >= _FEW_SOURCES).groupBy(
            *_JOIN_KEYS
        )
        frequent_pairs = stored(
            high_ranks_by_pair.agg((F.max("rank") + 1).alias("occurrences"))
        )
        source_spans = (
            splittable_join(sources, frequent_pairs, _JOIN_KEYS, "left_semi")
            .select(*map(_SOURCE_ALIASES.get, _SPAN_COLUMNS))
            .toDF(*_SPAN_COLUMNS)
        )
        longest_spans = stored(
            source_spans.groupBy("doc_id", "start").agg(
                F.max("distance").alias("distance")
            )
        )
        pairs_with_counts = stored(
            splittable_join(pairs, frequent_pairs, _JOIN_KEYS, "left")
        )
        witnesses = Witnesses(
            pairs_with_counts.filter("occurrences IS NOT NULL"),
            longest_spans,
            texts,
            self.seed_words,
        )
        return (
            stored(pairs_with_counts.join(witnesses.of_spans(), _SPAN_COLUMNS, "left")),
            witnesses,
        )

    def untried(self, pairs: DataFrame, sources: DataFrame, ranks: range) -> DataFrame:
        """Materialize the pairs that still have unchecked sources after calling ``anchors`` with ``ranks``."""
        return self.with_source(
            pairs.filter(~_has_low_doc_frequency(ranks)), sources, ranks.stop
        )

    def anchors(
        self, pairs: DataFrame, sources: DataFrame, witnesses: Witnesses, ranks: range
    ) -> DataFrame:
        """Match both seeds of each pair to earlier sources: ``doc_id``, ``start``, ``source_id``, ``source_start``.

        A pair is joined to its sources in ``ranks`` or, if its witnesses occur in fewer documents, to all remaining
        sources in those documents. A match is skipped when pair and source share an extension seed, because the
        extended pair represents it.
        """
        sources = sources.filter(col("rank") >= ranks.start)
        columns = [*_SPAN_COLUMNS, *_JOIN_KEYS, *_EXTENSION_COLUMNS]
        selective_pairs = pairs.filter(_has_low_doc_frequency(ranks))
        other_pairs = pairs.filter(~_has_low_doc_frequency(ranks))
        matches = splittable_join(
            other_pairs.select(*columns),
            sources.filter(col("rank") < ranks.stop),
            _JOIN_KEYS,
        )
        if not selective_pairs.isEmpty():
            candidates = witnesses.possible_sources(
                selective_pairs.select("doc_id", "place")
            )
            pair_candidates = splittable_join(
                selective_pairs.select(*columns, "place"),
                candidates,
                ["doc_id", "place"],
            )
            matches = matches.unionByName(
                splittable_join(
                    pair_candidates.drop("place"), sources, [*_JOIN_KEYS, "source_id"]
                )
            )
        matches = matches.filter(
            "(before = source_before OR after = source_after) IS NOT TRUE"
        )
        endpoints_expr = "stack(2, start, source_id, source_start, start + distance, source_id, source_start + source_distance)"
        endpoints = matches.filter(self._earlier).selectExpr(
            "doc_id", f"{endpoints_expr} AS (start, source_id, source_start)"
        )
        return endpoints.filter(self._earlier).distinct()

    @property
    def _earlier(self) -> Column:
        return expr(
            f"source_id < doc_id OR (source_id = doc_id AND source_start + {self.min_words} <= start)"
        )

    @property
    def _distances(self) -> range:
        min_distance = self.min_words - self.seed_words
        return range(min_distance, min_distance + MAX_GAP_EDITS * self.seed_words + 1)

    @property
    def _source_distances(self) -> range:
        # Insertions and deletions make the distance in a source differ from that in its copy.
        slack = math.ceil(self.edit_rate * (self._distances.stop + self.seed_words))
        return range(
            max(self._distances.start - slack, 1), self._distances.stop + slack
        )

    def _open_pairs(self, batches: Batches) -> Batches:
        for docs, seeds in decode_seed_runs(batches):
            doc_offsets = (
                np.repeat(
                    np.arange(len(docs)), docs["covers"].value_lengths().to_numpy()
                )
                * _DOC_POSITION_STRIDE
            )
            starts, stops = (
                np.append(0, doc_offsets + field.to_numpy())
                for field in docs["covers"].flatten().flatten()
            )
            coverage_end = partial(_value_at, starts, np.maximum.accumulate(stops))
            places = seeds.row * _DOC_POSITION_STRIDE + seeds.start
            seed_ids = seeds.names()
            duplicate_indices = np.flatnonzero(seeds.is_later())
            is_same_doc = seeds.source_id == seeds.doc_id
            columns = (
                seeds.doc_id[duplicate_indices],
                places[duplicate_indices],
                seed_ids[duplicate_indices],
            )
            for near, far, pairs in _generate_pairs(
                *columns, coverage_end, self._open_partners
            ):
                near = duplicate_indices[near]
                far = duplicate_indices[far]
                # If either seed first occurs in this document, no earlier document can be the source.
                keep_mask = ~(is_same_doc[near] | is_same_doc[far])
                keep_mask[~keep_mask] = self._may_repeat(
                    near[~keep_mask], far[~keep_mask], places, seed_ids
                )
                yield pairs.filter(keep_mask)

    def _may_repeat(
        self, near: np.ndarray, far: np.ndarray, places: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Return False for pairs known not to occur earlier in the document. Pairs with a frequent near seed pass unchecked."""
        unique_seeds = np.unique(np.append(seeds[near], seeds[far]))
        occurrence_indices = np.flatnonzero(np.isin(seeds, unique_seeds))
        sorted_keys = np.sort(
            np.searchsorted(unique_seeds, seeds[occurrence_indices]) * len(places)
            + occurrence_indices
        )

        def lower_bound(seed: np.ndarray, place: np.ndarray | int) -> np.ndarray:
            return np.searchsorted(
                sorted_keys,
                np.searchsorted(unique_seeds, seed) * len(places)
                + np.searchsorted(places, place),
            )

        first_indices = lower_bound(seeds[near], 0)
        counts = (
            lower_bound(seeds[near], places[near] - self.min_words + 1) - first_indices
        )
        may_repeat = counts > _FEW_SOURCES
        counts[may_repeat] = 0
        pair_indices = np.repeat(np.arange(len(near)), counts)
        earlier_places = places[
            sorted_keys[concat_ranges(first_indices, counts)] % len(places)
        ]
        far_seeds = seeds[far[pair_indices]]
        distances = self._source_distances
        may_repeat[
            pair_indices[
                lower_bound(far_seeds, earlier_places + distances.start)
                < lower_bound(far_seeds, earlier_places + distances.stop)
            ]
        ] = True
        return may_repeat

    def _open_partners(
        self, places: np.ndarray, coverage_end: _CoverageLookup
    ) -> tuple[np.ndarray, np.ndarray]:
        # Every seed that is new to the corpus contains an edit, which gives a lower bound on edits for any source.
        gaps = np.minimum(np.diff(places), self._distances.stop)
        min_edits = -((1 - gaps) // self.seed_words)
        min_edits[min_edits > MAX_GAP_EDITS] = gaps.sum() + self.seed_words
        edit_budget = self.edit_rate * sizes_to_offsets(gaps) - sizes_to_offsets(
            min_edits
        )
        suffix_max_budget = np.maximum.accumulate(edit_budget[::-1])[::-1]
        ends = np.searchsorted(
            -suffix_max_budget, self.edit_rate * self.seed_words + 0.01 - edit_budget
        )
        max_ends = np.maximum.accumulate(
            ends * (places[ends - 1] - places >= self._distances.start)
        )

        last_words = places + self.seed_words - 1
        is_uncovered = (coverage_end(places) <= places) | (
            coverage_end(last_words) <= last_words
        )
        next_uncovered = np.minimum.accumulate(
            np.where(is_uncovered, np.arange(len(places)), len(places))[::-1]
        )[::-1]
        partner_starts = np.maximum(
            np.searchsorted(places, places + self._distances.start), next_uncovered
        )
        return partner_starts, np.minimum(
            np.searchsorted(places, places + self._distances.stop), max_ends
        )

    def _source_partners(
        self, places: np.ndarray, coverage_end: _CoverageLookup
    ) -> tuple[np.ndarray, np.ndarray]:
        min_places = np.maximum(
            places + self._source_distances.start,
            coverage_end(places) - self.seed_words + 1,
        )
        return np.searchsorted(places, min_places), np.searchsorted(
            places, places + self._source_distances.stop
        )


def _has_low_doc_frequency(ranks: range) -> Column:
    return expr(f"(holders < least(occurrences, {ranks.stop})) IS TRUE")


def _explode_seed_ids(batches: Batches) -> Batches:
    for _, seeds in decode_seed_runs(batches):
        yield pa.record_batch(
            [seeds.doc_id, seeds.start, seeds.names()], ["doc_id", "start", "seed"]
        )


def _build_source_pairs(
    seeds: DataFrame, passages: DataFrame, partners: _PartnerFinder
) -> DataFrame:
    df = seeds.selectExpr("doc_id", "start", "0L AS stop", "seed", *_MASK_COLUMNS)
    df = df.union(
        passages.selectExpr(
            "doc_id", "start", "stop", "0L", *["0L"] * len(_MASK_COLUMNS)
        )
    )
    by_doc = df.repartition(
        get_shuffle_partitions(seeds.sparkSession), "doc_id"
    ).sortWithinPartitions("doc_id", "start")
    return map_batches(
        by_doc, partial(_iter_source_pair_batches, partners=partners), _PAIR_SCHEMA
    )


def _iter_source_pair_batches(batches: Batches, partners: _PartnerFinder) -> Batches:
    for batch in rebatch_by_key(batches, "doc_id"):
        doc_ids, starts, stops, seeds, *masks = (
            column.to_numpy() for column in batch.columns
        )
        doc_offsets = sizes_to_offsets(np.diff(doc_ids) != 0) * _DOC_POSITION_STRIDE
        coverage_end = partial(
            _value_at, doc_offsets + starts, np.maximum.accumulate(doc_offsets + stops)
        )
        doc_ids, places, seeds, *masks = (
            values[stops == 0]
            for values in (doc_ids, doc_offsets + starts, seeds, *masks)
        )
        yield from (
            pairs
            for *_, pairs in _generate_pairs(
                doc_ids, places, seeds, coverage_end, partners, masks
            )
        )


def _generate_pairs(
    doc_ids: np.ndarray,
    places: np.ndarray,
    seeds: np.ndarray,
    coverage_end: _CoverageLookup,
    partners: _PartnerFinder,
    masks: Sequence[np.ndarray] = (),
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Yield batches of pairs as (near seed indices, far seed indices, pair records)."""
    if not len(places):
        return
    partner_starts, partner_stops = partners(places, coverage_end)
    paired_indices = np.flatnonzero(partner_starts < partner_stops)
    run_ids = sizes_to_offsets((np.diff(seeds) != 0) | (np.diff(places) != 1))
    for offset in range(0, len(paired_indices), _SEED_BATCH_SIZE):
        batch_indices = paired_indices[offset : offset + _SEED_BATCH_SIZE]
        sizes = partner_stops[batch_indices] - partner_starts[batch_indices]
        near = np.repeat(batch_indices, sizes)
        far = concat_ranges(partner_starts[batch_indices], sizes)
        if masks:
            near, far = _filter_pairs_by_bitmask(near, far, seeds, *masks)
        near, far = _keep_shortest_and_longest_pairs(
            *_select_representative_pairs(near, far, run_ids), seeds
        )
        columns = (
            doc_ids[near],
            places[near] % _DOC_POSITION_STRIDE,
            places[far] - places[near],
            seeds[near],
            seeds[far],
        )
        extensions = _get_extension_seeds(near, far, places, seeds)
        yield near, far, pa.record_batch(
            [*columns, *extensions], [*_SPAN_COLUMNS, *_JOIN_KEYS, *_EXTENSION_COLUMNS]
        )


def _get_extension_seeds(
    near: np.ndarray, far: np.ndarray, places: np.ndarray, seeds: np.ndarray
) -> Iterator[pa.Array]:
    """Yield the seeds one word before each pair, then one word after; null unless the extended pair is also present."""
    pair_keys = near * len(places) + far
    for endpoint, step, extended_keys in (near, -1, pair_keys - len(places)), (
        far,
        1,
        pair_keys + 1,
    ):
        adjacent = np.clip(endpoint + step, 0, len(places) - 1)
        is_pair = pc.is_in(extended_keys, pa.array(pair_keys)).to_numpy(
            zero_copy_only=False
        )
        yield pa.array(
            seeds[adjacent],
            mask=~is_pair | (places[adjacent] != places[endpoint] + step),
        )


def _filter_pairs_by_bitmask(
    near: np.ndarray,
    far: np.ndarray,
    seeds: np.ndarray,
    far_bits: np.ndarray,
    near_bits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs in which each seed's bitmask has the other seed's bit set."""
    match_indices = np.flatnonzero(
        (far_bits[near] >> (seeds[far] & 63))
        & (near_bits[far] >> (seeds[near] & 63))
        & 1
    )
    return near[match_indices], far[match_indices]


def _select_representative_pairs(
    near: np.ndarray, far: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs that connect the same two runs of identical seeds, as identified by ``run_ids``.

    The representative pair connects the inner ends of the runs, from which an alignment extends outwards over both.
    """
    near_runs, far_runs = np.divmod(
        np.unique(run_ids[near] * len(run_ids) + run_ids[far]), len(run_ids)
    )
    endpoints = np.searchsorted(run_ids, near_runs, "right") - 1, np.searchsorted(
        run_ids, far_runs
    )
    return np.minimum(*endpoints), np.maximum(*endpoints)


def _keep_shortest_and_longest_pairs(
    near: np.ndarray, far: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the shortest and longest pair for each start position and far seed.

    All pairs in such a group match the same sources and anchor the same alignment at that position.
    """
    order = np.lexsort((far, seeds[far], near))
    near, far = near[order], far[order]
    is_boundary = np.ones(len(near) + 1, bool)
    is_boundary[1:-1] = (np.diff(near) != 0) | (np.diff(seeds[far]) != 0)
    keep_mask = is_boundary[:-1] | is_boundary[1:]
    return near[keep_mask], far[keep_mask]


def _value_at(starts: np.ndarray, values: np.ndarray, places: np.ndarray) -> np.ndarray:
    return values[np.searchsorted(starts, places, "right") - 1]
