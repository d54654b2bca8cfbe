"""Prune candidate source documents that share a seed pair, using the n-grams between the two seeds.

Two frequent lines a passage apart form a seed pair that many unrelated documents can share. However, a matching
passage has at most ``MAX_GAP_EDITS`` edits between consecutive intact seeds, and each edit breaks one n-gram. Take
``MAX_GAP_EDITS + 1`` adjacent n-grams, short enough that any seed among them fully contains one. By the pigeonhole
principle, the source contains at least one of them. The rarest such n-grams are the pair's *witnesses*, and only
documents that contain a witness are candidate sources.

Spans are rows of ``doc_id``, ``start`` and ``distance``, measured between the start positions of the two seeds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.arrays import (
    sizes_to_offsets,
    hash_ngrams,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from ordermart.llm.chaining import MAX_GAP_EDITS
from ordermart.llm.frames import stored
from ordermart.llm.tasks import Batches, map_batches
from ordermart.operators.joins import splittable_join, with_possible_match

_INT64_LIST = pa.list_(pa.int64())
_SELECTION_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "place", "holders"], pa.int64())
    | {
        "witnesses": _INT64_LIST,
        "words": pa.binary(),
        "starts": _INT64_LIST,
        "stops": _INT64_LIST,
    }
)
_SPAN_BATCH_SIZE = 4096


class Witnesses:
    """Materialized witnesses of ``spans`` and an n-gram index of ``source_spans``, which must include ``spans``."""

    def __init__(
        self,
        spans: DataFrame,
        source_spans: DataFrame,
        documents: DataFrame,
        seed_words: int,
    ):
        self._seed_words = seed_words
        extract_ngrams = partial(_pieces, seed_words=seed_words)
        self._pieces = stored(
            map_batches(
                _group_spans_by_document(source_spans, documents),
                extract_ngrams,
                "source_id long, piece long",
            )
        )
        self._holdings = stored(
            self._pieces.groupBy("source_id").agg(collect_list("piece").alias("held"))
        )
        doc_freqs = self._pieces.groupBy("piece").agg(
            F.min("source_id").alias("first_id"), count("*").alias("texts")
        )
        query_ids = spans.select(col("doc_id").alias("source_id")).distinct()
        shared_ngrams = splittable_join(
            self._pieces.join(query_ids, "source_id", "left_semi"),
            doc_freqs.where("texts > 1"),
            "piece",
        )
        by_document = shared_ngrams.where("first_id < source_id").groupBy(
            col("source_id").alias("doc_id")
        )
        ngram_counts = by_document.agg(
            collect_list(struct("piece", col("texts") - 1)).alias("known")
        )
        query_docs = (
            _group_spans_by_document(spans, documents)
            .join(ngram_counts, "doc_id", "left")
            .withColumn("known", coalesce("known", array()))
        )
        self._choices = stored(
            map_batches(
                query_docs,
                partial(_choices, seed_words=seed_words),
                from_arrow_schema(_SELECTION_SCHEMA),
            )
        )

    def of_spans(self) -> DataFrame:
        """Return the spans long enough to have witnesses.

        ``place`` is the witnesses' start position, and ``holders`` is an upper bound on the number of earlier
        documents that contain one.
        """
        spans = self._choices.selectExpr(
            "doc_id", "place", "holders", "inline(arrays_zip(starts, stops))"
        )
        distance_expr = f"stops - starts - {self._seed_words} AS distance"
        return spans.selectExpr(
            "doc_id", "starts AS start", distance_expr, "place", "holders"
        )

    def possible_sources(self, positions: DataFrame) -> DataFrame:
        """Return each candidate ``source_id`` for a passage covering the witnesses at a ``doc_id`` and ``place``.

        Candidates are the document itself and any earlier document that contains a witness as well as at least
        one n-gram from every other such n-gram sequence nearby.
        """
        selections = self._choices.join(positions, ["doc_id", "place"], "left_semi")
        query_ngrams = selections.select(
            "doc_id", "place", "words", explode("witnesses").alias("piece")
        )
        candidates = (
            splittable_join(query_ngrams, self._pieces, "piece")
            .where("source_id < doc_id")
            .drop("piece")
            .distinct()
        )
        filter_candidates = partial(
            _filter_by_ngram_coverage, seed_words=self._seed_words
        )
        with_source_ngrams = splittable_join(candidates, self._holdings, "source_id")
        earlier_sources = map_batches(
            with_source_ngrams,
            filter_candidates,
            "doc_id long, place long, source_id long",
        )
        return earlier_sources.union(selections.select("doc_id", "place", "doc_id"))


def _group_spans_by_document(spans: DataFrame, documents: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_set(struct("start", "distance")).alias("spans")
    )
    prefiltered_docs = with_possible_match(
        documents, spans, "doc_id", "is_likely"
    ).where("is_likely")
    return prefiltered_docs.drop("is_likely").join(spans_by_doc, "doc_id")


def _iter_documents(
    batch: pa.RecordBatch, seed_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each document's id, word hashes, span starts and span stops."""
    for doc_id, text, spans in zip(
        batch["doc_id"].to_pylist(), batch["text"], batch["spans"]
    ):
        starts, distances = _fields(spans)
        yield doc_id, np.frombuffer(
            text.as_py(), "<u4"
        ), starts, starts + distances + seed_words


def _compute_ngram_hashes(words: np.ndarray, seed_words: int) -> list[np.ndarray]:
    """Return one array of hashes per n-gram length, starting with unigrams."""
    return [
        hash_ngrams(words, i + 1).view(np.int64) for i in range((seed_words + 1) // 2)
    ]


def _fields(structs: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in structs.values.flatten()]


def _pieces(batches: Batches, seed_words: int) -> Batches:
    for batch in batches:
        ngrams_per_doc = []
        for _, words, starts, stops in _iter_documents(batch, seed_words):
            ngram_hashes, max_stops = _compute_ngram_hashes(
                words, seed_words
            ), np.zeros(len(words), np.int64)
            np.maximum.at(max_stops, starts, stops)
            max_widths = np.maximum.accumulate(max_stops) - np.arange(len(max_stops))
            span_ngrams = [
                hashes[max_widths[: len(hashes)] >= width]
                for width, hashes in enumerate(ngram_hashes, 1)
            ]
            ngrams_per_doc.append(np.unique(np.concatenate(span_ngrams)))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, ngrams_per_doc)))
        yield pa.record_batch(
            [doc_ids, np.concatenate(ngrams_per_doc)], ["source_id", "piece"]
        )


def _choices(batches: Batches, seed_words: int) -> Batches:
    """Emit one row per witness selection, with the spans that share it and the ``words`` in their intersection.

    Witnesses that occur in no earlier document are omitted from the list.
    """
    for batch in batches:
        rows = []
        for (doc_id, words, starts, stops), ngram_counts in zip(
            _iter_documents(batch, seed_words), batch["known"]
        ):
            other_doc_counts = dict(
                zip(*(field.tolist() for field in _fields(ngram_counts)))
            )
            offset = starts.min()
            ngram_hashes = [
                hashes.tolist()
                for hashes in _compute_ngram_hashes(
                    words[offset : stops.max()], seed_words
                )
            ]
            min_costs, bounds = _find_min_cost_sequences(
                [
                    np.array([other_doc_counts.get(ngram, 0) for ngram in hashes])
                    for hashes in ngram_hashes
                ]
            )
            positions = _argmin_per_span(
                min_costs, bounds[-1], starts - offset, stops - offset
            )
            sort_order = np.argsort(positions)
            for span_indices in np.split(
                sort_order, find_run_starts(positions[sort_order])[1:]
            ):
                if (position := positions[span_indices[0]]) >= 0:
                    witnesses = {
                        ngram_hashes[stop - start - 1][start]
                        for start, stop in pairwise(bounds[:, position])
                    } & other_doc_counts.keys()
                    shared_words = words[
                        starts[span_indices].max() : stops[span_indices].min()
                    ].tobytes()
                    max_candidates = sum(map(other_doc_counts.get, witnesses))
                    rows.append(
                        (
                            doc_id,
                            offset + position,
                            max_candidates,
                            list(witnesses),
                            shared_words,
                            starts[span_indices],
                            stops[span_indices],
                        )
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SELECTION_SCHEMA))
        )


def _filter_by_ngram_coverage(batches: Batches, seed_words: int) -> Batches:
    for batch in batches:
        keep_mask = []
        for words, source_ngrams in zip(batch["words"], batch["held"]):
            source_ngrams, ngram_hashes = source_ngrams.values, _compute_ngram_hashes(
                np.frombuffer(words.as_py(), "<u4"), seed_words
            )
            min_matches, _ = _find_min_cost_sequences(
                [
                    pc.is_in(hashes, source_ngrams).to_numpy(zero_copy_only=False)
                    for hashes in ngram_hashes
                ]
            )
            keep_mask.append(bool(min_matches.all()))
        yield batch.select(["doc_id", "place", "source_id"]).filter(keep_mask)


def _find_min_cost_sequences(
    costs_by_width: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost sequence of ``MAX_GAP_EDITS + 1`` adjacent n-grams starting at each position.

    ``costs_by_width`` has one array per n-gram length, starting with unigrams. Returns the minimum cost and a
    column of n-gram boundaries for each position. The cost is infinite where too few words remain.
    """
    num_words = len(costs_by_width[0])
    min_costs = np.zeros(num_words + 1)
    best_widths = []
    for _ in range(MAX_GAP_EDITS + 1):
        candidate_costs = np.full((len(costs_by_width), num_words + 1), np.inf)
        for i, costs in enumerate(costs_by_width):
            candidate_costs[i, : len(costs)] = costs + min_costs[i + 1 :]
        min_costs = candidate_costs.min(axis=0)
        best_widths.append(candidate_costs.argmin(axis=0) + 1)
    bounds = [np.arange(num_words + 1)]
    for widths in reversed(best_widths):
        bounds.append(np.minimum(bounds[-1] + widths[bounds[-1]], num_words))
    return min_costs, np.array(bounds)


def _argmin_per_span(
    sequence_costs: np.ndarray,
    sequence_ends: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return the start position of the minimum-cost sequence fully within each span, or -1 if there is none."""
    best_positions = []
    for offset in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch_starts = starts[offset : offset + _SPAN_BATCH_SIZE]
        batch_stops = stops[offset : offset + _SPAN_BATCH_SIZE]
        positions = concat_ranges(batch_starts, batch_stops - batch_starts)
        bounds = sizes_to_offsets(batch_stops - batch_starts)
        span_indices = parent_indices(bounds)
        costs = np.where(
            sequence_ends[positions] <= batch_stops[span_indices],
            sequence_costs[positions],
            np.inf,
        )
        is_best = np.isfinite(costs) & (
            costs == np.minimum.reduceat(costs, bounds[:-1])[span_indices]
        )
        best_positions.append(
            np.maximum.reduceat(np.where(is_best, positions, -1), bounds[:-1])
        )
    return np.concatenate(best_positions)
