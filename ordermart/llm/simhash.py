"""Near-duplicate detection with SimHash (Charikar, 2002), using a table of distances to pivots.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. A pair is therefore pruned as soon as one pivot distance differs by more than the threshold,
and only the remaining candidates are compared bit by bit.

The table also provides blocking keys for candidate generation. Pivots are grouped into families, and the pivots of
a family differ only in that family's subset of the bits. If two fingerprints agree on that subset, their distances
to the family's pivots differ by a constant. A difference of at most ``d`` bits affects at most ``d`` families, so
both fingerprints fall into the same *cell* (bucket) for some combination of all but ``d`` families.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode
from xxhash import xxh64_intdigest

from ordermart.llm.arrays import to_byte_strings, extend_hashes, flatten, unflatten
from ordermart.llm.frames import (
    broadcast_if_small,
    get_document_texts,
    deduplicate_by_id,
    stored,
)
from ordermart.llm.tasks import Batches, map_batches, iter_text_batches, rebatch_by_key
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import splittable_join
from ordermart.session import get_shuffle_partitions

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_CELL_SIZE = 16
_MAX_FAMILIES_PER_CELL = 4
_PIVOT_BATCH_SIZE = 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, a long with the bits that are set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text
    shorter than ``shingle_words`` is a single shingle; a blank or null text has fingerprint zero. Rows with a null
    ``doc_id`` are dropped, duplicate IDs count once (``deduplicate_by_id``), and other columns are ignored.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return map_batches(
        get_document_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 2048
) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` reachable over edges of Hamming distance at most ``max_distance``.

    Fingerprints are deduplicated before the search. A cell with more than ``tile_rows`` fingerprints is split into
    tiles, and each pair of tiles is searched independently, so no edge is missed. Each search returns a spanning
    forest rather than all matching pairs.
    """
    fingerprints = stored(fingerprints.select("doc_id", "fingerprint"))
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    families = _generate_pivot_families(
        _choose_family_count(nodes.count(), max_distance)
    )
    build_table_fn = partial(
        _build_pivot_table, families=families, max_distance=max_distance
    )
    distance_table = stored(
        map_batches(
            nodes,
            build_table_fn,
            "fingerprint long, node long, distances binary, cells array<long>",
        )
    )
    search_fn = partial(_search_tiles, max_distance=max_distance)
    edges = map_batches(
        _tiles(distance_table, tile_rows), search_fn, "source long, target long"
    ).distinct()

    components = stored(connected_components(edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    labels = nodes.join(
        splittable_join(components, min_nodes, "component"), "node", "left"
    )
    labels = labels.selectExpr("fingerprint", "coalesce(least, node) AS component_id")
    return splittable_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest ID in each component, with all its columns. Empty input gives empty output."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    components = cluster_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance
    )
    duplicates = stored(components.filter("doc_id != component_id").select("doc_id"))
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for doc_ids, texts in iter_text_batches(batches, 4 << 20):
        fingerprints = b"".join(
            _compute_simhash(text.lower().split(), shingle_words)
            for text in to_byte_strings(texts)
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "fingerprint": np.frombuffer(fingerprints, "<i8")}
        )


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _choose_family_count(row_count: int, max_distance: int) -> int:
    """Return the fewest families that keep cells small for uniformly distributed fingerprints.

    This only affects performance: any family count finds the same matches.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS - _MAX_FAMILIES_PER_CELL:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - _MAX_FAMILIES_PER_CELL}"
        )
    for families_per_cell in range(1, _MAX_FAMILIES_PER_CELL + 1):
        if row_count <= _CELL_SIZE << _FINGERPRINT_BITS * families_per_cell // (
            max_distance + families_per_cell
        ):
            break
    return max_distance + families_per_cell


def _generate_pivot_families(count: int) -> list[np.ndarray]:
    """Generate each family's pivots: a random fingerprint plus as many variants of it as the family has bits."""
    rng, families = np.random.default_rng(0), []
    for family_index in range(count):
        bits = range(family_index, _FINGERPRINT_BITS, count)
        samples = rng.integers(
            1 << _FINGERPRINT_BITS, size=len(bits) + 2, dtype=np.uint64
        )
        families.append(
            samples[0] ^ (samples[1:] & np.uint64(sum(1 << bit for bit in bits)))
        )
    return families


def _build_pivot_table(
    batches: Batches, families: list[np.ndarray], max_distance: int
) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        distances = [
            np.bitwise_count(pivots[:, None] ^ fingerprints) for pivots in families
        ]
        family_hashes = []
        for family_index, family_distances in enumerate(distances):
            family_hash = np.full(len(fingerprints), family_index << 32, np.uint64)
            for delta in np.diff(family_distances, axis=0):
                family_hash = extend_hashes(family_hash, delta)
            family_hashes.append(family_hash)
        cells = np.stack(
            [
                sum(subset)
                for subset in combinations(
                    family_hashes, len(family_hashes) - max_distance
                )
            ],
            axis=1,
        )
        # Pivots within a family are highly correlated, so mix the families to let the filter prune pairs early.
        distance_table = (
            np.random.default_rng(0).permutation(np.concatenate(distances)).T
        )
        row_offsets = np.arange(len(fingerprints) + 1)
        batch = batch.append_column(
            "distances",
            unflatten(distance_table.ravel(), row_offsets * distance_table.shape[1]),
        )
        yield batch.append_column(
            "cells",
            pa.ListArray.from_arrays(
                row_offsets * cells.shape[1], cells.view("i8").ravel()
            ),
        )


def _tiles(distance_table: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row for every tile in its cell, then partition and sort by the tile pair key, ``meeting``."""
    entries = distance_table.withColumn("cell", explode("cells"))
    shared_cells = entries.groupBy("cell").count().filter("count > 1")
    with_tile_counts = splittable_join(
        entries,
        shared_cells.select("cell", ceil(col("count") / tile_rows).alias("tiles")),
        "cell",
    )
    replicated = with_tile_counts.selectExpr(
        "*",
        "pmod(xxhash64(node), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    tile_pairs = replicated.selectExpr(
        "xxhash64(cell, least(tile, other), greatest(tile, other)) AS meeting",
        "tinyint(sign(tile - other)) AS side",
        "node",
        "fingerprint",
        "distances",
    )
    num_partitions = get_shuffle_partitions(distance_table.sparkSession)
    return tile_pairs.repartition(num_partitions, "meeting").sortWithinPartitions(
        "meeting", "distances"
    )


def _search_tiles(batches: Batches, max_distance: int) -> Batches:
    """Compare each row with successive rows while their first pivot distances differ by at most ``max_distance``."""
    for batch in rebatch_by_key(batches, "meeting"):
        tile_pair_ids, sides, nodes = (
            batch[name].to_numpy() for name in ("meeting", "side", "node")
        )
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        distance_table = (
            flatten(batch["distances"])[0].view(np.int8).reshape(len(batch), -1)
        )
        roots = np.arange(len(batch))
        left = np.arange(len(batch))
        offset = 0
        while len(left):
            offset += 1
            left = left[left + offset < len(batch)]
            in_range = (
                distance_table[left + offset, 0] - distance_table[left, 0]
                <= max_distance
            )
            left = left[
                in_range & (tile_pair_ids[left] == tile_pair_ids[left + offset])
            ]
            candidates = left[
                (sides[left] == -sides[left + offset])
                & (roots[left] != roots[left + offset])
            ]
            for pivot_start in range(0, distance_table.shape[1], _PIVOT_BATCH_SIZE):
                distances = distance_table[
                    :, pivot_start : pivot_start + _PIVOT_BATCH_SIZE
                ]
                candidates = candidates[
                    np.abs(distances[candidates] - distances[candidates + offset]).max(
                        axis=1
                    )
                    <= max_distance
                ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_components(roots, matches, matches + offset)
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees connected by the edges from ``left`` to ``right``, and return each row's root."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
