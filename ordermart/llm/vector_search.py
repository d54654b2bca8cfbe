"""Exact top-k inner product search using branch and bound over blocks of dimensions (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed as one tile. Within a
tile, candidates are stored in dimension-major order. After each block of dimensions, a pair's remaining score is
bounded by the product of the norms of its remaining dimensions. Pairs that cannot reach their query's k-th best
score are pruned.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from ordermart.llm.frames import deduplicate_by_id
from ordermart.llm.tasks import prepare_session
from ordermart.operators.dedupe import top_per_group
from ordermart.session import get_shuffle_partitions

_BLOCK_DIMENSIONS = 16
_PAIR_BATCH_SIZE = 1 << 18
# Once at most this fraction of pairs remains, scoring them individually is cheaper than a dense matrix product.
_COMPACTION_THRESHOLD = 0.1
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. The rest are deduplicated
    by id (``deduplicate_by_id``), and other columns are ignored.
    """
    typed = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    finite = typed.filter(forall("embedding", lambda x: F.abs(x) < float("inf")))
    vector = transform("embedding", lambda x: floor(x * scale)).alias("vector")
    return deduplicate_by_id(finite, "vec_id", "embedding").select("vec_id", vector)


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. A candidate with the query's own id is excluded, ties
    go to the smaller id, and a query with fewer than ``k`` candidates gets all of them. Shorter vectors are
    zero-padded. An error is raised if a score could overflow a long. ``block_components`` limits the number of
    vector components that a task holds from each input.
    """
    spark = candidates.sparkSession
    prepare_session(spark)
    num_query_blocks = _compute_num_blocks(queries, block_components)
    min_blocks_for_parallelism = ceil(
        2 * spark.sparkContext.defaultParallelism / num_query_blocks
    )
    num_candidate_blocks = max(
        _compute_num_blocks(candidates, block_components), min_blocks_for_parallelism
    )

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        keyed = df.select(
            "vec_id",
            "vector",
            query_block.alias("row"),
            candidate_block.alias("column"),
        )
        return keyed.repartition(
            get_shuffle_partitions(spark), "row", "column"
        ).groupBy("row", "column")

    query_tiles = group_by_tile(
        queries,
        _hash_block_id(num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    candidate_tiles = group_by_tile(
        candidates,
        _explode_block_ids(num_query_blocks),
        _hash_block_id(num_candidate_blocks),
    )
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _compute_num_blocks(vectors: DataFrame, block_components: int) -> int:
    num_components = vectors.agg(count("*") * F.max(size("vector"))).first()[0]
    return ceil((num_components or 1) / block_components)


def _hash_block_id(blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(blocks)).cast("int")


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0), lit(blocks - 1)))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    max_dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    to_blocks = partial(
        _to_dimension_blocks, blocks=max(ceil(max_dim / _BLOCK_DIMENSIONS), 1)
    )
    query_vecs = to_blocks(queries["vector"])
    cand_vecs = to_blocks(candidates["vector"])
    query_norms = _compute_suffix_norms(query_vecs)
    cand_norms = _compute_suffix_norms(cand_vecs)
    score_upper_bound = query_norms[0].max() * cand_norms[0].max()
    if score_upper_bound >= 2.0**63:
        raise OverflowError(
            "Scores of these vectors do not fit a long; quantize them with a smaller scale"
        )
    if score_upper_bound < 2.0**52:
        # Sums in this range are exact in float64, where matrix products are much faster.
        query_vecs = query_vecs.astype(np.float64)
        cand_vecs = cand_vecs.astype(np.float64)

    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    batch_size = ceil(_PAIR_BATCH_SIZE / len(vec_ids))
    hits = []
    for start in range(0, len(query_ids), batch_size):
        batch = slice(start, start + batch_size)
        # Search for k + 1, since one of the top hits may be the query itself.
        rows, columns, scores = _prune_and_score_candidates(
            query_vecs[..., batch], query_norms[:, batch], cand_vecs, cand_norms, k + 1
        )
        hits.append(
            _best(query_ids[batch][rows], vec_ids[columns], scores.astype(np.int64), k)
        )
    return pa.Table.from_batches(hits)


def _to_dimension_blocks(vectors: pa.ChunkedArray, blocks: int) -> np.ndarray:
    """Zero-pad the vectors and arrange them in an array indexed by (block, dimension, vector)."""
    sizes = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(sizes), blocks * _BLOCK_DIMENSIONS), np.int64)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ascontiguousarray(padded.T).reshape(blocks, _BLOCK_DIMENSIONS, len(sizes))


def _compute_suffix_norms(blocks: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm over ``blocks[i:]`` for every ``i``, ending with a row of zeros."""
    squared_norms = np.square(blocks, dtype=np.float64).sum(axis=1)
    return np.sqrt(
        np.cumsum(np.pad(squared_norms, ((0, 1), (0, 0)))[::-1], axis=0)[::-1]
    )


def _prune_and_score_candidates(
    query_vecs: np.ndarray,
    query_norms: np.ndarray,
    cand_vecs: np.ndarray,
    cand_norms: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and exact scores of the pairs left after top-k suffix-norm pruning."""
    k = min(k, cand_vecs.shape[2])
    tolerance = 1e-9 * query_norms[0] * cand_norms[0].max()
    scores, threshold = 0, -np.inf
    for blocks_done in range(1, len(cand_vecs) + 1):
        scores = scores + query_vecs[blocks_done - 1].T @ cand_vecs[blocks_done - 1]
        # Fully score the current top k. Their minimum is a lower bound on the final k-th best score.
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        threshold = np.maximum(
            threshold,
            np.einsum("bdq,bdqk->qk", query_vecs, cand_vecs[..., top_k]).min(axis=1)
            - tolerance,
        )
        keep_mask = (
            scores + np.outer(query_norms[blocks_done], cand_norms[blocks_done])
            >= threshold[:, None]
        )
        if np.count_nonzero(keep_mask) <= _COMPACTION_THRESHOLD * keep_mask.size:
            break
    rows, columns = np.nonzero(keep_mask)
    scores = scores[rows, columns]
    for block in range(blocks_done, len(cand_vecs)):
        scores += np.einsum(
            "dp,dp->p", query_vecs[block][:, rows], cand_vecs[block][:, columns]
        )
        keep_mask = (
            scores + query_norms[block + 1, rows] * cand_norms[block + 1, columns]
            >= threshold[rows]
        )
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        scores = scores[keep_mask]
    return rows, columns, scores


def _best(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        [query_ids[order], vec_ids[order], scores[order]], schema=_HITS_SCHEMA
    )
