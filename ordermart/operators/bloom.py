"""Bloom filter for pruning history rows that cannot match a batch of new keys before a shuffle.

Spark broadcasts a small batch automatically. A larger one triggers a shuffle of the full history, even though
few rows will match. A Bloom filter of the batch's keys remains small enough to broadcast for much larger batches.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

MIN_KEYS = 100_000
# Maximum number of rows in the broadcast table, each holding two integers.
MAX_WORDS = 2**22

# Each key sets three bits of one 64-bit word. The false positive rate is 2% at target load and 16% at maximum load.
_TARGET_KEYS_PER_WORD = 6
_MAX_KEYS_PER_WORD = 16


def build_bloom_filter(
    batch: DataFrame, key: str, min_keys: int = MIN_KEYS, max_words: int = MAX_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free filter function that keeps all rows whose ``key`` is in ``batch``, plus some false positives.

    It is only a pre-filter for an exact join, so it is a no-op if the batch is too small to justify a filter
    or too large for one to be selective. ``batch`` is counted, so it should be cheap to read.
    """
    num_keys = batch.count()
    if not min_keys < num_keys <= max_words * _MAX_KEYS_PER_WORD:
        return lambda df: df

    num_words = min(math.ceil(num_keys / _TARGET_KEYS_PER_WORD), max_words)
    word_index = pmod(xxhash64(key), lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash(xxhash64({key}), {seed}) & 63)" for seed in range(3)
        )
    )
    bloom_table = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return lambda df: df.join(broadcast(bloom_table), may_match, "left_semi")
