"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row position rank count start stop length words lines runs rest key seed shingle score fingerprint node "
    "ids piece digest payload size vector label lot id"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (
        9005,
        "ÉCOLE İstanbul 東京\u00a0x \U0001f600 it's  two\n\n \nnul\x00byte <|endoftext|> end  ",
    ),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (9007, "the second text of an id"),
    (9007, "the first text of an id"),
    (9007, None),
    (None, "a row without an id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that every operator must tolerate: conflicting names and a non-comparable map column."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
        | {"a.map": create_map(lit(1), lit(2))}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def collect_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Deduplicate as the operators do: map each non-null ID, in order, to its minimum non-null text or ``""``."""
    ids = sorted({doc_id for doc_id, _ in rows if doc_id is not None})
    return {
        i: min(
            (text for doc_id, text in rows if doc_id == i and text is not None),
            default="",
        )
        for i in ids
    }


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghiklmnopé", k=rng.randint(4, 8)))
        for _ in range(count)
    ]
