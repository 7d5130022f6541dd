"""Helpers for building small synthetic corpora with realistic edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc row group node root line lines score hits lot label rank rest a.b".split()
)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit(name).alias(name) for name in CLASHING_NAMES if name not in rows.columns
    ]
    return rows.select("*", *extra_columns)


def make_table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    records = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return with_clashing_columns(spark.createDataFrame(records).repartition(3))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_table(spark, rows, doc_id=pa.int64(), text=pa.string())


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows covering null and blank texts, null and duplicate IDs, and an exact duplicate."""
    duplicate_text = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "é",
        "a b",
        duplicate_text,
        duplicate_text,
        random_text(rng, 9),
        random_text(rng, 70),
        "ü 😀 ß",
    ]
    ids = [9001, 9002, 9003, 9004, 9005, 9006, 9006, 9006, None, None]
    return list(zip(ids, texts))


def sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
