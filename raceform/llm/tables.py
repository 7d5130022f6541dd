"""Helpers for reading corpus tables, building row keys and materializing intermediate tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceform.sources.files import Location
from raceform.sources.scratch import materialize_steps

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is too small to split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    _, n_bytes, _ = Location(spark, f"{data_dir}/documents.parquet").stamp()
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if n_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def text_column() -> Column:
    """Return ``text`` cast to string, since an all-null column may be untyped."""
    return F.col("text").cast("string")


def document_key() -> Column:
    """Return a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(text_column()).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``document_key`` as ``doc``, along with ``text``."""
    return docs.select(document_key().alias("doc"), text_column().alias("text"))


def bounded_sample(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows from a materialized table with unique ids.

    Rows are selected and ordered by ``lot``, a pseudorandom key that depends only on the id. They
    are prefiltered so that few reach the final task.
    """
    hashed = df.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit("sample"), id_col), 1)
    )
    candidates = hashed.filter(
        F.col("lot") / 2.0**63 * df.count() <= 2 * (max_rows + 16)
    )
    return candidates.orderBy("lot").limit(max_rows)


def materialize_with_shuffle_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step pipeline, keeping only one step's shuffle files on disk at a time.

    A materialized table no longer needs its upstream shuffle files, but Spark would otherwise keep
    them until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize_steps(spark, build)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
