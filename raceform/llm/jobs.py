"""Jobs that run each corpus operator on its input table and return a compact report.

The tables are ``documents(doc_id, text, lang)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding)``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceform.llm.decontamination import find_contamination
from raceform.llm.language import fit_language_model, identify_languages
from raceform.llm.lines import dedupe_lines
from raceform.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from raceform.llm.neighbours import find_nearest_neighbours
from raceform.llm.packing import pack_pieces
from raceform.llm.quality import fit_quality_model, predict_quality
from raceform.llm.repeats import remove_duplicate_substrings
from raceform.llm.tables import (
    materialize_with_shuffle_cleanup,
    read_corpus_table,
    read_documents,
)
from raceform.llm.tokens import TextEncoder, tokenize_into_pieces
from raceform.llm.toxicity import fit_toxicity_model, predict_toxicity
from raceform.llm.warc import read_archives, resolve_revisits, write_archives
from raceform.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 4096
QUERY_SPACING = 50
QUALITY_CUTOFF = 0.3
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(threshold=0.85)


def load_word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the word-level BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) with EOS id 1."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TextEncoder(path, end_id=1, by_word=True)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, reporting each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), load_word_encoder(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, read them back, and report their metadata and integrity."""
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }

    def round_trip() -> DataFrame:
        archive_dir = scratch_folder(spark, "crawl") / "archives"
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
        return read_archives(archive_dir).withColumns(payload_metrics).drop("payload")

    records = resolve_revisits(
        materialize_with_shuffle_cleanup(spark, round_trip), payload_metrics
    )
    is_intact = F.col("payload_digest").eqNullSafe(F.col("stated_digest")) & F.isnull(
        "problem"
    )
    return records.select(
        "page_id",
        *payload_metrics,
        "record_type",
        "refers_to",
        is_intact.alias("intact")
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and grade on the ``labels.toxic`` scale."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("grade"))
    )
    predictions = docs.select("doc_id", predict_toxicity(docs, model).alias("found"))
    is_toxic = (F.col("found.grade") > 0).alias("toxic")
    return predictions.select(
        "doc_id", "found.expected_severity", "found.grade", is_toxic
    )


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, reporting counts and a digest of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines and return each document's remaining text and line counts."""
    deduped = dedupe_lines(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", F.size("removed").alias("n_removed"), "text"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a shingle similarity threshold of 0.85."""
    return near_duplicate_components(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a third of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("mixture").alias("n_languages"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a fifth from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_quality(docs, model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int")
    )
