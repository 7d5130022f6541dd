"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All stages except
the last preserve the input columns. See the operators in ``raceform.llm`` for how null ids, null
texts and duplicate rows are handled. Every stage returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceform.llm.decontamination import drop_contaminated
from raceform.llm.jobs import SEQUENCE_TOKENS, load_word_encoder
from raceform.llm.language import fit_language_model, predict_language
from raceform.llm.lines import drop_repeated_lines
from raceform.llm.near_duplicates import drop_near_duplicates
from raceform.llm.packing import pack_pieces
from raceform.llm.tables import read_corpus_table, read_documents
from raceform.llm.tokens import tokenize_into_pieces
from raceform.sources.scratch import materialize_steps, scratch_scope, succession

MIN_LANGUAGE_SCORE = 0.35


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score below the language score threshold.

    The model is trained on documents with a language label. If there are no labels, every document
    containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        model = fit_language_model(docs.select("text", F.lit("any").alias("lang")))
    return docs.filter(
        predict_language(docs, model).getField("score") >= MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that contained only such lines."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    chunks_df = tokenize_into_pieces(docs, load_word_encoder(), SEQUENCE_TOKENS)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, storing each output until the next stage has read it."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with succession(spark) as checkpoint:
        for _, stage in filter_stages:
            with scratch_scope(spark):
                docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize_steps(spark, lambda: final_stage(spark, docs, sf_dir))
