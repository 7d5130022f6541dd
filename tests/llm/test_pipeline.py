import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from raceform.sources.scratch import materialize
from tests.llm.support import with_clashing_columns
from tests.support import values

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(directory, documents, benchmark_text):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id else None,
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in documents
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), directory / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_text, footer, unique_text, benchmark_text, duplicate_text, null_id_text = (
        " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
        for _ in range(6)
    )
    rewrapped = clean_text.replace(" ", "\n", 20)
    texts = [
        f"{clean_text}\n{footer}",
        "12 + 34",
        None,
        f"{unique_text}\n{footer}",
        footer,
        f"leak: {benchmark_text}",
    ]
    rows = [
        *enumerate(texts),
        (6, f"{rewrapped} {footer}"),
        (7, duplicate_text),
        (7, duplicate_text),
        (None, null_id_text),
    ]
    data_dir = write_corpus(tmp_path, rows, benchmark_text)
    docs_df = input_df = with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids_by_stage[name] = values(docs_df, "doc_id")
        if name == "line_dedup":
            assert values(docs_df.filter("doc_id = 3"), "text") == [unique_text]
    assert doc_ids_by_stage == {
        "language_id": [0, 3, 4, 5, 6, 7, 7, None],
        "line_dedup": [0, 3, 5, 6, 7, 7, None],
        "near_dedup": [0, 3, 5, 7, None],
        "decontamination": [0, 3, 7, None],
        "packing": [0, 3, 7, None],
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item"))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    ) and packed_df.isEmpty()
