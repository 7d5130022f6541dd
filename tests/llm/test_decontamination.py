import hashlib
import random

import pyarrow as pa
import pytest

from raceform.llm import jobs
from raceform.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import contamination
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    make_table,
    sorted_tuples,
)
from tests.support import read_input, values

JOIN_STRATEGIES = pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, -1])


def make_benchmark(spark, items):
    return make_table(spark, items, item_id=pa.int64(), text=pa.string())


def collect_contamination(spark, rows, items, *options):
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), *options
    ).collect()
    return sorted_tuples(
        (*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in result
    )


@JOIN_STRATEGIES
def test_matches_brute_force_on_passages_short_items_and_edge_cases(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    words = random_text(rng, 40).split()
    null_id_text = random_text(rng, 10)
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:20])),
        (9, "Déjà vu"),
        (9, "Déjà vu"),
    ]
    items += [(3, None), (4, "?!"), (None, null_id_text), (5, "la " * 500)]
    texts = [
        " ".join(words[3:12]),
        ", ".join(words[3:13]).upper(),
        " ".join(words[:5]),
        " ".join(words[5:10]),
    ]
    texts += [
        " ".join([*words[:15], "gap", *words[16:]]),
        "déjà VU déjà vu",
        "DÉJÀ VU",
        null_id_text,
    ]
    texts += ["la " * 100_000, f"{random_text(rng, 100_000)} {' '.join(words)}"]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    expected = sorted_tuples(contamination(rows, items, 10))
    assert collect_contamination(spark, rows, items, 10, broadcast_bytes) == expected


@JOIN_STRATEGIES
@pytest.mark.parametrize("window", [1, 7, 10])
def test_finds_all_shared_ngrams_when_hashes_tie(spark, window, broadcast_bytes):
    rng = random.Random(window)
    rows = [(n, random_text(rng, rng.randrange(80), 2)) for n in range(100)]
    items = [(n, random_text(rng, rng.randrange(6, 16), 2)) for n in range(12)]
    expected = sorted_tuples(contamination(rows, items, window))
    assert (
        collect_contamination(spark, rows, items, window, broadcast_bytes) == expected
    )


@JOIN_STRATEGIES
def test_handles_empty_input(spark, broadcast_bytes):
    assert collect_contamination(spark, [], [(1, "a b")], 10, broadcast_bytes) == []
    assert collect_contamination(spark, [(1, "a b")], [], 10, broadcast_bytes) == [
        (1, 2, 0, [], [])
    ]


def test_drops_contaminated_documents_and_preserves_columns(spark):
    docs = make_documents(
        spark, [(1, "the Secret answer"), (2, "no secret here"), (3, None)]
    )
    clean_docs = drop_contaminated(docs, make_benchmark(spark, [(1, "secret answer")]))
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "doc_id", "hits") == [(2, "hits"), (3, "hits")]


def test_report_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = [(d["doc_id"], d["text"]) for d in read_input(tiny_dir, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in read_input(tiny_dir, "benchmark")
    ]
    expected = []
    for doc_id, n_words, n_matched, _, ids in contamination(rows, items, 10):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append((doc_id, n_words, n_matched, len(ids), digest, n_matched > 0))
    assert any(row[-1] for row in expected)
    assert sorted_tuples(
        jobs.report_contamination(spark, tiny_dir).collect()
    ) == sorted_tuples(expected)
