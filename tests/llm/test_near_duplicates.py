import random

import numpy as np
import pyarrow as pa
import pytest

from raceform.llm import jobs, sketches
from raceform.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.brute_force import connected_components, make_shingles
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    sorted_tuples,
)
from tests.support import read_input, values


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(1)
    texts = [random_text(rng, 500)]
    texts += [apply_random_edits(rng, texts[0], n % 10) for n in range(100)]
    signatures = sketches.minhash_signatures(*sketches.shingle_sets(pa.array(texts), 5))
    odd_sketches = sketches.odd_sketches(signatures)
    shingle_sets = [make_shingles(text) for text in texts]
    exact_similarities = np.array(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ]
    )
    estimates = sketches.estimate_similarity(odd_sketches[0], odd_sketches)
    assert np.abs(estimates - exact_similarities).mean() < 0.02
    assert all(
        estimate >= sketches.min_similarity_estimate(exact)
        for estimate, exact in zip(estimates, exact_similarities)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_false_negative_bound(threshold):
    assert sketches.Banding.for_threshold(threshold, 1e-5).misses(threshold) <= 1e-5


@pytest.mark.parametrize("block_members", [1024, 8])
def test_components_match_brute_force_for_any_block_size(spark, block_members):
    rng = random.Random(2)
    base = random_text(rng, 200)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 150)]
    for _ in range(8):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(60)]
        + chain
        + chain[:2]
    )
    texts += [f"{passage} {random_text(rng, rng.randrange(12))}" for _ in range(30)]
    texts += ["Just Four Short Words", "just  four\nshort words", "É", "é"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(rng), (None, chain[0])]
    config = SimilarityConfig(0.85, block_members=block_members)
    result = near_duplicate_components(make_documents(spark, rows), config).collect()
    assert sorted_tuples(result) == sorted_tuples(connected_components(rows, "0.85"))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    words = random_text(rng, 24).split()
    other_words = random_text(rng, 24).split()
    long_text = random_text(rng, 100_000)
    texts = [words, words[:21], other_words, other_words[:20]]
    rows = [
        *enumerate(map(" ".join, texts)),
        (4, long_text),
        (5, apply_random_edits(rng, long_text, 50)),
        (6, long_text[:300_000]),
    ]
    result = near_duplicate_components(
        make_documents(spark, rows), SimilarityConfig(0.85)
    )
    assert values(result, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(random.Random(4), 100)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (3, text + " too"),
        (4, None),
        (5, None),
        (None, "alone"),
    ]
    docs = make_documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert values(deduped, "doc_id", "root") == [(n, "root") for n in (3, 4, 5, None)]


def test_handles_empty_input(spark):
    assert near_duplicate_components(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = [(d["doc_id"], d["text"]) for d in read_input(tiny_dir, "documents")]
    result = jobs.group_near_duplicates(spark, tiny_dir).collect()
    assert sorted_tuples(result) == sorted_tuples(connected_components(rows, "0.85"))
