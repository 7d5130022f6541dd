import hashlib
import random

import numpy as np
import pytest

from raceform.llm import jobs
from raceform.llm.repeats import remove_duplicate_substrings
from raceform.llm.suffixes import HashedSuffixes, build_suffix_arrays
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    sorted_tuples,
)
from tests.support import read_input


def removed(spark, rows, *options):
    deduped = remove_duplicate_substrings(
        make_documents(spark, rows), *options
    ).collect()
    return sorted_tuples(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in deduped
    )


def all_suffixes(text: bytes):
    size = len(text)
    return np.frombuffer(text, np.uint8), np.arange(size), np.full(size, size)


@pytest.mark.parametrize("modulus", [2**31 - 1, 211])
@pytest.mark.parametrize(
    "text", [b"a", b"mississippi", b"aaaaaaaaa", b"ab\x00ab\xffabba" * 4]
)
def test_suffix_array_is_correct_despite_hash_collisions(text, modulus):
    suffix_array, lcp_array = build_suffix_arrays(
        *all_suffixes(text), np.array([0, len(text)]), modulus
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    for prev_start, start, lcp in zip(suffix_array, suffix_array[1:], lcp_array[1:]):
        assert text[prev_start : prev_start + lcp] == text[start : start + lcp]
        assert text[prev_start : prev_start + lcp + 1] != text[start : start + lcp + 1]


def test_verification_rejects_hash_collision():
    # With base 1 the hash ignores order, so "ab" and "ba" collide.
    suffixes = HashedSuffixes(*all_suffixes(b"abba"), base=1, modulus=211)
    left, right = np.array([0]), np.array([2])
    assert suffixes.common_extension(left, right) == 2
    assert not suffixes.confirms(left, right, np.array([2]))


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base = random_text(rng, 400)
    passage = random_text(rng, 80).replace("1", "é")
    texts = [
        base,
        base,
        apply_random_edits(rng, base, 6),
        f"{passage} and {passage}",
        "ab" * 101,
        "z" * 200,
    ]
    texts += [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}" for _ in range(12)
    ]
    below_min, at_min, split = (random_text(rng, 90)[:size] for size in (199, 200, 300))
    texts += [
        f"<{below_min}>",
        f"[{below_min}]",
        f"<{at_min}>",
        f"[{at_min}]",
        split[:150],
        split[150:],
        split,
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    assert removed(spark, rows) == sorted_tuples(remove_repeated_spans(rows, 200))


@pytest.mark.parametrize("size, group_rows", [(1, 100), (12, 3), (16, 10_000)])
def test_binary_alphabet_matches_brute_force_when_skewed_groups_are_split(
    spark, size, group_rows
):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(70)))) for n in range(40)]
    assert removed(spark, rows, size, group_rows) == sorted_tuples(
        remove_repeated_spans(rows, size)
    )


def test_splitting_frequent_passage_group_loses_no_matches(spark):
    rng = random.Random(2)
    passage = random_text(rng, 32)
    rows = [
        (n, f"{random_text(rng, 30, 2)} {passage} {random_text(rng, 30, 2)}")
        for n in range(60)
    ]
    assert removed(spark, rows, 200, 20) == sorted_tuples(
        remove_repeated_spans(rows, 200)
    )


def test_very_long_texts_match_brute_force(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 60_000)
    rows = [
        (1, long_text),
        (2, long_text[262_000:262_400]),
        (3, "start " + "na " * 200_000 + "end"),
    ]
    assert removed(spark, rows) == sorted_tuples(remove_repeated_spans(rows, 200))


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []


def test_remove_repeated_strings_job_on_sample_data(spark, tiny_dir):
    rows = [(d["doc_id"], d["text"]) for d in read_input(tiny_dir, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in remove_repeated_spans(rows, 200)
    ]
    assert sorted_tuples(
        jobs.remove_repeated_strings(spark, tiny_dir).collect()
    ) == sorted_tuples(expected)
