import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raceform.llm import jobs, tokens
from raceform.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from raceform.llm.tokens import TextEncoder, tokenize_into_pieces
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    make_table,
    sorted_tuples,
)
from tests.support import read_input


@pytest.fixture(scope="module")
def encoder():
    return jobs.load_word_encoder()


def expected_pieces(encoder, rows, capacity):
    for doc_id, text in rows:
        ids = [
            *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoder.end_id,
        ]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def sequence_sizes(packed_pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit."""
    token_counts = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values(), default=0) <= capacity
    return list(token_counts.values())


def make_pieces(spark, lengths):
    rows = [(n // 2 or None, 0, length) for n, length in enumerate(lengths)]
    return make_table(
        spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int64()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    length_counts = Counter(lengths)
    selected = solve_subset_sum(sorted(length_counts), length_counts, capacity)
    sums = [
        sum(c) for size in range(len(lengths) + 1) for c in combinations(lengths, size)
    ]
    assert selected <= length_counts and sum(selected.elements()) == max(
        s for s in sums if s <= capacity
    )


def test_plan_size_does_not_grow_with_piece_count():
    counts = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_sequences(counts, 256))
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assigned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert assigned_counts == counts and len(plan) < 4 * 256


def test_minimum_slack_packing_beats_first_fit_decreasing(spark):
    pieces_df = make_pieces(spark, [5, 4, 4, 3, 2, 2] * 40)
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert sequence_sizes(packed_df.collect(), 10) == [10] * 80


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(make_pieces(spark, [3, length]), 10)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aAsStlé́Σİ'.<|1 \n\x0b\x1c\xa0 😀") | st.text() | st.none()))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    texts = [*texts, "It <|endoftext|>'s not <|ENDOFTEXT|>", "<|EndOfText|>"]
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        piece[-1] for piece in expected_pieces(encoder, enumerate(texts), 10**6)
    ]
    assert [
        doc_tokens.tobytes() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_eviction_does_not_change_encoding(encoder, monkeypatch):
    texts = pa.array([random_text(random.Random(1), 200)])
    expected = encoder.encode(texts)[1]
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 3)
    assert np.array_equal(encoder.encode(texts)[1], expected)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="words on their own"):
        TextEncoder(path, 50256, by_word=True)
    text_encoder = TextEncoder(path, 50256)
    assert (
        text_encoder.tokenizer.decode(
            text_encoder.encode(pa.array(["Two  Words"]))[1][:-1]
        )
        == "Two  Words"
    )


def test_packing_preserves_all_tokens_of_edge_case_and_long_documents(spark, encoder):
    rng = random.Random(2)
    rows = [
        (1, "a " * 63),
        (2, "a " * 64),
        (3, random_text(rng, 30_000)),
        *edge_case_rows(rng),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows), encoder, 64), 64
    )
    pieces = packed_df.collect()
    assert sorted_tuples(piece[:5] for piece in pieces) == sorted_tuples(
        expected_pieces(encoder, rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        sequence_sizes(pieces, 64)
    )
    for piece in (piece for piece in pieces if piece.doc_id in (1, 2, 3)):
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_empty_input_returns_no_pieces(spark, encoder):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), encoder, 8), 8
        ).collect()
        == []
    )


def test_pack_documents_job_on_sample_data(spark, tiny_dir, encoder):
    rows = [(d["doc_id"], d["text"]) for d in read_input(tiny_dir, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(encoder, rows, 4096)
    ]
    packed_pieces = jobs.pack_documents(spark, tiny_dir).collect()
    assert sorted_tuples(piece[:5] for piece in packed_pieces) == sorted_tuples(
        expected
    )
    sizes = sequence_sizes(packed_pieces, 4096)
    assert len(sizes) == -(-sum(sizes) // 4096)
