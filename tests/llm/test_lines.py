import random

import pytest

from raceform.llm import jobs, lines
from raceform.llm.lines import dedupe_lines, drop_repeated_lines
from raceform.llm.tables import select_keyed_texts
from raceform.sources.scratch import materialize
from tests.llm.brute_force import remove_similar_lines
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    random_text,
    sorted_tuples,
)
from tests.support import read_input


def varied_documents() -> list[tuple]:
    """Generate documents with lines of varying length, many pairs near the similarity threshold."""
    rng = random.Random(1)
    base_lines = [
        random_text(rng, size, 400) for size in (1, 2, 4, 5, 9, 10, 20, 45, 75, 85, 300)
    ]

    def make_similar_line():
        base = rng.choice(base_lines)
        tokens = apply_random_edits(
            rng, base, rng.randrange(2 + base.count(" ") // 6)
        ).split()
        return rng.choice([" ", "\t", "  "]).join(
            tokens[rng.randrange(1 + len(tokens) // 4) :]
        )

    def make_random_line():
        return rng.choice(
            [
                make_similar_line(),
                make_similar_line().upper(),
                random_text(rng, 5, 9),
                " ",
            ]
        )

    return [(n, "\n".join(make_random_line() for _ in range(8))) for n in range(80)]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_similarity_join_matches_brute_force(spark, threshold):
    rows = varied_documents()
    result = dedupe_lines(make_documents(spark, rows), float(threshold)).collect()
    assert sorted_tuples(result) == sorted_tuples(remove_similar_lines(rows, threshold))


def test_finds_all_matches_with_high_frequency_tokens(spark, monkeypatch):
    monkeypatch.setattr(lines, "_CROWDED_LEVEL", 6)
    rows = varied_documents()
    result = dedupe_lines(make_documents(spark, rows)).collect()
    assert sorted_tuples(result) == sorted_tuples(remove_similar_lines(rows, "0.8"))


def test_handles_chained_matches_ties_and_edge_cases(spark):
    long_line = random_text(random.Random(2), 50_000, 10**6)
    rows = [
        (1, "a b c d\n\na b c d e\r\na b c d e f\n"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
        (None, "TWICE\nonce"),
        (5, long_line),
        (6, f"{long_line} more\n" + "same\n" * 20_000),
    ]
    assert sorted_tuples(
        dedupe_lines(make_documents(spark, rows)).collect()
    ) == sorted_tuples(
        [
            (1, 5, [2, 3], "a b c d\n\n"),
            (2, 0, [], None),
            (3, 1, [], ""),
            (4, 1, [], "twice"),
            (4, 1, [], "twice"),
            (None, 2, [0], "once"),
            (5, 1, [], long_line),
            (6, 20_002, [0, *range(2, 20_001)], "same\n"),
        ]
    )


def test_drops_documents_emptied_by_deduplication_and_preserves_columns(spark):
    docs = make_documents(
        spark, [(1, "a b"), (2, "b a\n"), (3, None), (4, " "), (5, "a b\nc")]
    )
    deduped = drop_repeated_lines(docs)
    assert deduped.columns == docs.columns
    assert sorted_tuples(
        deduped.select("doc_id", "text", "lines").collect()
    ) == sorted_tuples(
        [(1, "a b", "lines"), (3, None, "lines"), (4, " ", "lines"), (5, "c", "lines")]
    )


def test_handles_empty_input(spark):
    assert dedupe_lines(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = [(d["doc_id"], d["text"]) for d in read_input(tiny_dir, "documents")]
    expected = [
        (doc_id, n_lines, len(removed), text)
        for doc_id, n_lines, removed, text in remove_similar_lines(rows, "0.8")
    ]
    assert sorted_tuples(
        jobs.remove_similar_lines(spark, tiny_dir).collect()
    ) == sorted_tuples(expected)


def test_lines_sharing_only_late_prefix_tokens_are_not_candidates(spark):
    shared_tokens = [f"both{n}" for n in range(850)]
    rows = [
        (doc_id, " ".join(shared_tokens + [f"own{doc_id}x{n}" for n in range(150)]))
        for doc_id in range(8)
    ]
    bounds = lines._JaccardBounds(4, 5)
    texts = select_keyed_texts(make_documents(spark, rows))
    signatures = materialize(
        lines._build_signatures(lines._distinct_lines(texts), bounds)
    )
    assert lines._with_shared_tokens(signatures, bounds).isEmpty()


def test_does_not_shuffle_text_of_dissimilar_lines(
    spark, configure, cut_small_groups, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(n, " ".join(f"{n}-{k}" * 100 for k in range(5))) for n in range(200)]
    rows.append((None, f"{rows[0][1]} more"))
    docs = materialize(make_documents(spark, rows).select("doc_id", "text"))
    shuffle_bytes = []

    def materialize_with_metrics(df):
        df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes.extend(
                node.children().apply(n) for n in range(node.children().size())
            )
            if (
                node.nodeName() == "Exchange"
                and "string" in node.schema().catalogString()
            ):
                shuffle_bytes.append(node.metrics().apply("dataSize").value())
        return materialize(df)

    monkeypatch.setattr(lines, "materialize", materialize_with_metrics)
    assert [row.doc_id for row in dedupe_lines(docs).collect() if row.removed] == [None]
    assert 0 < sum(shuffle_bytes) < sum(len(text) for _, text in rows) / 4


def test_finds_matches_at_threshold_between_short_and_long_lines(
    spark, cut_small_groups
):
    def make_line(prefix, size):
        return " ".join(f"{prefix}x{n}" for n in range(size))

    size_pairs = [
        (size, size * 4 // 5 - offset)
        for size in range(65, 105, 5)
        for offset in (0, 1)
    ]
    texts = [
        make_line(f"{pair[0]}to{pair[1]}", size) for pair in size_pairs for size in pair
    ]
    texts += [
        make_line(f"{pair[1]}to{pair[0]}", size)
        for pair in size_pairs
        for size in pair[::-1]
    ]
    rows = list(enumerate(texts))
    result = dedupe_lines(make_documents(spark, rows)).collect()
    assert sorted_tuples(result) == sorted_tuples(remove_similar_lines(rows, "0.8"))


def test_final_pass_finds_matches_beyond_earliest_candidates(spark, monkeypatch):
    monkeypatch.setattr(lines, "_REACHES", (1,))
    rows = varied_documents()
    result = dedupe_lines(make_documents(spark, rows)).collect()
    assert sorted_tuples(result) == sorted_tuples(remove_similar_lines(rows, "0.8"))
