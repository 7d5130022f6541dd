"""Brute-force reference implementations of the operators, on lists of ``(doc_id, text)``."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def tokenize(text: str | None, pattern: bytes) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def find_runs(flags: list[bool]) -> list[tuple[int, int]]:
    spans = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in spans]


def is_similar(left: set, right: set, threshold: str) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        threshold
    )


def make_shingles(text: str | None) -> set:
    words = tokenize(text, rb"[^\x20\x09-\x0D]+")
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def connected_components(rows: list[tuple], threshold: str) -> list[tuple]:
    shingle_sets, labels = [make_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if not shingle_sets[a].isdisjoint(shingle_sets[b]) and is_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        result.append(
            (
                doc_id,
                len(shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return result


def remove_similar_lines(rows: list[tuple], threshold: str) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            tokens = set(re.findall(r"[^ \t\r]+", line.lower()))
            if any(is_similar(tokens, seen_tokens, threshold) for seen_tokens in seen):
                removed.append(index)
            seen.append(tokens)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, len(lines), removed, deduped_text))
    return result


def remove_repeated_spans(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + size] for text in texts for n in range(len(text) - size + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = [False] * len(text)
        for n in range(len(text) - size + 1):
            if counts[text[n : n + size]] > 1:
                duplicate_mask[n : n + size] = [True] * size
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append((doc_id, len(text), find_runs(duplicate_mask), deduped_text))
    return result


def contamination(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text, pattern)
        for n in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(tuple(words[n : n + window]), set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    result = []
    for doc_id, text in rows:
        words = tokenize(text, pattern)
        match_mask = [False] * len(words)
        matched_ids = set()
        for size in ngram_sizes:
            for n in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[n : n + size])):
                    match_mask[n : n + size] = [True] * size
                    matched_ids |= ids
        result.append(
            (
                doc_id,
                len(words),
                sum(match_mask),
                find_runs(match_mask),
                sorted(matched_ids - {None}),
            )
        )
    return result


def nearest(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    norms, result = np.linalg.norm(matrix, axis=1), []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        scores = (matrix * query).sum(axis=1) / (norms * np.linalg.norm(query))
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        result += [
            (query_id, rank, int(ids[row]), scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return result
