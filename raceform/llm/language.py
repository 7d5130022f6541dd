"""Language identification that models a document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, and a word's likelihood is computed from
its n-grams. Expectation-maximisation (EM) estimates each document's maximum-likelihood language
proportions. Languages are then selected greedily in order of proportion, provided each improves
the log-likelihood by more than a penalty. See Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.errors import ModelInputError
from raceform.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
)
from raceform.llm.batches import map_batches, share, make_text_udf, iter_text_slices
from raceform.llm.tables import text_column
from raceform.llm.words import Words, byte_classes

UNDETERMINED = "und"

_LETTERS = byte_classes(rb"[a-z\x80-\xFF]")
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the pooled distribution when smoothing each language.
_SMOOTHING = 0.01
# Maximum log-likelihood penalty that a single word can contribute to a language.
_WORD_EVIDENCE = 12.0
_MAX_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-3

_RESULT_SCHEMA = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each n-gram bucket per language, with languages sorted by name."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on the ``text`` of all rows with a non-null ``lang``.

    Null texts are ignored and duplicate rows are counted each time. Languages with no words are
    excluded, so empty input produces a model with no languages. Counts are pre-aggregated within
    each task. The model uses 256 kB per language. Raises ``ModelInputError`` if there are more than
    ``max_languages`` languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_column()).dropna(
        subset="lang"
    )
    lang_rows = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(lang_rows) > max_languages:
        raise ModelInputError(f"the documents name more than {max_languages} languages")
    lang_names = pa.array(sorted(row.lang for row in lang_rows), pa.string())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(lang_names) * _NUM_BUCKETS, np.int64)
        for batch in batches:
            lang_offsets = (
                pc.index_in(batch["lang"], lang_names).to_numpy() * _NUM_BUCKETS
            )
            for row_slice in iter_text_slices(batch["text"]):
                words = Words.of(batch["text"][row_slice], _LETTERS)
                offsets, buckets_by_order = _ngram_buckets(words)
                base = np.repeat(
                    lang_offsets[row_slice], np.diff(offsets[words.offsets])
                )
                for buckets in buckets_by_order:
                    np.add.at(counts, base + buckets, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts = map_batches(labelled, count_ngrams, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(lang_names), _NUM_BUCKETS))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    has_ngrams = counts.any(axis=1)
    probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    pooled = (probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(probs) + 1)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * pooled
    languages = tuple(lang_names.filter(has_ngrams).to_pylist())
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def predict_language(
    docs: DataFrame, model: LanguageModel, word_penalty: float = 0.25
) -> Column:
    """Return a struct column with the language prediction for each document's full ``text``.

    ``mixture`` lists the selected languages by descending share of words, with ties broken by name,
    and ``lang`` is the top entry. ``score`` is its share multiplied by the probability that the
    best single language is among those selected, so mixed and ambiguous texts score low. Each
    additional language must improve the log-likelihood by half the log of the word count, plus
    ``word_penalty`` per word.

    The result is ``und`` with score 0 and an empty mixture if the text is null or has no letters,
    or if the model has no languages. Rows are scored independently, without a shuffle.
    """
    shared_model = share(docs.sparkSession, model)
    identify_udf = make_text_udf(
        lambda texts: _identify_batch(shared_model.value, texts, word_penalty),
        _RESULT_SCHEMA,
    )
    return identify_udf(text_column())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, regardless of its id."""
    predictions = docs.select("doc_id", predict_language(docs, model).alias("found"))
    return predictions.select("doc_id", "found.*")


def _ngram_buckets(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return word offsets and the bigram and trigram hash buckets at each byte of each word."""
    lengths = words.ends - words.starts
    offsets = lengths_to_offsets(lengths)
    word_bytes = words.data[concat_ranges(words.starts, lengths)].astype(np.uint32)
    prev_bytes = np.roll(word_bytes, 1)
    next_bytes = np.roll(word_bytes, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = ord(" ")
    bigrams = prev_bytes << 8 | word_bytes
    ngrams_by_order = (bigrams, bigrams << 8 | next_bytes)
    return offsets, [
        (ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(np.intp)
        for ngrams in ngrams_by_order
    ]


def _word_log_likelihoods(model: LanguageModel, words: Words) -> np.ndarray:
    """Return clipped log-likelihoods by language and word, relative to the word's best language."""
    offsets, buckets_by_order = _ngram_buckets(words)
    word_loglik = np.stack(
        [
            np.add.reduceat(
                sum(log_probs[buckets] for buckets in buckets_by_order), offsets[:-1]
            )
            for log_probs in model.log_likelihoods
        ]
    )
    return np.maximum(
        (word_loglik - word_loglik.max(axis=0)) / len(buckets_by_order), -_WORD_EVIDENCE
    )


def fit_mixtures(
    likelihoods: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    lang_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their mixture weights and log-likelihoods.

    ``likelihoods`` has shape (languages, words). ``starts`` and ``counts`` give each text's word
    range, and ``lang_mask`` marks its allowed languages. Convergence is checked per text, so
    results do not depend on the rest of the batch.
    """
    weights = lang_mask / lang_mask.sum(axis=0)
    loglik = np.zeros(len(starts))
    active = np.arange(len(starts))
    for _ in range(_MAX_STEPS):
        if not len(active):
            break
        n_words = counts[active]
        offsets = lengths_to_offsets(n_words)[:-1]
        joint = np.repeat(weights[:, active], n_words, axis=1)
        joint *= likelihoods.take(concat_ranges(starts[active], n_words), axis=1)
        marginal = joint.sum(axis=0)
        loglik[active] = np.add.reduceat(np.log(marginal), offsets)
        joint *= 1 / marginal
        new_weights = np.add.reduceat(joint, offsets, axis=1) / n_words
        delta = np.abs(new_weights - weights[:, active]).max(axis=0)
        weights[:, active] = new_weights
        active = active[delta > _CONVERGENCE_TOLERANCE]
    return weights, loglik


def _select_languages(
    model: LanguageModel, words: Words, word_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages and return mixture weights and selection confidence."""
    word_loglik = _word_log_likelihoods(model, words)
    likelihoods = np.exp(word_loglik)
    starts = words.offsets[:-1]
    counts = words.counts
    monolingual_loglik = np.add.reduceat(word_loglik, starts, axis=1, dtype=np.float64)
    full_weights, full_loglik = fit_mixtures(
        likelihoods, starts, counts, np.ones(monolingual_loglik.shape, bool)
    )
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    text_idx = np.arange(len(counts))
    weights = np.zeros(monolingual_loglik.shape)
    weights[ranking[0], text_idx] = 1
    loglik = monolingual_loglik[ranking[0], text_idx]
    penalty = np.log(counts) / 2 + word_penalty * counts
    for candidates in ranking[1:]:
        # The full mixture's log-likelihood is an upper bound for any subset of languages.
        text_idx = np.flatnonzero(full_loglik - loglik > penalty)
        lang_mask = weights[:, text_idx] > 0
        lang_mask[candidates[text_idx], np.arange(len(text_idx))] = True
        trial_weights, trial_loglik = fit_mixtures(
            likelihoods, starts[text_idx], counts[text_idx], lang_mask
        )
        improved = trial_loglik - loglik[text_idx] > penalty[text_idx]
        weights[:, text_idx[improved]], loglik[text_idx[improved]] = (
            trial_weights[:, improved],
            trial_loglik[improved],
        )
    odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
    return weights, (odds * (weights > 0)).sum(axis=0) / odds.sum(axis=0)


def _identify_batch(
    model: LanguageModel, texts: pa.Array, word_penalty: float
) -> pa.Array:
    lang_names = pa.array([UNDETERMINED, *model.languages])
    weights = np.zeros((len(texts), len(lang_names)))
    confidence = np.zeros(len(texts))
    rows_with_letters = np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL").fill_null(False)
    )
    if len(rows_with_letters) and model.languages:
        words = Words.of(texts.take(rows_with_letters), _LETTERS)
        selected_weights, confidence[rows_with_letters] = _select_languages(
            model, words, word_penalty
        )
        weights[rows_with_letters, 1:] = selected_weights.T
    ranking = np.argsort(-weights, axis=1, kind="stable")
    sorted_weights = np.take_along_axis(weights, ranking, axis=1)
    components = to_struct_array(
        lang=lang_names.take(ranking[sorted_weights > 0]),
        share=sorted_weights[sorted_weights > 0],
    )
    return to_struct_array(
        lang=lang_names.take(ranking[:, 0]),
        score=np.minimum(sorted_weights[:, 0] * confidence, 1.0),
        mixture=to_list_array(
            lengths_to_offsets((sorted_weights > 0).sum(axis=1)), components
        ),
    )
