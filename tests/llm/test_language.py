import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from raceform.errors import ModelInputError
from raceform.llm import jobs
from raceform.llm.language import fit_language_model, fit_mixtures, identify_languages
from tests.llm.support import make_documents, make_table
from tests.support import read_input, sample_dir, values

SYLLABLES = {"ka": "ka ki ku ta to", "lo": "lor ell emm orn", "yu": "юж ка ля ны"}


def random_language_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def make_labelled_texts(spark, rows):
    return make_table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, random_language_text(rng, language, 80))
        for language in SYLLABLES
        for _ in range(5)
    ]
    return fit_language_model(
        make_labelled_texts(
            spark, [*rows, (None, "unnamed"), ("mute", None), ("ka", "")]
        )
    )


def test_em_converges_to_maximum_likelihood_mixture_weights():
    likelihoods = np.random.default_rng(1).random((2, 200)) ** 4
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([0]), np.array([200]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    assert weights[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.005
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_selects_second_language_only_if_likelihood_gain_exceeds_penalty(spark, model):
    rng = random.Random(2)
    mixed = (
        f"{random_language_text(rng, 'ka', 30)} {random_language_text(rng, 'yu', 70)}"
    )
    mostly_monolingual = (
        f"{random_language_text(rng, 'lo', 200)} {random_language_text(rng, 'ka', 1)}"
    )
    long_mixed = f"{random_language_text(rng, 'lo', 40_000)} {random_language_text(rng, 'ka', 60_000)}"
    result = sorted(
        identify_languages(
            make_documents(spark, enumerate([mixed, mostly_monolingual, long_mixed])),
            model,
        ).collect()
    )
    mixtures = [
        [(component.lang, round(component.share, 2)) for component in row.mixture]
        for row in result
    ]
    assert mixtures == [
        [("yu", 0.7), ("ka", 0.3)],
        [("lo", 1.0)],
        [("ka", 0.6), ("lo", 0.4)],
    ]
    assert [(row.lang, round(row.score, 2)) for row in result] == [
        mixture[0] for mixture in mixtures
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 – 3 € 😀"),
        (None, "ля"),
        (5, "KAKI"),
        (5, "KAKI"),
    ]
    result = identify_languages(make_documents(spark, rows), model)
    assert model.languages == ("ka", "lo", "yu")
    assert [lang for _, lang in values(result, "doc_id", "lang")] == ["und"] * 3 + [
        "ka",
        "ka",
        "yu",
    ]
    assert values(result.filter("lang = 'und'"), "score", "mixture") == [(0.0, [])] * 3


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_texts(spark, [("b", "same words"), ("a", "same words")])
    )
    result = identify_languages(make_documents(spark, [(1, "same")]), tied_model)
    assert values(result, "lang", "score") == [("a", 0.5)]


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []
    result = identify_languages(
        make_documents(spark, [(1, "text")]),
        fit_language_model(make_labelled_texts(spark, [])),
    )
    assert values(result, "lang", "score") == [("und", 0.0)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ModelInputError, match="more than 2 languages"):
        fit_language_model(
            make_labelled_texts(spark, [(name, "text") for name in "abc"]),
            max_languages=2,
        )


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input(data_dir, "documents")
    }
    result = jobs.predict_languages(spark, data_dir).collect()
    assert len(result) == len(true_labels) and all(
        0 <= row.score <= 1 for row in result
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )
