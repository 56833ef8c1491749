"""Tests for language identification: held-out accuracy, error correction and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.llm.language_id import (
    LanguageClassifier,
    fit_language_classifier,
    identify_languages,
    make_codewords,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents

# Synthetic languages, defined by small alphabets that partly overlap with their neighbours'.
ALPHABETS = dict(
    zip(
        "pqrstuvw",
        [
            "abcdef",
            "defghi",
            "ghijkl",
            "jklmno",
            "mnoäöü",
            "абвгде",
            "где語文字",
            "αβγδεζ",
        ],
    )
)


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def code(spark) -> LanguageClassifier:
    rows = [
        (seed, generate_text(language, 60, seed), language)
        for language in ALPHABETS
        for seed in range(100, 120)
    ]
    rows += [
        (None, None, "p"),
        (1, "123", "digits"),
        (2, generate_text("p", 50), None),
        *rows[:1] * 80,
    ]
    return fit_language_classifier(
        documents(spark, rows, "lang string"), sample_snippets=100
    )


def test_classifies_held_out_texts_of_any_length(spark, code):
    rows = [
        (n_words, generate_text(language, n_words, n_words).upper(), language)
        for language in ALPHABETS
        for n_words in (8, 30, 200)
    ]
    rows.append((0, generate_text("p", 1000) + generate_text("u", 50_000), "u"))
    predictions = identify_languages(
        documents(spark, rows, "truth string"), code
    ).collect()
    assert code.languages == list(ALPHABETS)
    assert all(
        row.lang_pred == row.truth and 0.3 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_flags_mixed_language_text_as_ambiguous(spark, code):
    mixed_texts = [
        f"{generate_text('p', n_words)} {generate_text('s', 200 - n_words)}"
        for n_words in range(201)
    ]
    ambiguous = collect_sorted_rows(
        identify_languages(documents(spark, mixed_texts), code).where("ambiguous"),
        "doc_id",
    )
    assert ambiguous and all(60 < n_words < 140 for (n_words,) in ambiguous)


def test_handles_non_alphabetic_texts_edge_case_ids_and_column_name_collisions(
    spark, code
):
    docs = documents(
        spark, [(None, None), (1, ""), (1, ""), (2, "12 ?! 😀 —")]
    ).withColumn("score", F.lit("mine"))
    predictions = identify_languages(docs, code)
    assert (
        collect_sorted_rows(predictions, "lang_pred", "score", "ambiguous", "rejected")
        == [("und", 0.0, False, True)] * 4
    )
    assert identify_languages(documents(spark, []), code).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, False)), ([(1, "abc", "p")], ("p", 1.0, False))],
)
def test_classifier_with_zero_or_one_language(spark, rows, expected):
    predictions = identify_languages(
        documents(spark, ["word"]),
        fit_language_classifier(documents(spark, rows, "lang string")),
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score", "rejected") == [
        expected
    ]


@pytest.mark.parametrize("languages", [4, 5, 6, 30])
def test_decoding_corrects_bit_errors_below_half_the_min_hamming_distance(languages):
    codewords = make_codewords(languages)
    n_bits = codewords.shape[1]
    min_distance = (
        n_bits - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()
    ) // 2
    error_mask = (
        np.random.default_rng(1).random(codewords.shape).argsort()
        < (min_distance - 1) // 2
    )
    classifier = LanguageClassifier(
        list(range(languages)),
        codewords,
        np.full(codewords.shape, 1 / n_bits),
        np.zeros(0),
    )
    assert error_mask.any()
    assert (
        classifier.decode(3.0 * np.where(error_mask, -codewords, codewords))
        .argmax(axis=1)
        .tolist()
        == classifier.languages
    )


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = make_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)
    margins = codewords[:1] * np.array([-20, 2, 2, 2, 2, 2, 2])
    adjusted_weights = np.vstack([[0.004, *[0.166] * 6], uniform_weights[1:]])
    classifiers = [
        LanguageClassifier(list("abcd"), codewords, reliability, np.zeros(0))
        for reliability in (uniform_weights, adjusted_weights)
    ]
    assert [classifier.decode(margins).argmax() == 0 for classifier in classifiers] == [
        False,
        True,
    ]
