"""Tests for the language model: exact counts, probability normalization, gradient correctness and training."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortcast.llm.lm_scoring import (
    SUFFIX_BUCKETS,
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from cohortcast.llm.log_bilinear import LogBilinear
from cohortcast.llm.ragged import Ragged
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    tokenize_on_whitespace,
)

# Small enough to cover all three vocabulary tiers: words with their own symbol, listed only, and looked up by join.
SMALL_MODEL_SETTINGS = LanguageModelConfig(network_words=30, listed_words=60)
WORD_CYCLE = "one two three four five six seven".split()


@pytest.fixture(scope="module")
def training_texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        " ".join(WORD_CYCLE * rng.randint(1, 9) + random_words(rng, 4, 200))
        for _ in range(400)
    ] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_language_model(documents(spark, training_texts), SMALL_MODEL_SETTINGS)


@pytest.fixture
def network() -> LogBilinear:
    network = LogBilinear(1 / np.arange(1, 41), dimensions=4, context=3)
    network.weights = np.random.default_rng(2).normal(0, 0.5, network.weights.shape)
    return network


def test_scores_match_per_token_reference(spark, model, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*tokenize_on_whitespace(text), ""]
    )
    long_text = " ".join(random_words(random.Random(3), 99_999, 400))
    texts = [*EDGE_CASE_TEXTS, *training_texts[:20], "never seen ONE", long_text]
    scored = collect_sorted_rows(score_documents(documents(spark, texts), model))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.lexicon.masses.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + SUFFIX_BUCKETS)
    )
    for text, (_, n_tokens, n_known, base_score, score, perplexity) in zip(
        texts, scored, strict=True
    ):
        tokens = [*tokenize_on_whitespace(text), ""]
        smoothed_counts = np.array([counts[token] + 0.1 for token in tokens])
        symbols = model.lexicon.symbols_of(pa.array(tokens))
        contexts = model.network.contexts(Ragged(symbols, np.array([0, len(tokens)])))
        probabilities = (
            np.exp(model.network.log_probabilities(contexts, symbols))
            * smoothed_counts
            / model.lexicon.masses[symbols]
        )
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert base_score == pytest.approx(
            np.log10(
                smoothed_counts / (counts.total() + 0.1 * (len(counts) + 1))
            ).sum(),
            1e-10,
        )
        assert (score, perplexity) == pytest.approx(
            (np.log10(probabilities).sum(), 10 ** (-score / n_tokens)), 1e-5
        )


def test_training_word_order_scores_higher_than_reversed(spark, model):
    scored = score_documents(
        documents(spark, [" ".join(WORD_CYCLE * 3), " ".join(WORD_CYCLE[::-1] * 3)]),
        model,
    )
    forward_row, reversed_row = scored.orderBy("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        forward_row.score > forward_row.base_score / 2
        and reversed_row.score < reversed_row.base_score
    )


def test_probabilities_sum_to_one_for_each_context(network):
    for context in network.contexts(Ragged(np.array([5, 0, 39, 7]), np.array([0, 4]))):
        assert np.exp(
            network.log_probabilities(np.tile(context, (40, 1)), np.arange(40))
        ).sum() == pytest.approx(1)


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(4)
    targets = rng.integers(40, size=12)
    noise = rng.integers(40, size=(3, 5))
    contexts = network.contexts(Ragged(targets, np.array([0, 5, 12])))

    def compute_nce_objective(weights: np.ndarray) -> float:
        predicted = weights[contexts].reshape(12, -1) @ weights[network.position_rows]
        total = 0.0
        for row_indices in (np.arange(40), 40 + network.class_of):
            odds = np.exp(predicted @ weights[row_indices].T) / 5
            total += np.log(odds / (1 + odds))[np.arange(12), targets].sum()
            total -= np.take_along_axis(
                np.log1p(odds), noise.repeat(4, axis=0), axis=1
            ).sum()
        return total

    gradient = network.gradient(contexts, targets, noise)
    perturbation = rng.normal(0, 1e-6, network.weights.shape)
    gradient[network.position_rows] *= 12
    delta = compute_nce_objective(
        network.weights + perturbation
    ) - compute_nce_objective(network.weights - perturbation)
    assert delta / 2 == pytest.approx((gradient * perturbation).sum(), rel=1e-5)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, model):
    docs = documents(
        spark, [(doc_id, "w1 w2 w3 w4 w5") for doc_id in (None, None, 1, 1)]
    )
    scored = score_documents(
        docs.withColumns(dict.fromkeys(("score", "row", "word"), F.lit("mine"))), model
    )
    assert (
        collect_sorted_rows(scored, "doc_id", "n_tokens", "n_known")
        == [(None, 6, 6)] * 2 + [(1, 6, 6)] * 2
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, ["a b"]), empty_model).collect()
    assert (row.n_known, row.base_score, row.score) == (
        0,
        0,
        pytest.approx(-3 * math.log10(SUFFIX_BUCKETS)),
    )
    assert score_documents(documents(spark, []), empty_model).count() == 0
