"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier on hashed byte n-grams. The
predicted language is the one with the nearest codeword, which tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2008): each bit is weighted by its training accuracy for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.documents import split_batch, sanitize_text, with_arrow_columns
from cohortcast.llm.ragged import Ragged
from cohortcast.llm.words import GOLDEN_GAMMA, sliding_uint64

UNDETERMINED = "und"
# A prediction is ambiguous if the top two scores differ by less than this.
MIN_SCORE_MARGIN = 0.1

SAMPLE_SNIPPETS, SNIPPET_BYTES = 40_000, 120
MAX_LANGUAGES = 1_000
GRAM_SIZES, BUCKET_BITS = (1, 2, 3, 4, 5), 18
STEPS = 240
SNIPPETS_PER_STEP = 256
LEARNING_RATE = 0.5
BATCH_BYTES = 1 << 18

# Map non-letter ASCII characters to spaces, since they carry no language signal.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted ECOC language classifier.

    ``codewords`` (-1 or 1) and ``reliability`` have shape (languages, bits); ``weights`` is (bits, n-gram buckets).
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert bit logits to language scores that sum to 1 per text. A lower weighted loss gives a higher score."""
        distances = sum(
            np.logaddexp(0, -sign * logits)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        # Two codewords differ in about half their bits, so doubling the distance gap gives the log-odds of one such bit.
        likelihoods = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its score, and its margin over the second-best language."""
        if not self.languages:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                np.ones(len(texts)),
            )
        scores = self.decode(_predict_bit_logits(self.weights, _normalize_texts(texts)))
        second_best, best = np.sort(np.pad(scores, ((0, 0), (1, 0))))[:, -2:].T
        return (
            pa.array(self.languages).take(scores.argmax(axis=1)),
            best,
            best - second_best,
        )


def fit_language_classifier(
    labelled_docs: DataFrame, sample_snippets: int = SAMPLE_SNIPPETS
) -> LanguageClassifier:
    """Fit a classifier on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

    Training uses at most ``sample_snippets`` snippets of 120 bytes. They are hash-sampled from all parts of all
    texts and balanced across languages, so the result is independent of ids and partitioning.
    """
    sample = _sample_snippets(labelled_docs, sample_snippets)
    snippets = sample["snippet"].combine_chunks()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    codewords = make_codewords(len(languages))
    weights, reliability = np.zeros((0, 1 << BUCKET_BITS), np.float32), np.ones(
        codewords.shape
    )
    if len(languages) > 1:
        weights = _fit_bit_classifiers(snippets, codewords[labels])
        logits = np.concatenate(
            [
                _predict_bit_logits(weights, _normalize_texts(batch))
                for batch in split_batch(snippets, BATCH_BYTES)
            ]
        )
        np.add.at(reliability, labels, logits * codewords[labels] > 0)
    return LanguageClassifier(
        languages.tolist(),
        codewords,
        reliability / reliability.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Classify each full text independently, adding ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``.

    Texts that are null or contain no letters get ``und`` with score 0. These and ambiguous texts are rejected.
    Ties are broken alphabetically. A classifier fitted on a single language always predicts it; one fitted on
    no languages predicts ``und`` and never flags a text as ambiguous.
    """

    def predict(texts: pa.Array) -> tuple:
        languages, scores, margins = classifier.predict(texts)
        return languages, scores, margins < min_margin

    schema = "lang_pred string, score double, ambiguous boolean"
    has_letter = _has_letter(sanitize_text())
    return with_arrow_columns(
        docs, sanitize_text(), schema, predict, BATCH_BYTES
    ).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            "ambiguous": has_letter & F.col("ambiguous"),
            "rejected": ~has_letter | F.col("ambiguous"),
        }
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: exhaustive for a few languages, otherwise the best separated of several random codes."""
    if n_languages < 2:
        return np.ones((n_languages, 0), np.int64)
    n_bits = math.ceil(10 * math.log2(n_languages))
    if 2 ** (n_languages - 1) <= n_bits:
        return (
            np.arange(1, 2 ** (n_languages - 1)) >> np.arange(n_languages)[:, None] & 1
        ) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_snippets(labelled_docs: DataFrame, sample_size: int) -> pa.Table:
    texts = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    texts = texts.where(F.col("lang").isNotNull() & _has_letter(F.col("text"))).select(
        "lang",
        F.col("text").cast("binary").alias("bytes"),
        F.ceil(F.octet_length("text") / SNIPPET_BYTES).cast("int").alias("snippets"),
        F.xxhash64("text").alias("seed"),
    )
    totals = texts.groupBy("lang").agg(
        F.sum("snippets").alias("total"), F.min("seed").alias("least_seed")
    )
    collected_totals = totals.limit(MAX_LANGUAGES + 1).toArrow()
    if len(collected_totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Rank snippets pseudo-randomly within each language. One always gets -1, so every language is sampled.
    sample_rank = F.expr(
        "IF(seed = least_seed AND place = 0, -1, pmod(xxhash64(seed, place), total))"
    )
    # Slice by byte offset, since character offsets require a scan. Characters split at a boundary are dropped.
    raw_snippet = F.substring(
        "bytes", F.col("place") * SNIPPET_BYTES + 1, SNIPPET_BYTES
    ).cast("string")
    snippet = F.btrim(
        F.make_valid_utf8(raw_snippet), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return (
        texts.join(
            F.broadcast(
                labelled_docs.sparkSession.createDataFrame(
                    collected_totals, totals.schema
                )
            ),
            "lang",
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("snippets") - 1)))
        .withColumn("turn", sample_rank)
        .where(F.col("turn") < sample_size / max(len(collected_totals), 1))
        .select("turn", "lang", snippet.alias("snippet"))
        .distinct()
        .orderBy("turn", "lang", "snippet")
        .limit(sample_size)
        .toArrow()
    )


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Return each text's lowercased words as bytes, separated and surrounded by single spaces."""
    text_bytes = Ragged.of_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    letters = np.frombuffer(
        text_bytes.values.tobytes().translate(LETTERS_ONLY), np.uint8
    )
    keep_mask = (letters != ord(" ")) | (np.roll(letters, 1) != ord(" "))
    keep_mask[text_bytes.offsets[:-1]] = True
    return text_bytes.holding(letters).where(keep_mask)


def _ngram_buckets(text_bytes: Ragged) -> Iterator[np.ndarray]:
    """Yield the hash bucket at every byte offset for each n-gram size. N-grams crossing a text's end use bucket 0."""
    windows = sliding_uint64(text_bytes.values.tobytes()).copy()
    for size in GRAM_SIZES:
        buckets = (windows & (256**size - 1)) * GOLDEN_GAMMA >> (64 - BUCKET_BITS)
        buckets[np.maximum(text_bytes.offsets[1:, None] - np.arange(1, size), 0)] = 0
        yield buckets.view(np.int64)


def _ngram_feature_values(text_bytes: Ragged) -> np.ndarray:
    """Return each text's per-n-gram feature value. The total grows up to snippet length; longer texts are averaged."""
    return np.sqrt(np.minimum(text_bytes.lengths, SNIPPET_BYTES)) / text_bytes.lengths


def _predict_bit_logits(weights: np.ndarray, text_bytes: Ragged) -> np.ndarray:
    """Return the log-odds that each bit is 1, with shape (texts, bits)."""
    logits = np.zeros((len(text_bytes), len(weights)))
    for buckets in _ngram_buckets(text_bytes):
        for bit, bit_weights in enumerate(weights):
            logits[:, bit] += text_bytes.holding(bit_weights[buckets]).reduce(np.add)
    return logits * _ngram_feature_values(text_bytes)[:, None]


def _fit_bit_classifiers(snippets: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``targets``, using AdaGrad on shared minibatches."""
    weights = np.zeros((targets.shape[1], 1 << BUCKET_BITS), np.float32)
    squared_grad_sums = np.ones_like(weights)
    rng = np.random.default_rng(0)
    for _ in range(STEPS):
        rows = rng.choice(
            len(snippets), min(SNIPPETS_PER_STEP, len(snippets)), replace=False
        )
        text_bytes = _normalize_texts(snippets.take(rows))
        errors = (
            (targets[rows] - np.tanh(_predict_bit_logits(weights, text_bytes) / 2))
            / 2
            * _ngram_feature_values(text_bytes)[:, None]
        )
        ngrams = pa.array(
            np.concatenate(list(_ngram_buckets(text_bytes)))
        ).dictionary_encode()
        buckets = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.int64)
        for bit, bit_errors in enumerate(errors.T):
            gradient = np.bincount(
                indices,
                np.tile(np.repeat(bit_errors, text_bytes.lengths), len(GRAM_SIZES)),
            )
            squared_grad_sums[bit, buckets] += gradient**2
            weights[bit, buckets] += (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[bit, buckets])
            )
    return weights
