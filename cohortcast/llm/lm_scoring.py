"""Document scoring with a log-bilinear language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The most frequent words get their
own network symbols. Every other word maps to the symbol of its suffix bucket and gets a share of that symbol's
probability proportional to its smoothed count; each bucket reserves one share for unseen words. This keeps the
network size fixed, while the vocabulary is a Spark table of exact counts that grows with the corpus.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.documents import split_batch, sanitize_text, with_arrow_columns
from cohortcast.llm.log_bilinear import LogBilinear, Trainer
from cohortcast.llm.ragged import Ragged, lengths_to_offsets
from cohortcast.llm.words import mix64
from cohortcast.sources.workspace import materialize

SMOOTHING = 0.1
SUFFIX_BUCKETS = 256
# The lexicon is sent to every task, so cap word length (in bytes) to bound its size.
MAX_LEXICON_WORD_LENGTH = 48
BINS_PER_DOUBLING = 16
BATCH_BYTES, BATCHES_PER_TALLY = 1 << 22, 8
# Small corpora use smaller minibatches so that training still runs about WANTED_STEPS steps.
WANTED_STEPS, MOST_STEP_TOKENS = 1000, 4096


@dataclass(frozen=True)
class LanguageModelConfig:
    """Language model hyperparameters and vocabulary limits.

    Counts for up to ``listed_words`` words are sent to every task; the rest are looked up with a join.
    The top ``network_words`` of the listed words get their own embeddings.
    """

    network_words: int = 4096
    dimensions: int = 16
    context: int = 2
    rounds: int = 2
    learning_rate: float = 0.5
    listed_words: int = 200_000


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts. ``symbols`` covers the first ``own`` words, then the suffix buckets."""

    words: pa.Array
    counts: np.ndarray
    own: int
    symbols: np.ndarray
    masses: np.ndarray

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self.words[: self.own]).fill_null(-1).to_numpy()
        return self.symbols[
            np.where(indices < 0, self.own + _hash_suffixes(words), indices)
        ]

    def counts_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 if it is not in the lexicon."""
        return np.append(self.counts, 0)[
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds each training ``word`` and its ``count``; the end token is the empty string."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count all tokens and train the network for one epoch.

    Texts are split by hash across ``rounds``. In each round, every task trains a model replica on its partition and
    Spark averages the weights. Results are deterministic for a given partitioning, even with task retries, but vary
    slightly across partitionings. Empty input gives a model with an empty vocabulary.
    """
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_words, "word string, ending long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    token_counts = np.zeros(SUFFIX_BUCKETS, np.int64)
    distinct_counts = np.zeros(SUFFIX_BUCKETS, np.int64)
    for bucket, *totals in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[bucket], distinct_counts[bucket] = totals
    lexicon = _build_lexicon(counts, token_counts, distinct_counts, config)
    network = LogBilinear(lexicon.masses, config.dimensions, config.context)
    step_tokens = min(int(token_counts.sum()) // WANTED_STEPS + 1, MOST_STEP_TOKENS)
    for round_index in range(config.rounds):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(config.rounds)) == round_index
        )
        network = _train_round(
            shard,
            lexicon,
            network,
            step_tokens,
            config.learning_rate / (1 + round_index),
            round_index,
        )
    return LanguageModel(
        counts.drop("ending"),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        lexicon,
        network,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the smoothed unigram
    baseline. ``n_known`` counts tokens seen in training. A null or empty text contains only the end token. Rows are
    scored independently, regardless of their ids.
    """
    lexicon, network = model.lexicon, model.network

    def score_batch(texts: pa.Array) -> tuple:
        words, tokens = _tokenize(texts)
        symbols = lexicon.symbols_of(words)
        counts = lexicon.counts_of(words)
        symbols = tokens.holding(symbols[tokens.values])
        out_of_lexicon = tokens.where((counts == 0)[tokens.values])
        log_probs = network.log_probabilities(
            network.contexts(symbols), symbols.values
        ) / math.log(10)
        return (
            tokens.lengths,
            tokens.lengths - out_of_lexicon.lengths,
            tokens.holding(
                log_probs - np.log10(lexicon.masses / SMOOTHING)[symbols.values]
            ).reduce(np.add),
            tokens.holding(np.log10(1 + counts / SMOOTHING)[tokens.values]).reduce(
                np.add
            ),
            pa.ListArray.from_arrays(
                pa.array(out_of_lexicon.offsets, pa.int32()),
                words.take(out_of_lexicon.values),
            ),
        )

    # Score each text as if all its words were unseen, then add a count-based gain to both scores.
    schema = "n_tokens long, n_listed long, unseen_score double, listed_gain double, unlisted array<string>"
    partial_scores = with_arrow_columns(
        docs.select("doc_id", "text"), sanitize_text(), schema, score_batch, BATCH_BYTES
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    joined_gains = (
        partial_scores.select("row", F.explode("unlisted").alias("word"))
        .join(model.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_joined"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("joined_gain"),
        )
    )
    gain = F.col("listed_gain") + F.coalesce("joined_gain", F.lit(0))
    unseen_log_prob = math.log10(
        SMOOTHING / (model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    scores = partial_scores.join(joined_gains, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
        (F.col("n_tokens") * unseen_log_prob + gain).alias("base_score"),
        (F.col("unseen_score") + gain).alias("score"),
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the batch's distinct tokens and a row of token ids for each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    # Append a space so the split ends with an empty string, the end token. An empty text already splits that way.
    terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy().astype(np.int64)
    return tokens.dictionary, Ragged(
        token_ids, lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Ragged]]:
    return (
        _tokenize(texts)
        for batch in batches
        for texts in split_batch(batch["text"], BATCH_BYTES)
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix bucket."""
    word_bytes = Ragged.of_bytes(words)
    padded = np.pad(word_bytes.values, (2, 0))
    ends = word_bytes.offsets[1:]
    last = padded[ends + 1] * (word_bytes.lengths > 0)
    second_last = padded[ends] * (word_bytes.lengths > 1)
    return (mix64(second_last.astype(np.uint64) << 8 | last) % SUFFIX_BUCKETS).view(
        np.int64
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. Pre-aggregating several batches in Arrow is cheaper than doing so in Spark."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        words = totals["word"].combine_chunks()
        return pa.table(
            {
                "word": words,
                "ending": _hash_suffixes(words),
                "count": totals["count_sum"],
            }
        ).to_batches()

    batch_counts = (
        pa.table({"word": words, "count": np.bincount(tokens.values)})
        for words, tokens in _tokenize_batches(batches)
    )
    while chunk := list(islice(batch_counts, BATCHES_PER_TALLY)):
        yield from merge_counts(chunk)


def _build_lexicon(
    counts: DataFrame,
    token_counts: np.ndarray,
    distinct_counts: np.ndarray,
    config: LanguageModelConfig,
) -> Lexicon:
    """Build the lexicon. ``token_counts`` and ``distinct_counts`` are corpus totals per suffix bucket."""
    top_words = _get_top_words(
        counts.where(F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH),
        config.listed_words,
    )
    network_words = top_words[: config.network_words]
    network_counts = network_words["count"].to_numpy()
    network_buckets = network_words["ending"].to_numpy()
    other_tokens = token_counts - np.bincount(
        network_buckets, network_counts, SUFFIX_BUCKETS
    )
    other_words = distinct_counts - np.bincount(
        network_buckets, minlength=SUFFIX_BUCKETS
    )
    masses = np.concatenate(
        [network_counts + SMOOTHING, other_tokens + SMOOTHING * (other_words + 1)]
    )
    order = np.argsort(-masses, kind="stable")
    words = top_words["word"].combine_chunks().cast(pa.string())
    return Lexicon(
        words,
        top_words["count"].to_numpy(),
        len(network_words),
        np.argsort(order),
        masses[order],
    )


def _get_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent words, in descending order of count.

    The count threshold comes from a histogram. A plain top-k would send ``max_words`` rows from every task to one.
    """
    histogram = (
        counts.groupBy(F.floor(BINS_PER_DOUBLING * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    n_words, threshold = 0, math.inf
    for bin_min, bin_size in sorted(
        (tuple(row[1:]) for row in histogram), reverse=True
    ):
        n_words += bin_size
        if n_words <= max_words:
            threshold = bin_min
    return (
        counts.where(F.col("count") >= threshold)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _train_round(
    texts: DataFrame,
    lexicon: Lexicon,
    network: LogBilinear,
    step_tokens: int,
    learning_rate: float,
    round_index: int,
) -> LogBilinear:
    """Train one model replica per partition and return their average, weighted by token count."""
    columns = [f"weight_{dimension}" for dimension in range(network.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            copy.deepcopy(network),
            step_tokens,
            learning_rate,
            [round_index, TaskContext.get().partitionId()],
        )
        n_tokens = 0
        for words, tokens in _tokenize_batches(batches):
            trainer.learn(tokens.holding(lexicon.symbols_of(words)[tokens.values]))
            n_tokens += len(tokens.values)
        if n_tokens:
            rows = np.arange(len(network.weights))
            yield pa.record_batch(
                [rows, np.full_like(rows, n_tokens), *trainer.model.weights.T],
                ["row", "seen", *columns],
            )

    replicas = texts.mapInArrow(
        train_partition,
        ", ".join(["row long", "seen long", *(f"{name} float" for name in columns)]),
    )
    means = replicas.groupBy("row").agg(
        *[F.expr(f"sum(double({name}) * seen) / sum(seen) {name}") for name in columns]
    )
    means, averaged_network = means.toArrow(), copy.deepcopy(network)
    averaged_network.weights[means["row"].to_numpy()] = np.column_stack(
        [means[name].to_numpy() for name in columns]
    )
    return averaged_network
