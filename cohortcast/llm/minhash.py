"""Shingle sets, b-bit MinHash signatures, and multi-index hashing keys for joining similar signatures.

A signature has 128 8-bit symbols (Li and König, 2010), split into 16 chunks. Hamming distance counts mismatched
symbols. By the pigeonhole principle, two signatures at a distance below ``16 * (max_errors + 1)`` have a chunk with
at most ``max_errors`` mismatches (Norouzi, Punjani and Fleet, 2012). One key is generated for each way of masking
that many symbols in a chunk, so such a pair is guaranteed to share a key.
"""

import math
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.ragged import Ragged
from cohortcast.llm.words import (
    GOLDEN_GAMMA,
    NOT_SPACE,
    mix64,
    ngram_hashes,
    word_hashes,
    remaining_word_counts,
)

# Each chunk is packed into one 64-bit integer.
CHUNKS, CHUNK_SYMBOLS = 16, 8
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Multiplying by an odd number permutes the 32-bit hashes.
PERMUTATIONS = mix64(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | 1
# Maximum false negative rates for a pair at the similarity threshold: sharing no key, or failing the distance filter.
KEY_MISS, FILTER_MISS = 1e-4, 1e-8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has no shingles.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and a Hamming join needs a similarity of 50 to 100 percent"
            )

    @property
    def chunk_errors(self) -> int:
        """The minimum number of mismatches per chunk that a key must tolerate to meet ``KEY_MISS``."""
        return next(
            n
            for n in count()
            if self._chance_of_more(n, CHUNK_SYMBOLS) ** CHUNKS <= KEY_MISS
        )

    @property
    def sure_distance(self) -> int:
        """The maximum Hamming distance that guarantees a shared key. Most pairs slightly beyond it also share one."""
        return CHUNKS * (self.chunk_errors + 1) - 1

    @property
    def plausible_distance(self) -> int:
        """The maximum Hamming distance at which candidate pairs are verified on their full shingle sets."""
        return next(
            n
            for n in count(self.sure_distance)
            if self._chance_of_more(n, SYMBOLS) <= FILTER_MISS
        )

    def _chance_of_more(self, max_errors: int, n_symbols: int) -> float:
        p_mismatch = (1 - self.percent / 100) * (1 - 1 / 256)
        error_counts = range(max_errors + 1, n_symbols + 1)
        return sum(
            math.comb(n_symbols, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (n_symbols - n)
            for n in error_counts
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = word_hashes(texts, NOT_SPACE)
    is_shingle_start = remaining_word_counts(words) >= shingle_words
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True
    shingles = words.holding(ngram_hashes(words, shingle_words)).where(is_shingle_start)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def set_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-independent 128-bit digest of each set, as two 64-bit halves."""
    rehashed = sets.holding(mix64(sets.values + GOLDEN_GAMMA))
    return sets.reduce(np.add).view(np.int64), rehashed.reduce(np.add).view(np.int64)


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute 8-bit MinHash values, with shape (sets, permutations)."""
    hashes = sets.values.astype(np.uint32)
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    min_hashes = np.zeros((len(sets), SYMBOLS), np.uint64)
    min_hashes[non_empty] = np.transpose(
        [np.minimum.reduceat(hashes * factor, starts) for factor in PERMUTATIONS]
    )
    return mix64(min_hashes).astype(np.uint8)


def build_lsh_keys(signatures: DataFrame, max_errors: int) -> DataFrame:
    """Explode each ``signature`` (an array of chunks) into one row per ``node`` and LSH ``key``."""
    wildcard_masks = [
        sum(0xFF << 8 * index for index in indices)
        for indices in combinations(range(CHUNK_SYMBOLS), max_errors)
    ]
    masks = (~np.array(wildcard_masks, np.uint64)).view(np.int64)
    return (
        signatures.select("node", F.posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", F.explode(F.lit(masks)))
        .selectExpr("node", "xxhash64(place, mask, chunk & mask) AS key")
    )
