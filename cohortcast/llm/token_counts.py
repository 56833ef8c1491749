"""Count byte-level BPE tokens without emitting them, using vectorized merges over batches of pre-tokens."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cohortcast.llm.byte_level import (
    BATCH_BYTES,
    SPLIT_PATTERN,
    ChunkCache,
    dictionary_encode_chunks,
    bytes_to_token,
    token_to_bytes,
)
from cohortcast.llm.documents import sanitize_text, with_arrow_columns
from cohortcast.llm.ragged import Ragged, lengths_to_offsets

CONTEXT_TOKENS = 512
NO_MERGE = np.iinfo(np.int32).max
NO_MATCH = r"[^\s\S]"
BEYOND_CYRILLIC = r"[^\x00-\x{052F}]"


class MergeTable:
    """Ranked BPE merges and special tokens loaded from a ``tokenizer.json`` file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, self.merged = np.array(
            [
                (vocab[first], vocab[second], vocab[first + second])
                for first, second in merges
            ]
        ).T
        self.byte_ids = np.array(
            [vocab[bytes_to_token(bytes([byte]))] for byte in range(256)]
        )
        self.specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.ranks = np.argsort(left << 32 | right).astype(np.int32)
        self.pairs = (left << 32 | right)[self.ranks]
        self.joinable = np.zeros((256, 256), bool)
        for first, second in merges:
            self.joinable[tuple(token_to_bytes(first[-1] + second[0]))] = True

    def count(self, chunks: pa.Array) -> pa.Array:
        """Count the tokens in each string, treating special tokens as ordinary text."""
        pre_tokens = Ragged.of_bytes(_pre_tokenize(chunks))
        # Splitting between bytes that no merge joins preserves the count and saves many iterations on long pre-tokens.
        is_boundary = np.ones(len(pre_tokens.values) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[
            pre_tokens.values[:-1], pre_tokens.values[1:]
        ]
        is_boundary[pre_tokens.offsets] = True
        sequences = Ragged(
            self.byte_ids[pre_tokens.values], np.flatnonzero(is_boundary)
        )
        chunk_offsets = np.searchsorted(
            sequences.offsets, Ragged.of_bytes(chunks).offsets
        )
        return pa.array(
            Ragged(self._surviving_symbols(sequences), chunk_offsets).reduce(np.add)
        )

    def _surviving_symbols(self, sequences: Ragged) -> np.ndarray:
        """Merge all occurrences of each sequence's lowest-ranked pair until no merge applies; return token counts."""
        symbols = sequences.values
        counts = sequences.lengths
        active = np.arange(len(sequences))
        # Merge rank of each symbol paired with the next symbol in its sequence.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks != NO_MERGE, lengths)
            positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions] = self.merged[ranks[positions]]
            keep_mask[positions + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[positions] = True
            counts[active] -= np.add.reduceat(changed, offsets[:-1])
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            changed = changed[keep_mask]
            active = active[min_ranks != NO_MERGE]
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        encoded_pairs = pa.array(left << 32 | right).dictionary_encode()
        pairs = encoded_pairs.dictionary.to_numpy()
        positions = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(
            self.pairs[positions] == pairs, self.ranks[positions], NO_MERGE
        )[encoded_pairs.indices.to_numpy()]


def count_tokens(
    docs: DataFrame, merges: MergeTable, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each untruncated text.

    As in the tokenizers library, a special token counts as one token and splits the surrounding text. Null or
    empty texts have zero bytes and tokens. Rows are counted independently, regardless of id, so empty input
    produces empty output. Existing columns with the same names are replaced.
    """
    cached_count = ChunkCache(merges.count)
    special_pattern = (
        "|".join(rf"\Q{special}\E" for special in merges.specials) or NO_MATCH
    )

    def count_batch(texts: pa.Array) -> list:
        segments = pc.split_pattern_regex(texts, special_pattern)
        chunks, chunk_indices = dictionary_encode_chunks(segments.flatten())
        segment_counts = chunk_indices.holding(
            cached_count(chunks).to_numpy()[chunk_indices.values]
        ).reduce(np.add)
        segment_counts = Ragged(segment_counts, segments.offsets.to_numpy())
        return [
            pc.binary_length(texts),
            segment_counts.reduce(np.add) + segment_counts.lengths - 1,
        ]

    counts_df = with_arrow_columns(
        docs, sanitize_text(), "n_bytes long, n_tokens long", count_batch, BATCH_BYTES
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def _pre_tokenize(chunks: pa.Array) -> pa.Array:
    """Return the split pattern's matches across all chunks as a flat array of pre-tokens.

    Regex engines support different Unicode versions and can disagree on what is a letter. Chunks with characters
    outside the scripts they all agree on fall back to the slower engine in the tokenizers library.
    """
    fast_pattern = regex.compile(SPLIT_PATTERN)
    fallback_splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    pre_tokens = []
    fallback_mask = pc.match_substring_regex(chunks, BEYOND_CYRILLIC)
    for chunk, needs_fallback in zip(
        *(column.to_numpy(zero_copy_only=False) for column in (chunks, fallback_mask))
    ):
        pre_tokens += (
            [piece for piece, _ in fallback_splitter.pre_tokenize_str(chunk)]
            if needs_fallback
            else fast_pattern.findall(chunk)
        )
    return pa.array(pre_tokens, pa.large_string())


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (such as a repeated letter), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
