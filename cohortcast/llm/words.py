"""64-bit word and n-gram hashing for batches of texts, computed on the raw UTF-8 bytes."""

from string import whitespace

import numpy as np
import pyarrow as pa

from cohortcast.llm.ragged import Ragged, ranges

# Lookup tables of word bytes: everything except ASCII whitespace, or only alphanumeric and non-ASCII bytes.
NOT_SPACE = bytes(chr(byte) not in whitespace for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def word_hashes(texts: pa.Array, word_bytes: bytes) -> Ragged:
    """Hash each text's words after ASCII lowercasing. A word is a maximal run of bytes flagged in ``word_bytes``."""
    text_bytes = Ragged.of_bytes(texts)
    data = text_bytes.values.tobytes().lower()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.view(np.uint64)
        return mix64(
            (blocks[positions] << (64 - 8 * np.minimum(bytes_left, 8)))
            ^ mix64(bytes_left)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_extra_blocks)
    block_offsets = 8 * ranges(1, num_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return Ragged(mix64(hashes), np.searchsorted(starts, text_bytes.offsets))


def ngram_hashes(words: Ragged, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` words starting at each word, truncated at the end of its text."""
    hashes = words.values
    last_word_idx = words.offsets[1:][words.lengths > 0] - 1
    for _ in range(ngram_size - 1):
        next_hashes = np.roll(hashes, -1)
        next_hashes[last_word_idx] = 0
        hashes = next_hashes * GOLDEN_GAMMA + words.values
    return mix64(hashes)


def remaining_word_counts(words: Ragged) -> np.ndarray:
    """Return the number of words from each word to the end of its text, inclusive."""
    return np.repeat(words.offsets[1:], words.lengths) - np.arange(len(words.values))
