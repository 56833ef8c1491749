"""Shared utilities for byte-level tokenizers: byte alphabet, pre-tokenization pattern and vocabulary paths."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.ragged import Ragged

# Matches contractions, letters, digits, other symbols and whitespace. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_CHARACTER = {
    byte: (
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup table of the leading UTF-8 bytes of whitespace characters. U+3000 is the highest whitespace code point.
_MAY_START_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)

# Larger batches have a lower proportion of distinct chunks.
BATCH_BYTES = 1 << 22
MEMO_BYTES = 1 << 24


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need access to it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def bytes_to_token(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def token_to_bytes(token: str) -> bytes:
    return token.translate(CHARACTER_TO_BYTE).encode("latin-1")


def dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into chunks and return the distinct chunks along with each text's chunk indices.

    A chunk starts at a space that is not followed by whitespace. A match of the split pattern always starts there
    too, so chunks can be tokenized independently and repeated chunks only need to be tokenized once.
    """
    text_bytes = Ragged.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    space_positions = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
    is_boundary[space_positions] = ~_MAY_START_SPACE[
        text_bytes.values[space_positions + 1]
    ]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = Ragged(text_bytes.values, boundaries).to_strings().dictionary_encode()
    return chunks.dictionary, Ragged(
        chunks.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
    )


class ChunkCache:
    """Memoizes a per-chunk function across the batches of a task, caching up to ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.chunks = pa.array([], pa.large_string())
        self.results = compute(self.chunks)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(chunks, self.chunks).fill_null(-1).to_numpy()
        cache_misses = chunks.filter(indices < 0)
        results = pa.concat_arrays([self.results, self.compute(cache_misses)])
        indices = np.where(
            indices < 0, len(self.chunks) + np.cumsum(indices < 0) - 1, indices
        )
        if self.chunks.nbytes + cache_misses.nbytes + results.nbytes <= MEMO_BYTES:
            self.chunks, self.results = (
                pa.concat_arrays([self.chunks, cache_misses]),
                results,
            )
        return results.take(indices)
