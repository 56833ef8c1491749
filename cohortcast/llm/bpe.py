"""Byte-level BPE: encode text to token ids and offsets with the tokenizers library, and decode ids back to text."""

import base64
import os
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortcast.llm.byte_level import (
    BATCH_BYTES,
    ChunkCache,
    dictionary_encode_chunks,
    bytes_to_token,
    token_to_bytes,
)
from cohortcast.llm.documents import sanitize_text, with_arrow_columns
from cohortcast.llm.ragged import Ragged, lengths_to_offsets

CHUNKS_PER_CALL = 64
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def load_ranks(path: str | Path) -> Tokenizer:
    """Build a tokenizer without special tokens from a rank file (one base64 token and its id per line).

    In rank-based BPE, adjacent tokens merge if their concatenation is in the vocabulary, lowest id first, and a
    piece already in the vocabulary is never split. Listing every split of every token as a merge, in rank order,
    is equivalent.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        bytes_to_token(base64.b64decode(token)): int(rank) for token, rank in lines
    }
    if not ranks.keys() >= set(pre_tokenizers.ByteLevel.alphabet()):
        raise ValueError(f"{path} must have a token for every single byte")
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class Codec:
    """Encodes and decodes Arrow batches for one tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab()
        self.unknown = max(vocabulary.values()) + 1
        token_bytes = [REPLACEMENT] * (self.unknown + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token_to_bytes(token)
        self.token_bytes = pa.array(token_bytes, pa.binary())
        vocab_bytes = Ragged.of_bytes(self.token_bytes)
        is_continuation = vocab_bytes.values >> 6 == 0b10
        self.characters_begun = vocab_bytes.holding(~is_continuation).reduce(
            np.add, np.int32
        )
        self.characters_touched = (
            self.characters_begun + is_continuation[vocab_bytes.offsets[:-1]]
        )
        self.ids_of = ChunkCache(
            partial(_encode_chunks, tokenizer, vocab_bytes.lengths)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        chunks, chunk_indices = dictionary_encode_chunks(texts)
        ids_by_chunk = self.ids_of(chunks).take(chunk_indices.values)
        return Ragged(
            ids_by_chunk.values.to_numpy(),
            ids_by_chunk.offsets.to_numpy()[chunk_indices.offsets],
        )

    def offsets(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return each token's start and end offsets within its text, computed from cumulative character counts."""
        char_offsets = lengths_to_offsets(self.characters_begun[ids.values]).astype(
            np.int32
        )
        ends = char_offsets[1:] - np.repeat(char_offsets[ids.offsets[:-1]], ids.lengths)
        return ids.holding(ends - self.characters_touched[ids.values]), ids.holding(
            ends
        )

    def decode(self, ids: Ragged) -> pa.Array:
        tokens = self.token_bytes.take(
            np.minimum(ids.values.view(np.uint32), self.unknown)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(ids.offsets, pa.int32()), tokens), b""
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text and add ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are zero-based, end-exclusive code point positions. If a character is split across tokens, each of them
    spans that character. Null or empty text yields no tokens. Rows are encoded independently of their ids, and
    empty input yields empty output. Existing columns with the same names are overwritten.
    """
    codec = Codec(tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [column.to_lists() for column in (ids, *codec.offsets(ids))]

    schema = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
    return with_arrow_columns(docs, sanitize_text(), schema, encode_batch, BATCH_BYTES)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` and add ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If a list starts
    or ends mid-character, the bytes are still exact and the text contains U+FFFD. Null and unknown ids also decode
    to U+FFFD. A null or empty list decodes to an empty string.
    """
    codec = Codec(tokenizer)

    def decode_batch(id_lists: pa.ListArray) -> list[pa.Array]:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return [
            codec.decode(
                Ragged(
                    id_lists.flatten().fill_null(codec.unknown).to_numpy(),
                    lengths_to_offsets(lengths),
                )
            )
        ]

    decoded = with_arrow_columns(
        df, F.col("token_ids").cast("array<int>"), "decoded_bytes binary", decode_batch
    )
    return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``decoded_bytes`` as ``encode`` and ``decode`` do, using one Python worker per task."""
    codec = Codec(tokenizer)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids.to_lists(), codec.decode(ids)]

    return with_arrow_columns(
        docs,
        sanitize_text(),
        "token_ids array<int>, decoded_bytes binary",
        round_trip_batch,
        BATCH_BYTES,
    )


def _encode_chunks(
    tokenizer: Tokenizer, token_sizes: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Return each chunk's token ids, batching tokenizer calls and recovering chunk boundaries from token sizes."""
    # Disable tokenizer parallelism because Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = array("i")
    for start in range(0, len(chunks), CHUNKS_PER_CALL):
        batch = (
            chunks[start : start + CHUNKS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids.fromlist(
            tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        )
    ids = np.array(ids, np.int32)
    return Ragged(
        ids,
        np.searchsorted(
            lengths_to_offsets(token_sizes[ids]), Ragged.of_bytes(chunks).offsets
        ),
    ).to_lists()
