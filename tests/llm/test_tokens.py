"""Tests for encoding, decoding and token counting against tiktoken and tokenizers run on whole texts."""

import base64
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm import bpe, byte_level
from cohortcast.llm.byte_level import (
    SPLIT_PATTERN,
    ChunkCache,
    bytes_to_token,
    token_to_bytes,
    resolve_vocabulary_path,
)
from cohortcast.llm.queries import RANK_FILE, TOKENIZER_FILE
from cohortcast.llm.token_counts import MergeTable, count_tokens
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\r\xa0\x85\u2003\u3000\x1faaeé1'.<語😀",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    # A recently added Unicode letter that only some regex engines recognize.
    parts.append("\u088f")
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    long_word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        long_word,
        " ".join(random_words(rng, 100_000, 500)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return bpe.load_ranks(resolve_vocabulary_path(RANK_FILE))


@pytest.fixture(scope="module")
def merges() -> MergeTable:
    return MergeTable(resolve_vocabulary_path(TOKENIZER_FILE))


def test_ids_match_tiktoken_offsets_match_tokenizers_and_texts_round_trip(
    spark, tokenizer, texts
):
    lines = map(
        bytes.split, resolve_vocabulary_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = (
        bpe.decode(bpe.encode(documents(spark, texts), tokenizer), tokenizer)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == reference_encoding.encode_ordinary(text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(text).offsets
        )
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)


def test_decode_preserves_partial_character_bytes_and_replaces_invalid_ids(
    spark, tokenizer
):
    ids = [
        tokenizer.token_to_id(bytes_to_token(bytes([byte]))) for byte in "a語".encode()
    ]
    rows = list(enumerate([ids, ids[:3], ids[3:], None, [], [-1, ids[0], None, 10**6]]))
    decoded = bpe.decode(
        spark.createDataFrame(rows, "place int, token_ids array<int>"), tokenizer
    ).collect()
    assert [row.decoded_text for row in decoded] == ["a語", "a�", "�", "", "", "�a��"]
    assert decoded[1].decoded_bytes + decoded[2].decoded_bytes == "a語".encode()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    # The malformed text is synthetic test data.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), "decoded_text"
    ) == [("a�b",)]


def test_byte_to_token_mapping_is_reversible():
    assert (
        token_to_bytes(bytes_to_token(bytes(range(256)))) == bytes(range(256))
        and bytes_to_token(b" a\n") == "ĠaĊ"
    )


def test_token_counts_match_tokenizers_library(spark, merges, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(TOKENIZER_FILE))
    )
    texts = [*texts, " a" * 512, " a" * 513]
    counts = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 512)
        for doc_id, count in enumerate(counts)
    ]
    assert (
        collect_sorted_rows(count_tokens(documents(spark, texts), merges).drop("text"))
        == expected
    )


def test_merge_table_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(None, "a"), (1, "a"), (1, "a")]]
)
def test_handles_empty_input_null_or_duplicate_ids_and_conflicting_columns(
    spark, tokenizer, merges, rows
):
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(("token_ids", "n_tokens", "_added"), F.lit("mine"))
    )
    result_df = count_tokens(
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), merges
    )
    expected = [(doc_id, text or "", len(text or ""), "mine") for doc_id, text in rows]
    assert (
        collect_sorted_rows(result_df, "doc_id", "decoded_text", "n_tokens", "_added")
        == expected
    )


def test_chunk_cache_memoizes_results_and_stays_correct_when_full(monkeypatch):
    cache_misses = []
    cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks.to_pylist())
        or pc.binary_length(chunks)
    )
    monkeypatch.setattr(byte_level, "MEMO_BYTES", 100)
    for batch in (["a", "bb"], ["ccc", "a"], ["d" * 100, "bb"], ["ccc", "d" * 100]):
        assert cache(pa.array(batch, pa.large_string())).to_pylist() == list(
            map(len, batch)
        )
    assert cache_misses == ["a", "bb", "ccc", "d" * 100, "d" * 100]
