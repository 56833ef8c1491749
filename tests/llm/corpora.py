"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "12 345 !!!",
    "x",
    "  Leading, trailing\tand\x0bodd\x0cspaces \r\n",
    "It's we'll THEY'RE 'quoted'   twice  ",
    "ÄÖÜ äöü straße İstanbul ΣΟΦΟΣ",
    "日本語のテキスト、空白なし。 中文 \u3000 wide",
    "family 👩\u200d👩\u200d👧 flag 🇳🇴 é",
    "no\xa0break \xa0 \x85 next   line \x1c \x00 nul",
    "before  <|endoftext|> after<|endoftext|><|endoftext|>\n\n <|endoftext",
    "a" * 1001 + " " + "ab" * 700 + " " + "=" * 333 + " " * 50 + "0" * 99,
]


def documents(
    spark: SparkSession, rows: Sequence, extra_columns: str = ""
) -> DataFrame:
    """Build a documents DataFrame from tuples, or from plain texts, which get their zero-based index as ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_columns]))
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def reference_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each document to its connected component using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }

    def is_similar(left: set, right: set) -> bool:
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right), 1
        ):
            return False
        return 100 * len(left & right) >= threshold_pct * (
            len(left) + len(right) - len(left & right)
        )

    return reference_connected_components(
        list(shingle_sets),
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )


def brute_force_benchmark_hits(
    text: str | None, items: Sequence[tuple], window_size: int = 13
) -> tuple[int, list[int], list[str]]:
    """Return a text's word count, matched word positions and matched item IDs using exhaustive n-gram search."""

    def extract_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text)
        size = min(len(item_words), window_size)
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )
