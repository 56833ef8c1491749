"""Tests for near-duplicate detection against a brute-force pairwise reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import near_dedup
from cohortcast.llm.components import connected_components
from cohortcast.llm.minhash import (
    CHUNK_SYMBOLS,
    CHUNKS,
    SYMBOLS,
    SimilarityConfig,
    build_lsh_keys,
    shingle_sets,
    compute_signatures,
)
from cohortcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    brute_force_near_duplicate_groups,
    random_words,
    shingles,
)


def replace_random_words(rng: random.Random, words: list[str], edits: int) -> list[str]:
    positions = rng.sample(range(len(words)), edits)
    return [
        random_words(rng, 1)[0] if position in positions else word
        for position, word in enumerate(words)
    ]


def assert_matches_brute_force(spark, texts, similarity, **options):
    groups = brute_force_near_duplicate_groups(
        dict(enumerate(texts)), similarity.shingle_words, similarity.percent
    )
    result_df = find_near_duplicates(documents(spark, texts), similarity, **options)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (
            doc_id,
            len(shingles(text, similarity.shingle_words)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of nodes in each tile passed to a task."""
    sizes, original_confirm = [], near_dedup._confirm

    def confirm_spy(tiles, similarity):
        sizes.extend(
            row["count"] for row in tiles.groupBy("hood", "tile").count().collect()
        )
        return original_confirm(tiles, similarity)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return sizes


@pytest.mark.parametrize(
    ("similarity", "block_nodes"),
    [(SimilarityConfig(3, 85), 8), (SimilarityConfig(5, 80), 512)],
)
def test_components_match_brute_force_for_chains_clusters_and_shared_passages(
    spark, similarity, block_nodes
):
    rng = random.Random(1)
    base, passage, long_doc, chain = *(
        random_words(rng, size) for size in (150, 80, 60_000)
    ), [random_words(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    cluster = [replace_random_words(rng, base, rng.randint(0, 7)) for _ in range(120)]
    cluster += [replace_random_words(rng, words, 1) for words in cluster[::4]]
    prefixed = [passage + random_words(rng, rng.randint(3, 40)) for _ in range(80)]
    prefixed += [replace_random_words(rng, words, 1) for words in prefixed[::8]]
    texts = [
        " ".join(words)
        for words in [
            *chain,
            *cluster,
            *prefixed,
            long_doc,
            replace_random_words(rng, long_doc, 50),
        ]
    ] + 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    texts += ["Two words", "two\nWORDS ", "two words more"]
    assert_matches_brute_force(spark, texts, similarity, block_nodes=block_nodes)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(2), []
    for prefix_length in [87, 86] * 100:
        words = random_words(rng, 102)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    assert_matches_brute_force(spark, texts, SimilarityConfig(3, 85))


@pytest.mark.parametrize(
    "edits", [1, 6], ids=["close to each other", "close only to the original"]
)
def test_large_near_duplicate_group_scales_linearly_with_bounded_tiles(
    spark, tile_sizes, edits
):
    rng = random.Random(3)
    base = random_words(rng, 300)
    texts = [" ".join(replace_random_words(rng, base, edits)) for _ in range(1000)] + [
        " ".join(base)
    ] * 1000
    groups_df = find_near_duplicates(documents(spark, texts), block_nodes=16)
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [(0, 2000)]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 2000


def test_distinct_documents_with_shared_passage_scale_linearly(spark, tile_sizes):
    rng = random.Random(4)
    passage = random_words(rng, 100)
    texts = [" ".join(passage + random_words(rng, 40)) for _ in range(1000)]
    assert (
        find_near_duplicates(documents(spark, texts), block_nodes=16)
        .where("NOT kept")
        .isEmpty()
    )
    assert sum(tile_sizes) < 5000


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 85), SimilarityConfig(5, 70)]
)
def test_signatures_within_guaranteed_distance_always_share_lsh_key(spark, similarity):
    rng, rows = np.random.default_rng(5), []
    for pair in range(40):
        signature = rng.integers(256, size=(CHUNKS, CHUNK_SYMBOLS), dtype=np.uint8)
        # Worst case: mismatches are spread as evenly as possible across chunks. Odd pairs exceed the limit by one.
        flip_order = (
            rng.random(signature.shape).argsort() * CHUNKS
            + rng.permutation(CHUNKS)[:, None]
        )
        perturbed = signature ^ (flip_order < similarity.sure_distance + pair % 2)
        rows += [
            (2 * pair + side, sig.view(np.int64).ravel().tolist())
            for side, sig in enumerate((signature, perturbed))
        ]
    keys_df = build_lsh_keys(
        spark.createDataFrame(rows, "node long, signature array<long>"),
        similarity.chunk_errors,
    )
    collisions_df = (
        keys_df.groupBy("key")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low < high")
    )
    assert set(collect_sorted_rows(collisions_df, "low", "high")) == {
        (2 * pair, 2 * pair + 1) for pair in range(0, 40, 2)
    }


def test_signature_distances_are_binomial():
    rng = random.Random(6)
    texts = [
        " ".join(words[:length])
        for words in (random_words(rng, 102) for _ in range(2000))
        for length in (102, 82)
    ]
    signatures = compute_signatures(shingle_sets(pa.array(texts), 3))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(SYMBOLS * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(SYMBOLS * 0.2 * 0.8, rel=0.12)


def test_null_and_duplicate_ids_create_no_links_and_dedup_keeps_one_row_per_group(
    spark,
):
    text_a, text_b, text_c = (
        " ".join(random_words(random.Random(seed), 60)) for seed in range(3)
    )
    rows = [
        (1, text_a, "b"),
        (1, text_a, "a"),
        (None, text_a + " more", "c"),
        (1, text_b, "d"),
        (None, text_c, "e"),
    ]
    rows += [
        (None, text_c, "f"),
        (7, None, "g"),
        (8, None, "h"),
        (9, text_b.upper(), "i"),
    ]
    docs_df = documents(spark, rows, "kept string").withColumns(
        dict.fromkeys(("id", "node", "row", "_added"), F.lit(0))
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        (None, 1, False),
        *[(1, 1, True)] * 3,
        (7, 7, True),
        (8, 8, True),
        (9, 1, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "kept") == [(name,) for name in "adegh"]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, node) for node in range(200, 299))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(400), edges).items()
        if node != root
    ]
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "node long, root long"))
        )
        == expected
    )
