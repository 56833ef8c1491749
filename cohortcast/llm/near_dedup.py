"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no comparison cost.
2. Bucket nodes by LSH key, and assign each whole bucket to one candidate group.
3. Process each candidate group in tiles of bounded size. A task filters pairs by signature, verifies them with exact
   Jaccard similarity, and returns only the edges needed for connectivity. Candidate pairs are never emitted as rows.
4. Split oversized groups into blocks and compare each block with the group's centre node, which takes linear time.
   Only nodes left outside the largest component that could still have an edge are then compared with all others.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components
from cohortcast.llm.documents import (
    KEY,
    MAX_DOC_ID,
    join_by_key,
    key_columns,
    sanitize_text,
    with_arrow_columns,
)
from cohortcast.llm.hot_keys import with_min_per_key
from cohortcast.llm.minhash import (
    CHUNKS,
    SYMBOLS,
    SimilarityConfig,
    build_lsh_keys,
    set_digests,
    shingle_sets,
    compute_signatures,
)
from cohortcast.llm.ragged import Ragged
from cohortcast.llm.words import mix64
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.sources.workspace import materialize

# Approximate block capacity, in text bytes or nodes. A tile holds up to two blocks.
BLOCK_BYTES, BLOCK_NODES = 1 << 21, 512
# The first pass does not benefit from large blocks.
FIRST_BLOCK_NODES = 64
TYPICAL_BLOCKS = 4
# Target text bytes per partition when counting shingles.
PART_BYTES = 1 << 22
DIGEST = ["digest_high", "digest_low"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, key columns, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the minimum ``doc_id`` in the connected component, and that document is kept. Texts that are
    null or have no words match nothing. Null ids sort last, and a component with only null ids has a null id. Ties
    between different texts with the same id go to the lower hash. Duplicate rows get the same result.
    """
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    nodes = _build_nodes(sketches)
    members = _with_texts(_build_candidate_groups(nodes, similarity), nodes, docs)
    roots = connected_components(
        _find_similarity_edges(members, similarity, block_nodes)
    )
    linked = roots.union(roots.selectExpr("root AS node", "root").distinct()).join(
        nodes.drop("signature"), "node"
    )
    linked = materialize(linked, "linked")
    canonical_docs = prepare_for_skew_join(
        linked.groupBy("root").agg(F.min(F.struct(*KEY)).alias("keeper"))
    )
    unlinked_duplicates = (
        nodes.where("copies > 1")
        .join(linked, "node", "left_anti")
        .withColumn("keeper", F.struct(*KEY))
    )
    canonical_by_digest = (
        linked.join(canonical_docs, "root")
        .select(*DIGEST, "keeper")
        .union(unlinked_duplicates.select(*DIGEST, "keeper"))
    )
    canonical_key = F.coalesce("keeper", F.struct(*KEY))
    return sketches.join(canonical_by_digest, DIGEST, "left").select(
        "doc_id",
        *KEY,
        "n_shingles",
        F.when(canonical_key["id"] < MAX_DOC_ID, canonical_key["id"])
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        (canonical_key == F.struct(*KEY)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per component. Ties on id and text go to the row that sorts first as a string."""
    key_counts = find_near_duplicates(docs, similarity).groupBy(*KEY, "kept").count()
    duplicates = materialize(key_counts.where("NOT kept OR count > 1"), "exceptions")
    unique_docs = join_by_key(docs, duplicates.select(*KEY), "left_anti")
    tied_keys = duplicates.where("kept").select(*KEY)
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = join_by_key(docs, tied_keys, "left_semi").select(
        *key_columns(), F.struct("*").alias("row")
    )
    return unique_docs.union(
        tied_rows.groupBy(*KEY)
        .agg(F.expr("min_by(row, string(row)) AS row"))
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, similarity.shingle_words)
        chunks = Ragged(
            compute_signatures(sets).view(np.int64).ravel(),
            CHUNKS * np.arange(len(sets) + 1),
        )
        return sets.lengths, *set_digests(sets), chunks.to_lists()

    texts = docs.select("doc_id", *key_columns(), "text")
    schema = "n_shingles long, digest_high long, digest_low long, signature array<long>"
    return with_arrow_columns(texts, sanitize_text(), schema, sketch_batch).drop("text")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``node`` id, its number of ``copies`` and its first document."""
    first_doc = F.min(F.struct(*KEY, "signature")).alias("first")
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy(*DIGEST)
        .agg(first_doc, F.count("*").alias("copies"))
    )
    nodes_with_ids = nodes.select(
        F.monotonically_increasing_id().alias("node"), *DIGEST, "copies", "first.*"
    )
    return materialize(nodes_with_ids, "nodes")


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` to candidate groups (``hood``) so that any two nodes sharing an LSH key share a group.

    A bucket's leader is its minimum node, and the bucket goes to the group of that node's own minimum leader. This
    merges most buckets of a duplicate cluster, while following only one hop avoids chaining unrelated clusters.
    """
    buckets = with_min_per_key(
        build_lsh_keys(nodes, similarity.chunk_errors), ["key"], ["node"]
    )
    leader_edges = (
        buckets.where("node <> first_holder")
        .selectExpr("node", "first_holder AS leader")
        .distinct()
    )
    leader_edges = materialize(leader_edges, "followers")
    min_leaders = prepare_for_skew_join(
        leader_edges.groupBy("node").agg(F.min("leader").alias("home"))
    )
    assignments = leader_edges.join(
        min_leaders.withColumnRenamed("node", "leader"), "leader", "left"
    )
    members = assignments.selectExpr(
        "coalesce(home, leader) AS hood", "explode(array(node, leader)) AS node"
    )
    return materialize(members.distinct(), "members")


def _with_texts(members: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each member's ``signature``, ``text`` and ``n_bytes``. Texts are smaller to store than their shingles."""
    candidates = materialize(
        nodes.join(members, "node", "left_semi").select(*KEY, "node", "signature"),
        "wanted",
    )
    texts = join_by_key(
        docs.select("doc_id", "text"), candidates.drop("signature"), "inner"
    )
    texts = texts.select("node", sanitize_text().alias("text")).dropDuplicates(["node"])
    members = members.join(candidates.drop(*KEY), "node").join(texts, "node")
    return materialize(
        members.withColumn("n_bytes", F.octet_length("text")), "neighbours"
    )


def _find_similarity_edges(
    members: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return enough (``node``, ``root``) edges to connect all similar nodes in each candidate group."""
    num_blocks = F.ceil(
        F.sum(_block_fraction(min(block_nodes, FIRST_BLOCK_NODES)))
    ).alias("blocks")
    large_groups = materialize(
        members.groupBy("hood").agg(num_blocks).where("blocks > 1"), "crowds"
    )
    tiles = members.join(large_groups, "hood", "left").withColumns(
        {"root": F.col("node"), "side": F.col("node")}
    )
    first_pass = tiles.withColumns(
        {"tile": F.coalesce(_block_id("blocks"), F.lit(0)), "leads": F.lit(False)}
    )
    if large_groups.isEmpty():
        return _confirm(first_pass, similarity)

    large_group_nodes = tiles.where("blocks > 1")
    centres = large_group_nodes.join(
        _select_centres(large_group_nodes), ["hood", "node"], "left_semi"
    ).withColumn("leads", F.lit(True))
    centres = centres.withColumn("tile", F.expr("explode(sequence(0, blocks - 1))"))
    edges = materialize(
        _confirm(first_pass.unionByName(centres), similarity), "first-links"
    )
    large_group_nodes = (
        large_group_nodes.drop("root")
        .join(edges, ["hood", "node"], "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    unresolved_groups = large_group_nodes.groupBy("hood").agg(
        F.expr("min(root) < max(root) AS open"), F.sum("n_bytes").alias("n_bytes")
    )
    unresolved_groups = materialize(unresolved_groups.where("open"), "divided")
    if not (text_bytes := unresolved_groups.agg(F.sum("n_bytes")).first()[0]):
        return edges
    candidates = _prune_isolated_nodes(
        large_group_nodes.join(unresolved_groups, "hood", "left_semi"),
        similarity,
        text_bytes,
    )
    candidates = materialize(candidates, "doubtful")
    second_pass = _remaining_block_pairs(
        candidates.withColumns(
            {"share": _block_fraction(block_nodes), "leads": F.lit(False)}
        )
    )
    return edges.union(_confirm(second_pass, similarity))


def _prune_isolated_nodes(
    members: DataFrame, similarity: SimilarityConfig, text_bytes: int
) -> DataFrame:
    """Drop nodes that share too few shingles with their group to reach the similarity threshold.

    This prunes large groups that only share a long passage, in linear time and without losing edges. Shingle counts
    are pre-aggregated per batch, then packed into arrays and shuffled to partitions of bounded size.
    """
    num_partitions = math.ceil(text_bytes / PART_BYTES)

    def pre_aggregate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            node_sizes = batch.select(["hood", "node"]).append_column(
                "size", pa.array(sets.lengths)
            )
            salted_shingles = sets.values ^ mix64(
                batch["hood"].to_numpy().view(np.uint64)
            ).repeat(sets.lengths)
            shingles, first_idx, counts = np.unique(
                salted_shingles.view(np.int64), return_index=True, return_counts=True
            )
            columns = [
                *node_sizes.take(sets.rows_at(first_idx)).columns,
                shingles,
                counts == 1,
            ]
            entries = pa.StructArray.from_arrays(
                columns, [*node_sizes.column_names, "shingle", "once"]
            )
            partition_ids, starts = np.unique(
                (shingles >> 32) * num_partitions >> 32, return_index=True
            )
            packed_entries = pa.ListArray.from_arrays(
                pa.array([*starts, len(entries)], pa.int32()), entries
            )
            yield pa.record_batch({"part": partition_ids, "parcel": packed_entries})

    def count_unshared_shingles(partition: pa.Table) -> pa.Table:
        entries = pa.Table.from_struct_array(
            partition["parcel"].combine_chunks().flatten()
        )
        _, first_idx, counts = np.unique(
            entries["shingle"], return_index=True, return_counts=True
        )
        unshared = entries.take(
            first_idx[(counts == 1) & entries["once"].to_numpy()[first_idx]]
        )
        return unshared.group_by(["hood", "node", "size"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    entry_schema = "hood long, node long, size long, shingle long, once boolean"
    isolated_nodes = (
        members.select("hood", "node", "text")
        .mapInArrow(
            pre_aggregate_shingles, f"part long, parcel array<struct<{entry_schema}>>"
        )
        .groupBy("part")
        .applyInArrow(
            count_unshared_shingles, "hood long, node long, size long, count_all long"
        )
        .groupBy("hood", "node", "size")
        .agg(F.sum("count_all").alias("unshared"))
        .where(f"100 * (size - unshared) < {similarity.percent} * size")
    )
    return members.join(isolated_nodes, ["hood", "node"], "left_anti")


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))


def _block_fraction(nodes_per_block: float) -> Column:
    return F.least(
        F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / nodes_per_block)),
        F.lit(0.5),
    )


def _select_centres(members: DataFrame) -> DataFrame:
    """Select the node in each group that best matches its most frequent chunks, usually the unedited original.

    Chunk frequencies are sampled from a few blocks. The choice affects how much the first pass resolves, not results.
    """
    mode_signature = F.array(
        *[F.mode(F.col("signature")[i], deterministic=True) for i in range(CHUNKS)]
    )
    group_modes = (
        members.where(_block_id("blocks") < TYPICAL_BLOCKS)
        .groupBy("hood")
        .agg(mode_signature.alias("typical"))
    )
    overlap = F.size(F.array_intersect("signature", "typical"))
    grouped = members.join(prepare_for_skew_join(group_modes), "hood").groupBy("hood")
    return materialize(
        grouped.agg(F.max(F.struct(overlap, "node"))["node"].alias("node")), "centres"
    )


def _remaining_block_pairs(members: DataFrame) -> DataFrame:
    """Build a tile for each block pair in a group, unless both are in its ``core`` (largest component so far)."""
    component_sizes = members.groupBy("hood", "root").agg(F.sum("share").alias("share"))
    layouts = (
        component_sizes.groupBy("hood")
        .agg(
            F.max(F.struct("share", "root")).alias("core"),
            F.sum("share").alias("whole"),
            F.count("*").alias("roots"),
        )
        .where("roots > 1")
        .selectExpr(
            "hood",
            "core.root AS core",
            "ceil(whole - core.share) AS loose",
            "ceil(core.share) AS bound",
        )
    )
    in_core = F.col("root") == F.col("core")
    block_id = F.when(in_core, F.col("loose") + _block_id("bound")).otherwise(
        _block_id("loose")
    )
    num_paired_blocks = F.col("loose") + F.when(in_core, 0).otherwise(F.col("bound"))
    return (
        members.join(materialize(layouts, "layouts"), "hood")
        .select(
            "*",
            block_id.alias("block"),
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("partner"),
        )
        .withColumn(
            "tile",
            F.expr(
                "least(block, partner) * (loose + bound) + greatest(block, partner)"
            ),
        )
        .withColumn("side", F.expr("IF(block = partner, node, block)"))
    )


def _confirm(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify pairs in each tile and return edges from each merged root (``node``) to its component's first ``root``.

    Rows with ``leads`` set sort first. Nodes with the same ``side`` or the same ``root`` are not compared.
    """
    min_matches = SYMBOLS - similarity.plausible_distance

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("root", "ascending")])
        symbols = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(-1, SYMBOLS)
        )
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        shingles = pa.array(sets.values).dictionary_encode()
        roots = tile["root"].combine_chunks().dictionary_encode()
        sets, sizes, sides = (
            sets.holding(shingles.indices.to_numpy()),
            sets.lengths,
            tile["side"].to_numpy(),
        )
        labels = roots.indices.to_numpy().copy()
        shingle_mask = np.zeros(len(shingles.dictionary), bool)
        for row in range(1, len(tile)):
            candidates = np.flatnonzero(
                (labels[:row] != labels[row]) & (sides[:row] != sides[row])
            )
            candidates = candidates[
                (symbols[candidates] == symbols[row]).sum(axis=1, dtype=np.uint8)
                >= min_matches
            ]
            if len(candidates):
                candidate_sets = sets.take(candidates)
                shingle_mask[sets[row]] = True
                overlap = candidate_sets.holding(
                    shingle_mask[candidate_sets.values]
                ).reduce(np.add, np.int64)
                shingle_mask[sets[row]] = False
                is_similar = 100 * overlap >= similarity.percent * (
                    sizes[row] + sizes[candidates] - overlap
                )
                merged_labels = np.append(labels[candidates[is_similar]], labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        edges = pa.table(
            {
                "hood": tile["hood"],
                "node": tile["root"],
                "root": roots.dictionary.take(labels),
            }
        )
        return edges.filter(labels != roots.indices.to_numpy())

    grouped = tiles.select(
        "hood", "tile", "leads", "root", "side", "signature", "text"
    ).groupBy("hood", "tile")
    return grouped.applyInArrow(find_tile_edges, "hood long, node long, root long")
