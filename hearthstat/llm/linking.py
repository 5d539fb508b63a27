"""Cluster items that share buckets into connected components without materializing all pairs.

Each item is compared with the other items in its buckets. A bucket's *leader* is its minimum item
id, and all buckets with the same leader form a *candidate group*, so an item is shuffled once per
leader rather than once per bucket. A group too large for one task is split into blocks, and each
pair of blocks is a *tile* processed by its own task. A tile emits each item's link count and one
edge into its component, so the output for a group of n similar items scales with n and the number
of blocks, not the number of pairs. A pair that appears in several groups is counted only in the
group of its smallest common leader.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.batches import iter_equal_runs, flatten_list_array
from hearthstat.llm.salting import SALTS_COLUMN, join_salted, collect_salts
from hearthstat.operators.staging import checkpoint, stage
from hearthstat.session import group_limit

# Takes a tile's contents and two slices into them; returns a boolean matrix of pairwise matches.
Verifier = Callable[[pa.Array, slice, slice], np.ndarray]

BLOCK_ITEMS = 1024
BLOCK_BYTES = 4 << 20

_MAX_MATRIX_CELLS = 1 << 22


def deduplicate_by_fingerprint(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one checkpointed row per non-null ``fingerprint``.

    ``item`` is the minimum ``id`` and ``copies`` is the row count. ``n_bytes`` (the content size)
    and ``extra_cols`` are taken from an arbitrary duplicate.
    """
    aggregates = [
        F.min("id").alias("item"),
        F.count("*").alias("copies"),
        collect_salts("id"),
    ]
    groups = members.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    first_values = [F.first(name).alias(name) for name in ("n_bytes", *extra_cols)]
    return checkpoint(groups.agg(*aggregates, *first_values))


def cluster_members(
    members: DataFrame,
    items: DataFrame,
    item_buckets: DataFrame,
    contents: DataFrame,
    verify: Verifier,
    count_links: bool = True,
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``class_id`` (the minimum id in its component).

    ``item_buckets`` has one row per ``item`` and ``bucket``. ``contents`` has each member's ``id``,
    ``fingerprint`` and ``content``. Exact duplicates are linked to each other, and a member with a
    null fingerprint forms a singleton cluster.

    If ``count_links`` is false, the clusters are the same but ``n_links`` is null. Items already
    known to share a cluster can then be skipped, so a huge group of near-duplicates takes linear work.
    """
    assignments = _assign_blocks(_build_candidate_groups(items, item_buckets))
    if count_links:
        all_blocks = F.expr("sequence(0, n_blocks - 1)")
        links = _verify_candidate_pairs(
            assignments.withColumn("meets", all_blocks), contents, verify
        )
        components = find_connected_components(
            links.selectExpr("item AS node", "target")
        )
        link_counts = links.groupBy("item").agg(F.sum("n_links").alias("others"))
        n_links = F.expr("coalesce(others, 0) + copies - 1")
        items_with_counts = items.join(link_counts, "item", "left").withColumn(
            "n_links", n_links
        )
    else:
        components = _cluster_without_link_counts(
            checkpoint(assignments), contents, verify
        )
        items_with_counts = items.withColumn("n_links", F.lit(None).cast("long"))

    linked_items = (
        items_with_counts.join(components.toDF("item", "least"), "item", "left")
        .where("least IS NOT NULL OR copies > 1 OR n_links > 0")
        .selectExpr(
            "fingerprint", SALTS_COLUMN, "n_links", "coalesce(least, item) AS class_id"
        )
    )
    return join_salted(members, linked_items, "fingerprint", "id", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0 if count_links else None)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each ``node`` to the minimum node in its connected component.

    Input edges must satisfy ``target <= node``. A node's *parent* is its smallest target. Each
    iteration replaces every target with its parent, which halves path lengths, and moves a node's
    other edges to its parent, which merges trees. Component roots have no output row.
    """
    edges = edges.where("node <> target").distinct()
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array((node AS end, target AS other), (target AS end, node AS other)))"
        )
        min_neighbors = symmetric_edges.groupBy("end").agg(
            F.min("other").alias("parent"), collect_salts("other")
        )
        parents = min_neighbors.where("parent < end")
        with_parent = join_salted(
            edges, parents.toDF("node", "parent", SALTS_COLUMN), "node", "target"
        )
        with_next = join_salted(
            with_parent,
            parents.toDF("target", "next", SALTS_COLUMN),
            "target",
            "node",
            "left",
        )
        src_expr = "if(target = parent, node, parent)"
        dst_expr = "coalesce(next, target)"
        updated = with_next.selectExpr(
            f"greatest({src_expr}, {dst_expr}) AS node",
            f"least({src_expr}, {dst_expr}) AS target",
            "target <> parent OR next IS NOT NULL AS changed",
        )
        updated = checkpoint(
            updated.groupBy("node", "target").agg(F.max("changed").alias("changed"))
        )
        edges = updated.where("node <> target").drop("changed")
        if not updated.where("changed").count():
            return edges


def count_intersections(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set.

    Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Values that occur in only one set are
    ignored. Counts are products of incidence matrices, computed in column chunks to bound memory.
    """
    n_sets = len(offsets) - 1
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    values = values[order]
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1:-1] = values[1:] == values[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    counts = np.zeros((left.stop - left.start, right.stop - right.start))
    chunk_width = _MAX_MATRIX_CELLS // n_sets
    for chunk in iter_equal_runs(columns // chunk_width):
        chunk_columns = columns[chunk] % chunk_width
        incidence = np.zeros((n_sets, chunk_columns[-1] + 1), np.float32)
        incidence[set_ids[chunk], chunk_columns] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _build_candidate_groups(items: DataFrame, item_buckets: DataFrame) -> DataFrame:
    """Return one row per item and shared-bucket ``leader``, with its smaller leaders in ``earlier``."""
    bucket_stats = item_buckets.groupBy("bucket").agg(
        F.min("item").alias("leader"), F.count("*").alias("size"), collect_salts("item")
    )
    with_leader = join_salted(
        item_buckets, bucket_stats.where("size > 1").drop("size"), "bucket", "item"
    )
    leaders = with_leader.groupBy("item").agg(
        F.sort_array(F.collect_set("leader")).alias("leaders")
    )
    return (
        checkpoint(
            items.select("item", "fingerprint", "copies", "n_bytes").join(
                leaders, "item"
            )
        )
        .selectExpr("*", "posexplode(leaders) AS (place, leader)")
        .selectExpr("* EXCEPT (leaders, place)", "slice(leaders, 1, place) AS earlier")
    )


def _assign_blocks(candidate_groups: DataFrame) -> DataFrame:
    """Add each candidate group's ``n_blocks`` and each item's hash-assigned ``block``."""
    block_items = min(BLOCK_ITEMS, group_limit(candidate_groups.sparkSession))
    required_blocks = (
        f"ceil(greatest(count(*) / {block_items}, sum(n_bytes) / {BLOCK_BYTES}))"
    )
    n_blocks = F.expr(f"int(least(count(*), {required_blocks})) AS n_blocks")
    block_counts = candidate_groups.groupBy("leader").agg(
        n_blocks, collect_salts("item")
    )
    with_block_counts = join_salted(candidate_groups, block_counts, "leader", "item")
    return with_block_counts.withColumn("block", F.pmod(F.hash("item"), "n_blocks"))


def _verify_candidate_pairs(
    assignments: DataFrame, contents: DataFrame, verify: Verifier
) -> DataFrame:
    """Compare each block with the blocks listed in its ``meets`` column.

    Returns one row per item and tile in which the item has links. ``n_links`` is the sum of the
    linked items' ``copies``, and ``target`` is the minimum item in its component within the tile.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, verify)

    join_keys = ["item", "fingerprint"]
    assignments_agg = F.expr(
        "collect_list(struct(leader, earlier, block, meets)) AS seats"
    )
    block_pair = "least(block, other) AS low", "greatest(block, other) AS high"
    tiles = (
        contents.withColumnRenamed("id", "item")
        .join(assignments.groupBy(*join_keys, "copies").agg(assignments_agg), join_keys)
        .dropDuplicates(join_keys)
        .selectExpr("item", "copies", "content", "inline(seats)")
        .selectExpr("*", "explode(meets) AS other")
        .selectExpr(
            "* EXCEPT (meets, block, other)",
            *block_pair,
            "int(sign(block - other)) AS side",
        )
        .groupBy("leader", "low", "high")
    )
    return checkpoint(
        tiles.applyInArrow(compare, "item long, n_links long, target long")
    )


def _cluster_without_link_counts(
    assignments: DataFrame, contents: DataFrame, verify: Verifier
) -> DataFrame:
    """Compare adjacent blocks, then only pairs with an item outside the group's largest component."""

    def find_edges(block_assignments: DataFrame, item_contents: DataFrame) -> DataFrame:
        links = _verify_candidate_pairs(block_assignments, item_contents, verify)
        return links.selectExpr("item AS node", "target")

    adjacent_blocks = F.expr(
        "sequence(greatest(block - 1, 0), least(block + 1, n_blocks - 1))"
    )
    components = find_connected_components(
        find_edges(assignments.withColumn("meets", adjacent_blocks), contents)
    )
    large_groups = assignments.where("n_blocks > 2")
    if not large_groups.count():
        return components
    reassigned = stage(_reassign_blocks(large_groups, components))
    if not reassigned.n_rows:
        return components
    ids = reassigned.select("item").narrowed(lambda df: df.toDF("id"))
    new_edges = find_edges(
        reassigned.rows, contents.join(ids.for_join(), "id", "left_semi")
    )
    return (
        find_connected_components(components.union(new_edges))
        if new_edges.count()
        else components
    )


def _reassign_blocks(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Put items outside each group's largest component in the first blocks, paired with all blocks."""
    labeled = assignments.join(
        components.toDF("item", "least"), "item", "left"
    ).withColumn("least", F.coalesce("least", "item"))
    largest_components = (
        labeled.groupBy("leader", "n_blocks", "least")
        .agg(F.count("*").alias("size"), collect_salts("item"))
        .groupBy("leader", "n_blocks")
        .agg(
            F.expr("max(struct(size, least)).least AS largest"),
            F.expr(
                "int(ceil(n_blocks * (sum(size) - max(size)) / sum(size))) AS outside"
            ),
            F.expr("int(ceil(n_blocks * max(size) / sum(size))) AS inside"),
            F.bit_or(SALTS_COLUMN).alias(SALTS_COLUMN),
        )
        .where("outside > 0")
        .drop("n_blocks")
    )
    block_expr = "if(least = largest, outside + pmod(hash(item), inside), pmod(hash(item), outside))"
    paired_blocks_expr = "sequence(0, outside + if(least = largest, 0, inside) - 1)"
    joined = join_salted(labeled, largest_components, "leader", "item")
    return joined.withColumns(
        {"block": F.expr(block_expr), "meets": F.expr(paired_blocks_expr)}
    )


def _compare_tile(tile: pa.Table, verify: Verifier) -> pa.Table:
    """Find the links in a tile. ``side`` is 0 for a self-comparison, else -1 or 1 by block."""
    side = tile["side"].to_numpy()
    left = right = slice(0, len(side))
    if side[0]:
        tile = tile.take(np.argsort(side))
        n_left = int((side < 0).sum())
        left = slice(0, n_left)
        right = slice(n_left, len(side))
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()

    adjacency = (
        count_intersections(*flatten_list_array(tile["earlier"]), left, right) == 0
    )
    if left == right:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        adjacency &= verify(tile["content"].combine_chunks(), left, right)
    n_links = np.zeros(len(items), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency

    src, dst = np.nonzero(adjacency)
    sorted_ids, rank = np.unique(items, return_inverse=True)
    targets = sorted_ids[
        _local_connected_components(
            len(sorted_ids), rank[src], rank[right.start + dst]
        )[rank]
    ]
    has_links = n_links > 0
    return pa.table(
        {
            "item": items[has_links],
            "n_links": n_links[has_links],
            "target": targets[has_links],
        }
    )


def _local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels
