"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import Staged, checkpoint, stage


def label_components(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` ID shared by rows whose ``node_col`` values are connected.

    ``edges_df`` is an undirected edge list with columns ``a`` and ``b``. Each iteration maps every
    node to the node with the smallest hash among itself and its neighbours. This shrinks the graph
    by a constant factor in expectation, so even a long chain needs only O(log n) iterations.
    """
    labelled_df = df.withColumn("component", F.col(node_col))
    edges_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    for seed in count():
        edges_df = checkpoint(edges_df.where("a <> b").distinct())
        if edges_df.isEmpty():
            break
        src_key, dst_key = (
            f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS node)"
            for endpoint in "ab"
        )
        node_mapping = stage(
            edges_df.groupBy("a").agg(F.expr(f"min(least({src_key}, {dst_key})).node"))
        )
        edges_df = _relabel(_relabel(edges_df, "a", node_mapping), "b", node_mapping)
        labelled_df = _relabel(labelled_df, "component", node_mapping)
    return labelled_df


def _relabel(df: DataFrame, column: str, node_mapping: Staged) -> DataFrame:
    lookup = node_mapping.narrowed(
        lambda mapping_df: mapping_df.toDF(column, "_leader")
    )
    joined_df = join_lookup(df, lookup, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
