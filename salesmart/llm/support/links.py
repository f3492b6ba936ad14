"""Compute link counts and connected components from the links found in each tile.

Exact duplicates are first merged into one node. A node table has a unique ``node`` number, the
duplicates' shared ``fingerprint``, their minimum ``id`` and their row count, ``copies``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from salesmart.llm.support.steps import materialize
from salesmart.operators.joins import join_dimensions

LINK_SUMMARY_SCHEMA = "node long, id long, root long, links long"


def merge_exact_duplicates(df: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate by ``fingerprint`` into nodes, taking ``content_cols`` from the lowest ``id``."""
    content_aggs = [min_by(name, "id").alias(name) for name in content_cols]
    merged_df = df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *content_aggs
    )
    return merged_df.withColumn("node", monotonically_increasing_id())


def summarize_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate the links from row ``left[i]`` to row ``right[i]`` into one row per linked node.

    Each row holds the node's outgoing link count and the minimum ID reachable within the tile.
    This preserves connectivity, so individual pairs never need to leave the task.
    """
    ids, inverse = np.unique(tile["id"].to_numpy(), return_inverse=True)
    roots = ids[_local_roots(inverse[left], inverse[right], len(ids))[inverse]]
    link_counts = np.bincount(left, tile["copies"].to_numpy()[right], len(tile)).astype(
        np.int64
    )
    is_linked = np.zeros(len(tile), bool)
    is_linked[left] = is_linked[right] = True
    summary = pa.table(
        {"node": tile["node"], "id": tile["id"], "root": roots, "links": link_counts}
    )
    return summary.filter(is_linked)


def resolve_links(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``fingerprint``. The link count is per
    original row and includes links to its exact duplicates."""
    links_df = materialize(summaries_df, "links")
    counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(links_df.select("id", "root"))
    resolved_df = nodes_df.join(counts_df, "node", "left").join(roots_df, "id", "left")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    component_id = coalesce("root", "id")
    columns = [
        "fingerprint",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
    ]
    return materialize(resolved_df.select(*columns), "components")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ID to the minimum ID in its component, given edges between ``id`` and ``root``.

    Component roots are omitted. Each iteration hooks a vertex to its smallest neighbour, shortcuts
    to that neighbour's parent and reassigns its other edges. This converges in a polylogarithmic
    number of iterations (Liu and Tarjan, "Simple concurrent labeling algorithms").
    """
    edges_df = _canonicalize_edges(edges_df, col("id"), col("root"))
    while not _is_star_forest(edges_df):
        parents_df = materialize(
            edges_df.groupBy("id").agg(F.min("root").alias("parent")), "parents"
        )
        lookups = {"id": parents_df, "root": parents_df.toDF("root", "above")}
        joined_df = join_dimensions(edges_df, lookups, ["id", "root"], "left")
        src = when(col("root") == col("parent"), col("id")).otherwise(col("parent"))
        edges_df = materialize(
            _canonicalize_edges(joined_df, src, coalesce("above", "root")), "edges"
        )
    return edges_df


def _canonicalize_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("id"), least(src, dst).alias("root")]
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether each ID has at most one root and no root has a parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, 1, 0, root, 0, 1) AS (node, down, up)"
    )
    roles_df = endpoints_df.groupBy("node").agg(
        (F.sum("down") + F.max("up")).alias("roles")
    )
    return not roles_df.filter("roles > 1").count()


def _local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent
