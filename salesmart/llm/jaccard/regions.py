"""Partition documents into Voronoi regions, replicating those near a boundary.

A membership table has one (``region``, ``node``, ``is_home``) row per node per region. Each node
has one home region, that of its nearest pivot, which also contains every node it links to. Regions
can therefore be joined independently, and each link is found once from each endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from salesmart.llm.jaccard.space import ShingleSpace
from salesmart.llm.support.columns import batched_udf
from salesmart.llm.support.steps import materialize
from salesmart.operators.frames import union_all
from salesmart.operators.groups import top_n_per_group
from salesmart.operators.joins import join_dimensions
from salesmart.runtime.scratch import inline_or_materialize

_PIVOTS_PER_SPLIT = 8

# Accept a split only if it reduces a region's comparisons to at most this fraction.
_MAX_SPLIT_COST_RATIO = 0.75


def select_candidate_pivots(neighbours: DataFrame) -> DataFrame:
    """Return the distinct leaders of each node's most frequent probe, as ``pivot``.

    A leader may have dropped all its own probes, so a pivot may be absent from ``neighbours``.
    """
    return neighbours.select(col("shared")[0]["leader"].alias("pivot")).distinct()


def build_initial_regions(
    neighbours: DataFrame, texts: DataFrame, space: ShingleSpace
) -> DataFrame:
    """Build the initial membership table, choosing pivots so that every node has one nearby.

    The leader of each node's most frequent probe is a candidate pivot. A node is assigned to the
    nearest candidate that leads one of its probes with at least half that frequency, so a cluster
    of near-duplicates of any size has only a few home regions. A node is replicated to another
    region if it shares a probe with a home node there and is within the region's distance bounds.

    ``texts`` must cover all ``neighbours`` and the pivots from :func:`select_candidate_pivots`.
    """
    top_probe = col("shared")[0]
    frequent_probes = F.filter(
        "shared", lambda probe: 2 * probe["crowd"] >= top_probe["crowd"]
    )
    pivots = select_candidate_pivots(neighbours)
    leaders = explode(array_distinct(frequent_probes["leader"])).alias("pivot")
    node_leaders = neighbours.select("node", leaders)
    pairs = join_dimensions(
        node_leaders, {"pivot": materialize(pivots, "pivots")}, ["node"], "left_semi"
    )
    nearest = F.min(struct("distance", "pivot")).alias("nearest")
    assignments = _add_pivot_distance(pairs, texts, space).groupBy("node").agg(nearest)
    home_regions = materialize(assignments.select("node", "nearest.*"), "homes")
    if n_unassigned := neighbours.count() - home_regions.count():
        raise RuntimeError(
            f"{n_unassigned} nodes have no home region, so their links would be lost"
        )

    home_nodes = neighbours.join(home_regions, "node")
    probes = materialize(home_nodes.select("node", "pivot", "shared.probe"), "probes")
    entries = probes.withColumn("probe", explode("probe"))
    probe_pivots = entries.groupBy("probe").agg(
        sort_array(collect_set("pivot")).alias("hosts")
    )
    boundary_probes = materialize(probe_pivots.filter(size("hosts") > 1), "hosts")
    by_node = join_dimensions(entries, {"probe": boundary_probes}, ["node"]).groupBy(
        "node", "pivot"
    )
    node_pivots = by_node.agg(
        array_distinct(flatten(collect_set("hosts"))).alias("hosts")
    )
    other_pivots = explode(array_remove("hosts", col("pivot"))).alias("pivot")
    replicas = _add_pivot_distance(
        node_pivots.select("node", other_pivots), texts, space
    )
    members = home_regions.withColumn("is_home", lit(True)).unionByName(
        materialize(replicas, "visits").withColumn("is_home", lit(False))
    )
    return _filter_by_distance_bounds(
        members.withColumnRenamed("pivot", "region"), space
    )


def refine_regions(
    members: DataFrame, texts: DataFrame, space: ShingleSpace, max_rows: int
) -> DataFrame:
    """Repeatedly split regions that need more than ``max_rows ** 2`` comparisons.

    A region is left unchanged if its members are too close together for new pivots to separate
    them.
    """
    finalized = []
    while True:
        oversized = inline_or_materialize(
            _count_comparisons(members, "region").filter(f"work > {max_rows**2}"),
            "large",
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        oversized_members = join_dimensions(
            members, {"region": oversized}, ["node"], "left_semi"
        )
        children = _split_regions(oversized_members, texts, space)
        split_costs = (
            _count_comparisons(children, "parent", "region")
            .groupBy("parent")
            .agg(F.sum("work").alias("remaining"))
        )
        costs = split_costs.join(
            oversized.withColumnRenamed("region", "parent"), "parent"
        )
        accepted_splits = inline_or_materialize(
            costs.filter(f"remaining <= {_MAX_SPLIT_COST_RATIO} * work").select(
                "parent"
            ),
            "cut",
        )
        if accepted_splits.isEmpty():
            return union_all([*finalized, members])
        split_parents = {"region": accepted_splits.toDF("region")}
        finalized.append(join_dimensions(members, split_parents, ["node"], "left_anti"))
        members = join_dimensions(children, {"parent": accepted_splits}, ["node"]).drop(
            "parent"
        )


def _split_regions(
    members: DataFrame, texts: DataFrame, space: ShingleSpace
) -> DataFrame:
    """Split each region into Voronoi cells around sampled pivots, recording it as ``parent``.

    If a node links to one whose nearest pivot is ``p``, then by the triangle inequality it is at
    most twice the radius farther from ``p`` than from its own nearest pivot.
    """
    hash_order = [xxhash64("region", "node")]
    sampled = top_n_per_group(
        members.filter("is_home"), hash_order, _PIVOTS_PER_SPLIT, by=["region"]
    )
    pivots = inline_or_materialize(
        sampled.select("region", col("node").alias("pivot")), "pivots"
    )
    pairs = join_dimensions(members, {"region": pivots}, ["node"])
    nearest = F.min(struct("distance", "pivot")).over(
        Window.partitionBy("region", "node")
    )
    distances = _add_pivot_distance(pairs, texts, space).withColumn("nearest", nearest)
    near_boundary = col("distance") - col("nearest.distance") <= 2 * space.radius
    cells = distances.filter(near_boundary).select(
        col("region").alias("parent"),
        xxhash64("region", "pivot").alias("region"),
        "node",
        "distance",
        (col("is_home") & (col("pivot") == col("nearest.pivot"))).alias("is_home"),
    )
    return _filter_by_distance_bounds(materialize(cells, "cells"), space)


def _filter_by_distance_bounds(members: DataFrame, space: ShingleSpace) -> DataFrame:
    """Keep members whose pivot ``distance`` is within the radius of the home nodes' range.

    By the triangle inequality, no other member can link to one of the region's home nodes.
    """
    bounds = (
        members.filter("is_home")
        .groupBy("region")
        .agg(
            (F.min("distance") - space.radius).alias("inner"),
            (F.max("distance") + space.radius).alias("outer"),
        )
    )
    with_bounds = join_dimensions(
        members, {"region": materialize(bounds, "windows")}, ["node"]
    )
    in_bounds = with_bounds.filter(col("distance").between(col("inner"), col("outer")))
    return materialize(in_bounds.drop("distance", "inner", "outer"), "members")


def _add_pivot_distance(
    pairs: DataFrame, texts: DataFrame, space: ShingleSpace
) -> DataFrame:
    """Add the ``distance`` between ``node`` and ``pivot``. Relies on AQE to handle pivot skew."""
    node_texts = texts.select("node", "text")
    joined = pairs.join(node_texts, "node").join(
        node_texts.toDF("pivot", "pivot_text"), "pivot"
    )
    distance = batched_udf(space.distances, "double")("text", "pivot_text")
    return joined.select(*pairs.columns, distance.alias("distance"))


def _count_comparisons(members: DataFrame, *by: str) -> DataFrame:
    n_comparisons = count_if("is_home").cast("double") * count("*")
    return members.groupBy(*by).agg(n_comparisons.alias("work"))
