"""Connected components and shortest paths over an edge list with the columns `src` and `dst`.

Both shorten long chains geometrically, so a chain of n edges takes about log n iterations. Neighbours
are only aggregated or joined, never collected, so a high-degree node needs no oversized task. Every
iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, lookup, prefilter_lookup, require, unmatched
from closeout.operators.ordering import first_per_key
from closeout.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with a `label` identifying its connected component.

    Each node is merged into the lowest-ranked node in its neighbourhood, and the resulting graph is
    contracted again, so the edge list never grows. Ranking by hash avoids slow convergence on chains
    of increasing ids, as in randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).
    """
    levels: list[DataFrame] = []
    while True:
        levels.append(materialize(_propagate_min_labels(edges)).rows)
        contracted = materialize(_contract_edges(edges, levels[-1]))
        if not contracted.count:
            break
        edges = contracted.rows

    labels = levels.pop()
    for level in reversed(levels):
        labels = _relabel(level, labels)
    return labels


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours, then with that node's own label."""
    min_endpoint = "IF(xxhash64(src) < xxhash64(dst), src, dst)"
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"{min_endpoint} AS label"
    ).filter("node IS NOT NULL")
    min_labels = candidates.groupBy("node").agg(
        F.min_by("label", F.xxhash64("label")).alias("label")
    )
    return _relabel(min_labels, min_labels)


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = lookup(labels, label_mapping.toDF("label", "next_label"), "label")
    return joined.selectExpr("node", "coalesce(next_label, label) AS label")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    endpoint_labels = require(
        require(edges, labels.toDF("src", "a"), "src"), labels.toDF("dst", "b"), "dst"
    )
    return (
        endpoint_labels.filter("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its nearest `source` and distance in `hops`.

    Ties go to the smallest source. A node with a single predecessor is a fixed number of hops
    downstream of a junction: a source, or a node whose in-degree is not one. The search visits
    only junctions, and their downstream chains are resolved at the end.
    """
    sources = materialize(sources.toDF("node").distinct()).rows
    # Spark splits a skewed partition only by map task, so spread a high-degree node's edges across all tasks.
    distinct_edges = materialize(
        edges.select("src", "dst").filter("src != dst").distinct()
    ).rows
    chains = _compress_chains(unmatched(distinct_edges, _by(sources, "dst"), "dst"))

    resolved_nodes = _by(sources.union(chains.select("node")), "dst")
    junction_edges = lookup(
        unmatched(distinct_edges, resolved_nodes, "dst"), _by(chains, "src"), "src"
    )
    weighted_edges = junction_edges.groupBy(
        F.coalesce("anchor", "src").alias("anchor"), F.col("dst").alias("node")
    ).agg(F.min(F.coalesce("distance", F.lit(0)) + 1).alias("distance"))
    start = sources.selectExpr("node", "0L AS hops", "node AS source")
    junctions = start.unionByName(_relax_edges(materialize(weighted_edges).rows, start))
    return junctions.unionByName(_extend_paths(chains, junctions))


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Find the junction (`anchor`) and `distance` of each single-predecessor `node` by pointer doubling.

    Nodes on or downstream of a cycle with no edge from a junction never resolve. They are unreachable and omitted.
    """
    predecessors = edges.groupBy("dst").agg(
        F.min("src").alias("least"), F.max("src").alias("greatest")
    )
    chain_nodes = predecessors.filter("least = greatest").selectExpr(
        "dst AS node", "least AS anchor", "1L AS distance"
    )
    pending = materialize(chain_nodes.withColumn("settled", F.lit(False))).rows
    resolved: list[DataFrame] = []
    while True:
        next_pointers = union_by_name([*resolved, pending]).toDF(
            "anchor", "next_anchor", "next_distance", "next_settled"
        )
        updated_pointers = lookup(
            pending, prefilter_lookup(next_pointers, pending, "anchor"), "anchor"
        ).selectExpr(
            "node",
            "coalesce(next_anchor, anchor) AS anchor",
            "distance + coalesce(next_distance, 0) AS distance",
            "coalesce(next_settled, true) AS settled",
        )
        materialized = materialize(updated_pointers, settled=F.count_if("settled"))
        resolved.append(materialized.rows.filter("settled"))
        pending = materialized.rows.filter("NOT settled")
        if materialized.measures["settled"] in (0, materialized.count):
            return union_by_name(resolved).drop("settled")


def _relax_edges(weighted_edges: DataFrame, start: DataFrame) -> DataFrame:
    """Relax edges until convergence and return the minimum (hops, source) of each node reached from `start`.

    Each iteration writes only the candidate paths from the frontier, the nodes that just improved.
    Earlier results are searched only for those few candidates, and are reduced once at the end.
    """
    select_shortest = partial(first_per_key, key=["node"], order=["hops", "source"])
    frontier = start
    visited = start.limit(0)
    output_paths = []
    while (
        candidates := materialize(
            select_shortest(_extend_paths(weighted_edges, frontier))
        )
    ).count:
        known_distances = join(
            visited, candidates.rows, "node", "left_semi"
        ).selectExpr("node AS rival", "(hops, source) AS known")
        frontier = join(
            candidates.rows,
            known_distances,
            F.expr("node = rival AND known <= (hops, source)"),
            "left_anti",
        )
        output_paths.append(candidates.path)
        visited = start.sparkSession.read.schema(candidates.rows.schema).parquet(
            *output_paths
        )
    return select_shortest(visited)


def _extend_paths(weighted_edges: DataFrame, reached_nodes: DataFrame) -> DataFrame:
    extended = require(
        weighted_edges,
        _by(reached_nodes.select("node", "hops", "source"), "anchor"),
        "anchor",
    )
    return extended.selectExpr("node", "hops + distance AS hops", "source")


def _by(nodes: DataFrame, key: str) -> DataFrame:
    return nodes.withColumnRenamed("node", key)
