"""Test the generic operators against brute-force Python implementations."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from closeout.operators import graph
from closeout.operators.joins import lookup, matching, require, unmatched
from closeout.operators.ordering import (
    forward_fill,
    get_top_rows,
    rank_top_rows,
    add_row_number,
)
from closeout.operators.ranges import compute_key_ranges
from closeout.operators.sessions import with_session_start
from closeout.sources.scratch import materialize
from tests.support.settings import settings
from tests.support.tables import create_df, to_keyed_dict, to_tuples, values

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.fixture
def passes(monkeypatch):
    """Record every table that a graph operator materializes."""
    materialized_tables = []

    def materialize_spy(df, **metrics):
        materialized_tables.append(materialize(df, **metrics))
        return materialized_tables[-1]

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return materialized_tables


def test_null_join_keys_never_match(spark):
    left_df = create_df(
        spark, "id long, key long", [(1, None), (2, 1), (3, 1), (4, 9), (None, None)]
    )
    lookup_df = create_df(spark, "key long, name string", [(1, "one"), (None, "none")])
    assert to_keyed_dict(
        lookup(left_df, lookup_df, "key", found="hit"), "id", "name", "hit"
    ) == {
        **dict.fromkeys([1, 4, None], (None, False)),
        **dict.fromkeys([2, 3], ("one", True)),
    }
    assert (
        values(require(left_df, lookup_df, "key"), "id")
        == values(matching(left_df, lookup_df, "key"), "id")
        == [2, 3]
    )
    assert set(to_keyed_dict(unmatched(left_df, lookup_df, "key"), "id", "key")) == {
        1,
        4,
        None,
    }


def test_row_numbers_are_global_across_partitions_with_skewed_sort_key(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", "￿", "🔩", str(rng.random())]), key)
        for key in range(3000)
    ]
    ordered_ids = [
        key
        for _, key in sorted(
            rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
        )
    ]
    df = create_df(spark, "name string, id long", rows)
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert to_keyed_dict(
            add_row_number(df, ["name", "id"], "n"), "n", "id"
        ) == dict(enumerate(ordered_ids, start=1))
        assert values(
            get_top_rows(df, ["name", "id"], 1234, small_limit=10), "id"
        ) == sorted(ordered_ids[:1234])
        assert values(add_row_number(df.filter("id < 3"), ["id"], "n"), "n") == [
            1,
            2,
            3,
        ]


def test_rank_top_rows_has_same_schema_for_small_and_large_limits(spark):
    small_df, large_df = (
        rank_top_rows(spark.range(7000), [F.desc("id")], limit) for limit in (3, 5000)
    )
    assert large_df.dtypes == small_df.dtypes
    assert sorted(to_tuples(large_df)) == [
        (rank, 7000 - rank) for rank in range(1, 5001)
    ]


@pytest.mark.parametrize(
    ("kind", "keys", "ranges"),
    [
        (
            "long",
            [-(2**63), 7, 9, None, 2**63 - 1],
            [(-(2**63), -(2**63)), (7, 9), (2**63 - 1, 2**63 - 1)],
        ),
        ("long", [5, 5], [(5, 5)]),
        ("long", [None], []),
        (
            "string",
            ["a/2025-01", "a/2025-03", "b/2025-02"],
            [("a/2025-01", "a/2025-03"), ("b/2025-02", "b/2025-02")],
        ),
    ],
)
def test_outlier_keys_get_separate_ranges(spark, kind, keys, ranges):
    assert (
        sorted(
            compute_key_ranges(
                create_df(spark, f"key {kind}", [(key,) for key in keys]), "key"
            )
        )
        == ranges
    )


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_forward_fill_crosses_bucket_boundaries(spark, stretch):
    rng = Random(stretch)
    rows = [
        (group, position, position if rng.random() < 0.04 else None)
        for group in "abc"
        for position in sorted(rng.sample(range(-40, 400), 250))
    ]
    last_non_null, expected = {}, []
    for group, position, value in rows:
        last_non_null[group] = last_non_null.get(group) if value is None else value
        expected.append((group, position, last_non_null[group]))

    df = create_df(
        spark,
        "file string, at long, value long",
        rng.sample(rows, len(rows)) + rows[::5],
    )
    filled_df = forward_fill(df, "file", "at", {"carried": "value"}, stretch)
    assert sorted(to_tuples(filled_df.select("file", "at", "carried"))) == expected


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    rng, gap = Random(2), timedelta(minutes=30)
    intervals = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
        timedelta(days=400),
    ]
    expected = []
    for key in range(3):
        event_time = session_start = datetime(1969, 12, 31, 22)
        for interval in [timedelta(0), *rng.choices(intervals, [2, 9, 9, 3, 1], k=300)]:
            event_time += interval
            session_start = event_time if interval > gap else session_start
            expected.append((key, event_time, session_start))
    events_df = create_df(
        spark, "key long, at timestamp_ntz", [row[:2] for row in expected]
    )
    assert (
        sorted(to_tuples(with_session_start(events_df, "key", "at", gap))) == expected
    )


def random_edges(seed):
    rng = Random(seed)
    edges = [(rng.randrange(-50, 250), rng.randrange(-50, 250)) for _ in range(260)]
    cycle = [(node, 1000 + (node + 1) % 5) for node in range(1000, 1005)]
    return [
        *edges,
        *edges[:9],
        *cycle,
        (1002, 1010),
        (2000, 2000),
        *[(leaf, 7) for leaf in range(3000, 3130)],
    ]


def search(edges, sources):
    """Map each reachable node to (hops, nearest source) using BFS. Ties go to the smallest source ID."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in adjacency[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


def collect_components(spark, edges):
    components = defaultdict(set)
    labels_df = graph.find_connected_components(
        create_df(spark, "src long, dst long", edges)
    )
    for node, label in to_keyed_dict(labels_df, "node", "label").items():
        components[label].add(node)
    return set(map(frozenset, components.values()))


def collect_nearest_sources(spark, edges, sources):
    sources_df = create_df(spark, "id long", [(source,) for source in sources])
    return to_keyed_dict(
        graph.find_nearest_sources(
            create_df(spark, "src long, dst long", edges), sources_df
        ),
        "node",
        "hops",
        "source",
    )


def test_connected_components_match_bfs(spark):
    edges = random_edges(3)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    assert collect_components(spark, edges) == {
        frozenset(search(undirected_edges, [node])) for node, _ in edges
    }


def test_nearest_sources_match_bfs(spark):
    edges = random_edges(4)
    sources = [*range(0, 250, 9), 9, 3005, 9999]
    assert collect_nearest_sources(spark, edges, sources) == search(edges, sources)


def test_long_chain_needs_few_materializations(spark, passes):
    chain_edges = list(pairwise(range(600)))
    assert collect_components(spark, chain_edges) == {frozenset(range(600))}
    assert collect_nearest_sources(spark, chain_edges, [0]) == {
        node: (node, 0) for node in range(600)
    }
    assert len(passes) < 40


def test_ladder_graph_search_avoids_repeated_materialization(spark, passes):
    ladder_edges = [(node, node + step) for node in range(30) for step in (1, 2)]
    assert collect_nearest_sources(spark, ladder_edges, [0]) == search(
        ladder_edges, [0]
    )
    assert sum(materialized.count for materialized in passes) < 3 * len(ladder_edges)


def test_skew_join_optimization_applies_between_aggregations(spark):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, 0, id) AS key"
    )
    # Omit some keys from the lookup table, otherwise `unmatched` returns no rows and Spark optimizes its plan away.
    lookup_df = spark.range(80_000).groupBy(F.col("id").alias("key")).count()
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    }
    with settings(spark, skew_settings):
        for join_fn in (lookup, require, matching, unmatched):
            aggregated_df = join_fn(skewed_df, lookup_df, "key").groupBy("key").max()
            aggregated_df.collect()
            assert (
                "skew=true"
                in aggregated_df._jdf.queryExecution().executedPlan().toString()
            ), join_fn.__name__


def test_null_join_keys_are_distributed_across_partitions(spark):
    df = spark.range(8000).selectExpr("id", "IF(id % 10 = 0, id, NULL) AS key")
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", **MANY_PARTITIONS_SETTINGS},
    ):
        joined_df = lookup(df, spark.range(8000).toDF("key"), "key", found="hit")
        row_counts = values(
            joined_df.groupBy(F.spark_partition_id(), "hit").count(), "count"
        )
    assert max(row_counts) < 1000
