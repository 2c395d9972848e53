"""Connected components against union-find, and nesting across thresholds."""

import random

from pyspark.sql import functions as F

from linkforge.operators import components
from linkforge.operators.clusters import THRESHOLDS
from linkforge.operators.components import connected_components, nested_components, with_least


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_path_cycle_and_star(spark):
    path = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)]
    cycle = [(f"c{i}", f"c{(i + 1) % 7}") for i in range(7)]
    star = [("s0", f"s{i}") for i in range(1, 6)]
    edges = path + cycle + star + [("p05", "p05")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find([e for e in edges if e[0] != e[1]])


def test_random_graph(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(250)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_contracted_graphs_keep_their_components(spark):
    rng = random.Random(11)
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(300)] + [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(150)]
    edges = [e for e in edges if e[0] != e[1]]
    found = connected_components(spark.createDataFrame(edges, "src string, dst string"), few_edges=20, max_rounds=9).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _union_find(edges)


def test_nested_components_refine(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes), rng.random()) for _ in range(150)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame(edges, "unique_id_l string, unique_id_r string, score double")
    thresholds = [("low", 0.2), ("mid", 0.5), ("high", 0.9)]
    long = nested_components(df, thresholds).collect()
    by = {}
    for r in long:
        by.setdefault(r.threshold_name, {})[r.node] = r.component
    for name, t in thresholds:
        assert by[name] == _union_find([(a, b) for a, b, s in edges if s > t])
    # A node's high-threshold cluster lies inside its low-threshold cluster.
    for node, comp in by["high"].items():
        assert by["low"][node] == by["low"][comp]


def test_large_components_are_split_over_all_tasks(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}", rng.random()) for _ in range(70)] + [("x1", "x2", 0.95), ("x2", "x3", 0.3)]
    edges = [e for e in edges if e[0] != e[1]] + [("x3", "x3", 0.9), ("x4", None, 0.9), ("x5", "x6", None)]
    df = spark.createDataFrame(edges, "unique_id_l string, unique_id_r string, score double")
    thresholds = [("mid", 0.5), ("high", 0.9), ("low", 0.2)]
    for most_edges in (10, 1_000):
        table = components.nested_component_table(df, thresholds, most_edges=most_edges).collect()
        assert len(table) == len({r["node"] for r in table})
        for name, t in thresholds:
            expected = _union_find([(a, b) for a, b, s in edges if a != b and b and s and s > t])
            assert {r["node"]: r[name] for r in table if r[name]} == expected


def test_a_hub_on_most_edges_is_spread_over_tasks(spark):
    hub = spark.range(0, 20_000, 1, 8).selectExpr("'hub' as u", "concat('v', id) as v")
    rest = spark.range(0, 4_000, 1, 8).selectExpr("concat('u', id div 2) as u", "concat('w', id) as v")
    rows = with_least(hub.unionByName(rest), 24_000)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 24_000 and max(sizes) < 6_000
    assert {r["m"] for r in rows.where("u = 'hub'").select("m").distinct().collect()} == {"v0"}

    edges = hub.selectExpr("u as src", "v as dst").unionByName(rest.selectExpr("u as src", "v as dst"))
    sizes = connected_components(edges).groupBy("component").count().groupBy("count").agg(F.count("*").alias("n"))
    assert {(r["count"], r["n"]) for r in sizes.collect()} == {(20_001, 1), (3, 2_000)}


def test_edges_above_all_thresholds_are_solved_once(spark, monkeypatch):
    solved = []

    def counted(edges, *ends, solve=components.connected_components):
        solved.append(edges.count())
        return solve(edges, *ends)

    monkeypatch.setattr(components, "connected_components", counted)
    chain = spark.range(200).select(F.format_string("n%03d", "id").alias("unique_id_l"), F.format_string("n%03d", F.col("id") + 1).alias("unique_id_r"))
    found = components.nested_components(chain.withColumn("score", F.when(F.col("unique_id_l") == "n100", 0.6).otherwise(0.9999)), THRESHOLDS)
    sizes = {(r.threshold_name, r.component): r["count"] for r in found.groupBy("threshold_name", "component").count().collect()}
    low, high = [n for n, t in THRESHOLDS if t < 0.6], [n for n, t in THRESHOLDS if t > 0.6]
    assert sizes == {(n, "n000"): 201 for n in low} | {(n, c): k for n in high for c, k in (("n000", 101), ("n101", 100))}
    assert sum(solved) <= 199 + len(low)
    assert len(solved) == 1
