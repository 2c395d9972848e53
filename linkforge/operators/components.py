"""Connected components of large edge lists, as DataFrame rounds.

Each round contracts the graph: every node is replaced by the smallest of itself and
its neighbours, in an order that hashes the ids.  That leaves a fraction of the nodes
whatever the component shape, unlike label propagation, whose rounds grow with the
diameter, so all rounds together cost little more than the first.  A round is one
grouped minimum (partially aggregated map-side) and one join back.  The few edges that
are left in the end fit one task.  Every step is stored as Parquet in the session's
shared work folder, so the lineage stays short and a lost executor replays at most one
step.

Node ids are strings ordered as text; the component id is the smallest id of
the component, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm.tables import stored


#: A node is a hub if it has over one part in so many of all rows, so there are never more hubs than this.
MOST_HUBS = 1_000

#: Edges up to which a graph is solved in one task.
FEW_EDGES = 20_000

#: Most edges of a component that one task splits by thresholds, and edges of such components in a task on average.
TASK_EDGES = 50_000


def _canonical(edges: DataFrame) -> DataFrame:
    """(a, b) with a > b, self loops and repeats removed."""
    return (
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def with_least(d: DataFrame, rows: int) -> DataFrame:
    """(u, v, m) for the at most ``rows`` rows (u, v) of ``d``; m is the smallest v of each u.

    The few hubs are broadcast, so that their rows stay spread over the tasks that hold them.
    """
    least = d.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > rows / MOST_HUBS).select("u", "m"))
    others = d.join(hubs, "u", "left_anti").join(least.select("u", "m"), "u")
    return d.join(hubs, "u").unionByName(others)


def _contracted(e: DataFrame, edges: int) -> DataFrame:
    """(u, v, root) for each edge in both directions; ``root`` is the smallest of u and its neighbours."""
    d = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return stored(with_least(d, 2 * edges).select("u", "v", F.least("u", "m").alias("root")), "roots")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200, few_edges: int = FEW_EDGES) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node id of its component.

    Nodes on no edge are not returned: callers give them their own component.  Up to
    ``few_edges`` edges are solved in one task, more are contracted first.
    """
    def shuffled(column: str) -> Column:
        # Ids in order along a path would contract by one node a round.
        return F.when(F.col(column).isNotNull(), F.struct(F.pmod(F.xxhash64(column), F.lit(1 << 16)).cast("int").alias("place"), F.col(column).alias("id")))

    e = stored(_canonical(edges.select(shuffled(src).alias("a"), shuffled(dst).alias("b"))), "links")
    rounds = []
    while (count := e.count()) > few_edges:
        if len(rounds) == max_rounds:
            raise RuntimeError("connected components did not converge")
        rounds.append(_contracted(e, count))
        # Both directions of an edge bring the roots of its two ends together.
        ends = rounds[-1].groupBy(F.least("u", "v"), F.greatest("u", "v")).agg(F.max("root").alias("a"), F.min("root").alias("b"))
        e = stored(_canonical(ends.select("a", "b")), "links")
    node = e.schema["a"].dataType
    rest = e.select(F.to_json("a").alias("a"), F.to_json("b").alias("b"), F.lit(1).alias("passed"))
    found = rest.groupBy("passed").applyInPandas(_solve_nested(["root"]), "node string, root string")
    found = found.select(*[F.from_json(c, node).alias(c) for c in ("node", "root")])
    for step in reversed(rounds):
        above = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        nodes = step.select(F.col("u").alias("node"), "root").distinct()
        found = nodes.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    found = stored(found.select(F.col("node.id").alias("node"), "root"), "roots")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")


def components_by_mark(edges: DataFrame) -> DataFrame:
    """(mark, node, component) of edges (mark, a, b): each whole number ``mark`` has a graph of its own, and one run solves them all."""
    def marked(column: str) -> Column:
        return F.concat(F.col("mark").cast("string"), F.lit(":"), column)

    def after_mark(column: str) -> Column:
        return F.substring(column, F.instr(column, ":") + 1, F.length(column)).alias(column)

    found = connected_components(edges.select(marked("a").alias("src"), marked("b").alias("dst")))
    return found.select(F.substring_index("node", ":", 1).cast("int").alias("mark"), after_mark("node"), after_mark("component"))


def _least_linked(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Smallest number of each component after edges a-b join the components whose smallest numbers are ``least``."""
    while True:
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        if np.array_equal(low, high):
            return least
        least = least.copy()
        np.minimum.at(least, high, low)
        while not np.array_equal(least, least[least]):
            least = least[least]


def _solve_nested(names: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Components of whole small graphs at every threshold, from edges (a, b, passed)."""
    def solve(edges: pd.DataFrame) -> pd.DataFrame:
        ids, ends = np.unique(edges[["a", "b"]].to_numpy(object).ravel(), return_inverse=True)
        ends, passed = ends.reshape(-1, 2), edges["passed"].to_numpy()
        least, linked, columns = np.arange(len(ids)), np.zeros(len(ids), bool), {}
        # From the highest threshold down, so that each goes on from the components above it.
        for place in range(len(names), 0, -1):
            a, b = ends[passed == place].T
            linked[a] = linked[b] = True
            least = _least_linked(a, b, least)
            columns[names[place - 1]] = np.where(linked, ids[least], None)
        return pd.DataFrame({"node": ids} | columns)[["node", *names]]

    return solve


def nested_component_table(edges: DataFrame, thresholds: list[tuple[str, float]], score: str = "score",
                           src: str = "unique_id_l", dst: str = "unique_id_r", most_edges: int = TASK_EDGES) -> DataFrame:
    """Every node on an edge with score > t for some threshold, and one column per threshold with its component.

    A column is null where no edge of the node passes its threshold.  Components of the
    lowest threshold hold those of all others, so they are found first.  Each of up to
    ``most_edges`` edges is then split by the other thresholds in one task, many at a
    time; larger ones are solved over all tasks.
    """
    names = [name for name, _ in sorted(thresholds, key=lambda t: t[1])]
    passed = reduce(lambda x, y: x + y, [(F.col(score) > t).cast("int") for _, t in thresholds])
    edges = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), passed.alias("passed")).where("passed > 0 and a <> b")
    edges = stored(edges, "edges")
    found = connected_components(edges, "a", "b")
    edges = stored(edges.join(found.withColumnRenamed("node", "a"), "a"), "component_edges")
    large = edges.groupBy("component").count().where(F.col("count") > most_edges).select("component")
    # There are at most as many large components as groups of edges.
    large = F.broadcast(stored(large, "large_components"))
    groups = edges.count() // most_edges + 1
    group = F.pmod(F.xxhash64("component"), F.lit(groups))
    schema = ", ".join(f"`{name}` string" for name in ["node", *names])
    small = edges.join(large, "component", "left_anti").select("a", "b", "passed", group.alias("group"))
    out = small.groupBy("group").applyInPandas(_solve_nested(names), schema)
    if large.limit(1).count():
        marks = F.explode(F.sequence(F.lit(0), F.col("passed") - 1)).alias("mark")
        each = components_by_mark(edges.join(large, "component", "left_semi").select(marks, "a", "b"))
        columns = [F.max(F.when(F.col("mark") == i, F.col("component"))).alias(name) for i, name in enumerate(names)]
        out = out.unionByName(each.groupBy("node").agg(*columns))
    return out


def nested_components(edges: DataFrame, thresholds: list[tuple[str, float]], score: str = "score",
                      src: str = "unique_id_l", dst: str = "unique_id_r") -> DataFrame:
    """Long table (node, threshold_name, component) of the components of edges with score > t.

    Only nodes on some qualifying edge are returned.
    """
    wide = nested_component_table(edges, thresholds, score, src, dst)
    rows = F.array(*[F.struct(F.lit(name).alias("threshold_name"), F.col(name).alias("component")) for name, _ in thresholds])
    return wide.select("node", F.inline(rows)).where("component is not null")
