"""Blocking against a brute-force enumeration of all pairs of a small built table."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from linkforge.operators import blocking
from linkforge.operators.blocking import Rule, block_pairs, blocking_rule_pair_counts, crossed_names, new_pair_counts

ROWS = [
    # unique_id, dob, postcode, forename1_dm, surname_dm
    ("a", "1900-01-01", "AB1 2CD", "JN", "SM0"),
    ("b", "1900-01-01", "AB1 2CD", "SM0", "JN"),
    ("c", "1900-01-01", None, "JN", "SM0"),
    ("d", None, "AB1 2CD", "JN", "SM0"),
    ("e", "1900-01-01", "AB1 2CD", "JN", None),
    ("f", "1911-05-05", "ZZ9 9ZZ", "SM0", "JN"),
    ("g", "1911-05-05", "ZZ9 9ZZ", "JN", "SM0"),
    ("a2", "1900-01-01", "AB1 2CD", "JN", "SM0"),
]
SCHEMA = "unique_id string, dob string, postcode string, forename1_dm string, surname_dm string"
COLS = ["unique_id", "dob", "postcode", "forename1_dm", "surname_dm"]


def _meets(rule, l, r):
    def one(x, y):
        return all(x[a] is not None and y[b] is not None and x[a] == y[b] for a, b in rule.equalities)
    return one(l, r) or one(r, l)


def _brute(rules):
    recs = [dict(zip(COLS, row)) for row in ROWS]
    out = {}
    for x, y in itertools.combinations(recs, 2):
        l, r = (x, y) if x["unique_id"] < y["unique_id"] else (y, x)
        for i, rule in enumerate(rules):
            if _meets(rule, l, r):
                out[(l["unique_id"], r["unique_id"])] = i
                break
    return out


RULES = [Rule.same("dob", "postcode"), crossed_names(), Rule.same("forename1_dm", "surname_dm")]


def test_block_pairs_match_brute_force(spark):
    nodes = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.unique_id_l, r.unique_id_r): r.match_key for r in block_pairs(nodes, RULES).collect()}
    assert got == _brute(RULES)


def test_each_pair_once_and_ordered(spark):
    nodes = spark.createDataFrame(ROWS + ROWS, SCHEMA).dropDuplicates(["unique_id"])
    rows = block_pairs(nodes, RULES).collect()
    keys = [(r.unique_id_l, r.unique_id_r) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(a < b for a, b in keys)


def test_rule_pair_counts(spark):
    nodes = spark.createDataFrame(ROWS, SCHEMA)
    rows = {r.rule_index: r for r in blocking_rule_pair_counts(nodes, RULES).collect()}
    brute = _brute(RULES)
    recs = [dict(zip(COLS, row)) for row in ROWS]
    for i, rule in enumerate(RULES):
        meeting = sum(1 for x, y in itertools.combinations(recs, 2) if _meets(rule, x, y))
        assert rows[i].pairs_meeting == meeting
        assert rows[i].pairs_new == sum(1 for v in brute.values() if v == i)
    assert rows[len(RULES) - 1].pairs_cumulative == len(brute)


def test_large_blocks_are_tiled_without_losing_pairs(spark):
    # Made-up nodes of which most share one name, and some hold it the other way round.
    names = [("AN", "SM")] * 60 + [("SM", "AN")] * 25 + [("SM", "SM")] * 12 + [("AN", None), ("BO", "SM"), ("BO", "SM")]
    rows = [(f"{i:03}", *name) for i, name in enumerate(names)]
    nodes = spark.createDataFrame(rows, "unique_id string, forename1_dm string, surname_dm string")
    rules = [Rule.same("forename1_dm", "surname_dm"), crossed_names(), Rule.same("surname_dm")]
    expected = {}
    for (a, fa, sa), (b, fb, sb) in itertools.combinations(rows, 2):
        met = [None not in (fa, sa) and (fa, sa) == (fb, sb), None not in (fa, sa) and (fa, sa) == (sb, fb), sa is not None and sa == sb]
        if any(met):
            expected[a, b] = met.index(True)
    found = [tuple(r) for r in block_pairs(nodes, rules, tile=7).collect()]
    assert len(found) == len(expected)
    assert {(a, b): key for a, b, key in found} == expected


def test_pairs_of_one_block_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocking, "TASK_PAIRS", 100, raising=False)
    # Made-up nodes that all share one name.
    nodes = spark.createDataFrame([(f"{i:03}", "SM") for i in range(100)], "unique_id string, surname_dm string")
    tasks = block_pairs(nodes, [Rule.same("surname_dm")], tile=10).groupBy(F.spark_partition_id()).count()
    found = [r["count"] for r in tasks.collect()]
    assert sum(found) == 4950 and max(found) < 1000


def test_new_pairs_are_the_same_whichever_rules_are_joined(spark):
    nodes = spark.createDataFrame(ROWS, SCHEMA)
    expected = Counter(_brute(RULES).values())
    for joined in ([], [0], [1, 2], [0, 1, 2]):
        found = {r.rule_index: r.pairs_new for r in new_pair_counts(nodes, RULES, joined).collect()}
        assert {i: n for i, n in found.items() if n} == expected


def test_rules_with_few_pairs_are_not_counted_by_all_their_combinations(spark, monkeypatch):
    counted = []

    def pairs_meeting_all(nodes, sets, count=blocking._pairs_meeting_all):
        counted.extend(sets)
        return count(nodes, sets)

    monkeypatch.setattr(blocking, "_pairs_meeting_all", pairs_meeting_all)
    # Made-up nodes that share one name and little else.
    nodes = spark.createDataFrame([(f"{i:03}", f"day {i // 2}", f"code {i // 3}", "JN", "SM0") for i in range(60)], SCHEMA)
    rules = [Rule.same("dob"), Rule.same("postcode"), Rule.same("forename1_dm")]
    found = [r.pairs_new for r in blocking_rule_pair_counts(nodes, rules).orderBy("rule_index").collect()]
    assert found == [30, 40, 1700] and len(counted) == 1
