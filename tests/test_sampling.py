"""Random pair sampling: distinct ordered pairs, all pairs when few, uniform shares."""

import math

from pyspark.sql import functions as F

from linkforge.operators.sampling import random_pairs


def test_all_pairs_when_target_exceeds_population(spark):
    ids = spark.createDataFrame([(f"id{i:02d}",) for i in range(40)] + [("id07",)], "unique_id string").distinct()
    rows = random_pairs(ids, target_rows=10_000).collect()
    pairs = {(r.unique_id_l, r.unique_id_r) for r in rows}
    assert len(rows) == len(pairs) == 40 * 39 // 2
    assert all(a < b for a, b in pairs)


def test_sample_size_and_uniformity(spark):
    n = 2000
    ids = spark.range(n).selectExpr("concat('u', cast(id as string)) as unique_id")
    target = 50_000
    df = random_pairs(ids, target_rows=target, seed=11)
    rows = df.collect()
    assert abs(len(rows) - target) <= 3 * math.sqrt(target)
    assert len({(r.unique_id_l, r.unique_id_r) for r in rows}) == len(rows)
    # Share of pairs whose ids end in the same digit: population share is known exactly.
    same = sum(1 for r in rows if r.unique_id_l[-1] == r.unique_id_r[-1])
    per_digit = n // 10
    pop_share = 10 * per_digit * (per_digit - 1) / 2 / (n * (n - 1) / 2)
    se = math.sqrt(pop_share * (1 - pop_share) / len(rows))
    assert abs(same / len(rows) - pop_share) <= 4 * se


def test_drawn_pairs_are_not_broadcast(spark, capsys):
    ids = spark.range(300).select(F.format_string("n%03d", "id").alias("unique_id"))
    pairs = random_pairs(ids, 1e8)
    pairs.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "BroadcastHashJoin [i#" not in plan and "BroadcastHashJoin [j#" not in plan
    assert pairs.distinct().count() == 300 * 299 // 2
