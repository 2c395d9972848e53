"""Persons, register links, group errors and reviewed clusters on small made-up records."""

import itertools

from linkforge.plans.persons import consolidated, errors_by_group, mutual_best, reviewed_clusters


def test_consolidated_record_takes_commonest_then_latest_then_smallest(spark):
    rows = [
        ("p", "Ann Ash", "1950-01-01", "female", "baker", "Ayr", " ", "2020-01-01", "tax"),
        ("p", "Ann Ash", "1950-01-02", "female", "nurse", None, "AB1", "2021-01-01", "court"),
        ("p", "A Ash", "1950-01-01", None, "baker ", "Bath", "AB2", "2021-01-01", "tax"),
        ("q", None, None, None, None, "", None, None, "tax"),
    ]
    schema = "person_id string, full_name string, dob string, gender string, occupation string, birth_place string, postcode string, recorded_at string, source_dataset string"
    got = {r["person_id"]: r for r in consolidated(spark.createDataFrame(rows, schema)).collect()}
    p, q = got["p"], got["q"]
    # Occupations tie by count, "baker " and "nurse" also by date; the birth place of the later record wins.
    assert (p["full_name"], p["dob"], p["gender"], p["occupation"], p["birth_place"], p["postcode"]) == (
        "Ann Ash", "1950-01-01", "female", "baker ", "Bath", "AB1",
    )
    assert (p["record_count"], p["registers"]) == (3, ["court", "tax"])
    assert p["conflicting_columns"] == ["full_name", "dob", "occupation", "birth_place", "postcode"]
    assert (q["record_count"], q["full_name"], q["conflicting_columns"]) == (1, None, [])


def test_links_are_mutual_best_matches(spark):
    rows = [
        ("a1", "b1", "A", "B", 0.9),
        ("a2", "b1", "A", "B", 0.95),  # b1 prefers a2, so a1 stays without a link to B
        ("a1", "c1", "A", "C", 0.85),
        ("a3", "b2", "A", "B", 0.9),
        ("a3", "b3", "A", "B", 0.9),  # a tie: the smaller id wins
        ("a1", "a2", "A", "A", 0.99),
    ]
    edges = spark.createDataFrame(rows, "unique_id_l string, unique_id_r string, source_dataset_l string, source_dataset_r string, score double")
    expected = {("A", "a2", "B", "b1", 0.95), ("A", "a1", "C", "c1", 0.85), ("A", "a3", "B", "b2", 0.9)}
    assert {tuple(r) for r in mutual_best(edges).collect()} == expected
    turned = edges.selectExpr(
        "unique_id_r as unique_id_l", "unique_id_l as unique_id_r", "source_dataset_r as source_dataset_l", "source_dataset_l as source_dataset_r", "score"
    )
    assert {tuple(r) for r in mutual_best(turned).collect()} == expected


def test_group_errors_match_pair_by_pair_counts(spark):
    nodes = [("1", "t1", "e1", "f"), ("2", "t1", "e1", None), ("3", "t1", "e2", "f"), ("4", "t2", "e1", "m"), ("5", "t3", "e3", None)]
    df = spark.createDataFrame(nodes, "unique_id string, cluster string, est_cluster string, gender string")
    expected = {g: [0, 0, 0, 0] for g in ("f", "m", None)}
    for _, _, _, g in nodes:
        expected[g][0] += 1
    for a, b in itertools.permutations(nodes, 2):
        expected[a[3]][1] += a[1] == b[1]
        expected[a[3]][2] += a[1] == b[1] and a[2] == b[2]
        expected[a[3]][3] += a[1] != b[1] and a[2] == b[2]
    got = {r["group_value"]: r for r in errors_by_group(df, ["gender"]).collect()}
    assert {g: [r["nodes"], r["true_partners"], r["found_partners"], r["wrong_partners"]] for g, r in got.items()} == expected
    assert (got["m"]["missed_rate"], got["m"]["wrong_rate"], got["f"]["missed_rate"]) == (None, 1.0, 0.75)


def test_decisions_overrule_scores(spark):
    ids = spark.createDataFrame([(x,) for x in "abcdefgh"], "unique_id string")
    pairs = "unique_id_l string, unique_id_r string"
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("d", "e")], pairs)
    decided = [("a", "b", 0.0), ("d", "e", 0.0), ("f", "g", 1.0), ("b", "h", 0.5)]
    decisions = spark.createDataFrame(decided, f"{pairs}, clerical_match_score double")
    clusters, again = reviewed_clusters(ids, links, decisions)
    assert {r["unique_id"]: tuple(r)[1:] for r in clusters.collect()} == {
        "a": ("a", "a", False, 1), "b": ("a", "a", False, 1), "c": ("a", "a", False, 0),
        "d": ("d", "d", True, 0), "e": ("d", "e", True, 0),
        "f": ("f", "f", True, 0), "g": ("g", "f", True, 0), "h": ("h", "h", False, 0),
    }
    assert [tuple(r) for r in again.collect()] == [("a", "b", "a")]
    unchanged, _ = reviewed_clusters(ids, links, decisions.limit(0))
    assert not unchanged.where("changed").count()
