"""Comparison levels, standardised columns and accuracy tables with expected values stated by hand."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from linkforge.operators import accuracy as acc
from linkforge.operators.clusters import THRESHOLD_NAMES, stability_raw
from linkforge.operators.comparisons import Comparison, comparison_vectors
from linkforge.operators.standardise import standardise_nodes

NAMES = "surname_std string, forename1_std string, forename2_std string, forename3_std string, forename4_std string, forename5_std string"


def _levels(spark, comparison, values, schema):
    """Level of each (left, right) pair of node values under one comparison."""
    rows, pairs = [], []
    for i, (left, right) in enumerate(values):
        rows += [(f"{i}-l", *left), (f"{i}-r", *right)]
        pairs.append((f"{i}-l", f"{i}-r", i))
    nodes = spark.createDataFrame(rows, f"unique_id string, {schema}")
    found = comparison_vectors(spark.createDataFrame(pairs, "unique_id_l string, unique_id_r string, i int"), nodes, [comparison])
    return [r[f"gamma_{comparison.name}"] for r in found.orderBy("i").collect()]


DATES = [
    ("1950-01-01", "1950-01-01"), ("1950-03-02", "1950-03-02"), ("1950-03-02", "1950-03-12"), ("1950-03-02", "1951-02-28"),
    ("1950-03-02", "1958-11-21"), ("1950-03-02", "1999-11-21"), ("1950-03-02", None), ("02/03/1950", "1950-03-02"),
]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("dob6", [4, 5, 3, 2, 1, 0, -1, 0]),
        ("dob4", [2, 3, 1, 0, 0, 0, -1, 0]),
        ("dob3", [2, 2, 1, 0, 0, 0, -1, 0]),
    ],
)
def test_date_levels(spark, kind, expected):
    assert _levels(spark, Comparison("dob", kind), [((a,), (b,)) for a, b in DATES], "dob string") == expected


def test_place_levels(spark):
    # One degree of latitude is about 111.2 km.
    def at(postcode, birth_place, lat):
        return postcode, birth_place, None if lat is None else (lat, 0.0)

    here = at("AB1 2CD", "Ayr", 50.0)
    values = [
        (here, at("AB1 2CD", "Bath", 59.0)), (here, at("AB1 2CE", "Bath", 50.04)), (here, at("AB1 2CE", "Bath", 50.4)),
        (here, at("ZZ1 2CE", "Ayr", 59.0)), (here, at("ZZ1 2CE", "Bath", 51.0)), (here, at("ZZ1 2CE", "Bath", 59.0)),
        (here, at("ZZ1 2CE", "Bath", None)), (here, at(None, None, 50.0)), (here, at(None, "Ayr", None)),
    ]
    schema = "postcode string, birth_place string, lat_lng struct<lat:double,long:double>"
    assert _levels(spark, Comparison("place", "place6"), values, schema) == [5, 4, 3, 2, 1, 0, 0, -1, 2]
    assert _levels(spark, Comparison("place", "place5"), values, schema) == [4, 3, 2, 0, 1, 0, 0, -1, -1]


def test_name_levels(spark):
    def jaro(kind):
        pairs = [("martha", "martha"), ("martha", "marhta"), ("dwayne", "duane"), ("dixon", "dicksonx"), ("ash", "birch"), ("ash", None)]
        return _levels(spark, Comparison("surname", kind), [((a,), (b,)) for a, b in pairs], "surname_std string")

    # Similarities 1, 0.961, 0.84, 0.813 and 0.51.
    assert jaro("jaro3") == [2, 2, 0, 0, 0, -1]
    assert jaro("jaro4") == [3, 3, 1, 1, 0, -1]


def test_inverted_name_levels(spark):
    def node(surname, forename, code=None):
        return surname, forename, None, None, None, None, code, None

    values = [
        (node("ash", "lee"), node("ash", "kim")), (node("ash", "lee"), node("lee", "ash")), (node("smith", "lee", "SM0"), node("smyth", "kim", "SM0")),
        (node("martha", "lee", "A"), node("marhta", "kim", "B")), (node("ash", "lee", "A"), node("birch", "kim", "B")), (node(None, "lee"), node("ash", "kim")),
    ]
    schema = f"{NAMES}, surname_dm string, surname_dm_alt string"
    assert _levels(spark, Comparison("surname", "name_inversion"), values, schema) == [3, 2, 1, 1, 0, -1]


def test_thinned_weights_and_truth_space(spark):
    weights = {0.5: 0.0, 0.9: 3.2, 1.0: 100.0, 0.0: -100.0, 2.0**-25: -25.0}
    rows = [(str(i), "z", float(p >= 0.5), p) for i, p in enumerate(weights)]
    labelled = spark.createDataFrame(rows, "unique_id_l string, unique_id_r string, clerical_match_score double, tf_adjusted_match_prob double")
    thinned = {r["unique_id_l"]: r["bf"] for r in acc.thin(labelled).collect()}
    assert [thinned[str(i)] for i in range(len(weights))] == pytest.approx(list(weights.values()))

    scores = [(0.9, 1.0), (0.9, 0.0), (0.6, 1.0), (0.2, 0.0), (0.2, None)]
    rows = [(str(i), "z", label, p, math.log2(p / (1 - p))) for i, (p, label) in enumerate(scores)]
    table = acc.truth_space(spark.createDataFrame(rows, f"{labelled.schema.simpleString()[7:-1].replace(':', ' ')}, bf double"))
    got = {r["truth_threshold"]: (r["TP"], r["FP"], r["FN"], r["TN"], r["precision"], r["recall"]) for r in table.collect()}
    assert got == {0.9: (1, 1, 1, 1, 0.5, 0.5), 0.6: (2, 1, 0, 1, pytest.approx(2 / 3), 1.0), 0.2: (2, 2, 0, 0, 0.5, 1.0)}


def test_clean_labels_keep_the_latest_scored_review(spark):
    day = datetime.datetime
    rows = [
        (1, "b", "tax", "a", "court", 1.0, " Jo  Day ", day(2024, 1, 1)), (2, "a", "court", "b", "tax", 0.0, "KIM", day(2024, 2, 1)),
        (3, "a", "court", "b", "tax", None, "lee", day(2024, 3, 1)), (4, "a", "court", "a", "court", 1.0, "lee", day(2024, 1, 1)),
        (5, "a", "court", "x", "tax", 1.0, "lee", day(2024, 1, 1)), (6, "c", "tax", "b", "tax", 1.0, " Jo  Day ", day(2024, 1, 1)),
    ]
    schema = "label_id long, unique_id_l string, source_dataset_l string, unique_id_r string, source_dataset_r string, clerical_match_score double, labeller string, labelled_at timestamp"
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "unique_id string")
    clean, aside = acc.clean_labels(spark.createDataFrame(rows, schema), nodes)
    columns = ["unique_id_l", "source_dataset_l", "unique_id_r", "clerical_match_score", "labeller", "review_count", "conflicting"]
    assert {tuple(r) for r in clean.select(*columns).collect()} == {
        ("a", "court", "b", 0.0, "kim", 3, True), ("b", "tax", "c", 1.0, "jo_day", 1, False),
    }
    assert {r["label_id"] for r in aside.collect()} == {4, 5}


def test_stability_of_cluster_sizes(spark):
    sizes = [8, 4, 4, 4, 4, 2, 2]
    counts = spark.range(1).select(*[F.lit("a").alias(n) for n in THRESHOLD_NAMES], *[F.lit(s).alias(f"{n}_count") for n, s in zip(THRESHOLD_NAMES, sizes)])
    row = stability_raw(counts).first()
    assert (row["num_different_cluster_sizes"], row["min_max_different_abs"], row["min_max_different_rel"]) == (3, 6, 4.0)
    assert row["cluster_stdev"] == pytest.approx(math.sqrt(24 / 7))


def test_standardised_names_postcodes_and_dates(spark, tiny_dir):
    records = spark.read.parquet(f"{tiny_dir}/person_records.parquet").limit(1)
    changes = {"full_name": "Éva-Maria  O'Neil", "postcode": " ab1-2cd", "dob": "1950-03-02"}
    row = standardise_nodes(records.withColumns({c: F.lit(v) for c, v in changes.items()})).first()
    assert [row[c] for c in ("forename1_std", "forename2_std", "forename3_std", "forename4_std", "surname_std")] == ["éva", "maria", "o", None, "neil"]
    assert (row["outward_postcode_std"], row["inward_postcode_std"], row["postcode"]) == ("AB1", "2CD", " ab1-2cd")
    assert [row[c] for c in ("dob_year", "dob_month", "dob_day", "dob_year_day", "dob_month_day")] == ["1950", "03", "02", "1950-02", "03-02"]
