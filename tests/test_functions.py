"""Scalar helpers: string similarity, phonetic codes, distances."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from linkforge.functions.similarity import char_jaccard, cosine_distance, jaro_winkler, jaro_winkler_arrays, qgrams
from linkforge.functions.geo import haversine_km, lat_lng_struct


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("MARTHA", "MARHTA", 0.9611),
        ("DWAYNE", "DUANE", 0.84),
        ("DIXON", "DICKSONX", 0.8133),
        ("ABC", "ABC", 1.0),
        ("ABC", "XYZ", 0.0),
    ],
)
def test_jaro_winkler_known_values(a, b, expected):
    assert jaro_winkler(a, b) == pytest.approx(expected, abs=1e-3)


def test_jaro_winkler_symmetric_and_empty():
    assert jaro_winkler("JONES", "JOHNSON") == pytest.approx(jaro_winkler("JOHNSON", "JONES"))
    assert jaro_winkler("", "") in (0.0, 1.0)


def test_jaro_winkler_of_arrays_equals_single_pairs():
    rng = random.Random(3)
    names = ["".join(rng.choices("abcé", k=rng.randint(0, 12))) for _ in range(300)] + ["ab" * 20, "a" * 20, "a" * 21, ""]
    a, b = (np.array(rng.choices(names, k=20_000), object) for _ in range(2))
    assert jaro_winkler_arrays(a, b).tolist() == [jaro_winkler(x, y) for x, y in zip(a, b)]


def test_column_similarities(spark):
    df = spark.createDataFrame(
        [("ANNA", "ANNE", "farm worker", "farm labourer"), ("BOB", None, "clerk", "clerk")],
        "a string, b string, x string, y string",
    )
    rows = df.select(
        char_jaccard(F.col("a"), F.col("b")).alias("j"),
        qgrams(F.col("a"), 2).alias("q"),
        cosine_distance(F.col("x"), F.col("y")).alias("c"),
    ).collect()
    # Character sets {A, N} and {A, N, E}.
    assert rows[0]["j"] == pytest.approx(2 / 3)
    assert rows[0]["q"] == "AN NN NA"
    # One shared word out of two each: cosine similarity 1/2.
    assert rows[0]["c"] == pytest.approx(0.5)
    assert rows[1]["j"] is None
    assert rows[1]["c"] == pytest.approx(0.0, abs=1e-9)


def test_haversine(spark):
    df = spark.createDataFrame([(51.5, -0.12, 48.85, 2.35)], "a double, b double, c double, d double")
    km = df.select(haversine_km(lat_lng_struct(F.col("a"), F.col("b")), lat_lng_struct(F.col("c"), F.col("d")))).first()[0]
    assert math.isclose(km, 343.0, rel_tol=0.02)
