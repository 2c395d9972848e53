"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from linkforge.llm.spelling import spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, times):
    rows = {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if _one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        rows[w] = (form, n, len(near), form and counts[form])
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    # Few letters, so that words are close to each other and hold the same pair of letters more than once.
    words = {"".join(rng.choices("aabcé", k=rng.randint(6, 9))) for _ in range(500)} | {"a" * 6, "a" * 7, "ab" * 4, "a" * 3000, "a" * 3001}
    counts = {w: rng.choice([5, 6, 30, 200]) for w in sorted(words)}
    texts = [(f"{w.replace('b', 'B')}, " * n, "own") for w, n in counts.items()]
    texts += [(None, None), ("", None), ("rareword 12 tiny tiny tiny tiny tiny", None)]
    found = spelling_variants(spark.createDataFrame(texts, "text string, word string").repartition(4)).collect()
    expected = _expected(counts, 5)
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    for r in found:
        root = r["word"]
        while expected[root][0]:
            root = expected[root][0]
        assert r["root"] == root


def test_long_chains_lead_to_one_root(spark):
    words = ["stone" + "s" * k for k in range(1, 8)]
    text = " ".join(w for k, w in enumerate(words) for _ in range(5 * 3**k))
    found = spelling_variants(spark.createDataFrame([(text,)], "text string"), times=3).collect()
    assert {r["root"] for r in found} == {words[-1]} and Counter(r["form"] is None for r in found)[True] == 1


def test_empty_table_and_limits(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(empty, shortest=3)
