"""String similarity functions for pair comparison.

Jaccard, q-grams and cosine distance are JVM-side Spark expressions (higher
order functions over character or token arrays), so they stay inside
whole-stage code generation.  Jaro-Winkler has no Spark built-in; it runs as an
Arrow batch UDF beside the pair table (``add_jaro_winkler``), so the pair table
is not reshuffled, and compares a whole batch at once.  ``jaro_winkler_lookup``
builds the explicit table of distinct value pairs when that table is the
product.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names are rarely longer; one long string would make all others in its batch as slow.
_LONGEST = 20
_AT_ONCE = 1 << 14


def jaro_winkler(s1: str, s2: str, prefix_scale: float = 0.1, max_prefix: int = 4) -> float:
    """Jaro-Winkler similarity (Winkler 1990) over code points, case-sensitive.

    Jaro: matches are equal characters no further apart than
    floor(max(len)/2) - 1; transpositions are halved.  Winkler adds
    prefix_scale * (1 - jaro) for each common leading character, up to max_prefix.
    """
    if s1 == s2:
        return 1.0
    n1, n2 = len(s1), len(s2)
    if n1 == 0 or n2 == 0:
        return 0.0
    window = max(max(n1, n2) // 2 - 1, 0)
    used1 = [False] * n1
    used2 = [False] * n2
    matches = 0
    for i, ch in enumerate(s1):
        lo = max(0, i - window)
        hi = min(n2, i + window + 1)
        for j in range(lo, hi):
            if not used2[j] and s2[j] == ch:
                used1[i] = used2[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    half_transpositions = 0
    k = 0
    for i in range(n1):
        if used1[i]:
            while not used2[k]:
                k += 1
            if s1[i] != s2[k]:
                half_transpositions += 1
            k += 1
    t = half_transpositions / 2.0
    jaro = (matches / n1 + matches / n2 + (matches - t) / matches) / 3.0
    prefix = 0
    for a, b in zip(s1[:max_prefix], s2[:max_prefix]):
        if a != b:
            break
        prefix += 1
    return jaro + prefix * prefix_scale * (1.0 - jaro)


def string_arrays(values: Iterable[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """One array for each place in the strings, holding the code points there (0 beyond the end), and all lengths."""
    values = list(values)
    size = np.fromiter(map(len, values), np.int64, len(values))
    width = max(1, int(size.max(initial=0)))
    codes = np.array(values, f"U{width}").view(np.uint32).reshape(len(values), width)
    return list(np.ascontiguousarray(codes.T)), size


def jaro_winkler_arrays(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``jaro_winkler`` of many pairs of strings at once; those with a long string are compared one by one."""
    out = np.zeros(len(first))
    short = np.fromiter((len(a) <= _LONGEST and len(b) <= _LONGEST for a, b in zip(first, second)), bool, len(first))
    for k in np.flatnonzero(~short):
        out[k] = jaro_winkler(first[k], second[k])
    rows = np.flatnonzero(short)
    for start in range(0, len(rows), _AT_ONCE):
        some = rows[start : start + _AT_ONCE]
        out[some] = _jaro_winkler_of_short(first[some], second[some])
    return out


def _jaro_winkler_of_short(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The places already matched are the bits of one number per string, so each step takes a few array operations."""
    (a, n1), (b, n2) = string_arrays(first), string_arrays(second)
    window = np.maximum(np.maximum(n1, n2) // 2 - 1, 0)
    reach = int(window.max(initial=0))
    within = (np.int64(2) << (2 * window)) - 1
    used1, used2 = np.zeros(len(n1), np.int64), np.zeros(len(n1), np.int64)
    for i, letter in enumerate(a):
        free = np.zeros(len(n1), np.int32)
        for j in range(max(0, i - reach), min(len(b), i + reach + 1)):
            free |= np.left_shift(b[j] == letter, j, dtype=np.int32)
        free = free & (within << i >> window) & ~used2
        match = np.where(i < n1, free & -free, 0)
        used2 |= match
        used1 |= (match > 0).astype(np.int64) << i
    matches = np.bitwise_count(used1).astype(float)
    moved = np.zeros(len(n1))
    letters1, letters2, row = np.array(a), np.array(b), np.arange(len(n1))
    while used1.any():
        low1, low2 = used1 & -used1, used2 & -used2
        place1, place2 = np.bitwise_count(low1 - (low1 > 0)), np.bitwise_count(low2 - (low2 > 0))
        moved += (low1 > 0) & (letters1[place1, row] != letters2[place2, row])
        used1, used2 = used1 ^ low1, used2 ^ low2
    jaro = (matches / np.maximum(n1, 1) + matches / np.maximum(n2, 1) + (matches - moved / 2.0) / np.maximum(matches, 1)) / 3.0
    prefix, going = np.zeros(len(n1)), np.ones(len(n1), bool)
    for k in range(min(4, len(a), len(b))):
        going &= (a[k] == b[k]) & (k < n1)
        prefix += going
    similarity = np.where(matches > 0, jaro + prefix * 0.1 * (1.0 - jaro), 0.0)
    return np.where(np.asarray(first == second, bool), 1.0, similarity)


@F.pandas_udf(T.DoubleType())
def jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity of each pair, null if either string is; the smaller string comes first."""
    out = pd.Series(np.nan, index=a.index)
    known = (a.notna() & b.notna()).to_numpy(bool)
    x, y = a.to_numpy(object)[known], b.to_numpy(object)[known]
    turned = np.asarray(x > y, bool)
    out[known] = jaro_winkler_arrays(np.where(turned, y, x), np.where(turned, x, y))
    return out


def jaro_winkler_lookup(value_pairs: DataFrame) -> DataFrame:
    """(name_a, name_b, jaro_winkler) for the distinct non-null pairs, with name_a <= name_b."""
    canon = value_pairs.select(
        F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b")
    ).where(F.col("name_a").isNotNull() & F.col("name_b").isNotNull()).distinct()
    return canon.select("name_a", "name_b", jaro_winkler_udf("name_a", "name_b").alias("jaro_winkler"))


def add_jaro_winkler(pairs: DataFrame, specs: list[tuple]) -> DataFrame:
    """Add Jaro-Winkler columns to a pair table without reshuffling it.

    ``specs`` lists (left column, right column, output column[, condition]).
    The similarity runs in an Arrow batch UDF next to the data, on whole arrays
    of strings.  Rows failing the optional
    condition, or holding a null, send nulls to Python and get null (equal
    values get 1.0 without a call).
    """
    out = pairs
    for spec in specs:
        left, right, name = spec[0], spec[1], spec[2]
        need = F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
        if len(spec) > 3 and spec[3] is not None:
            need = need & spec[3]
        out = out.withColumn(
            f"__jwv_{name}", jaro_winkler_udf(F.when(need, F.col(left)), F.when(need, F.col(right)))
        )
        out = out.withColumn(
            name,
            F.when(F.col(left).isNull() | F.col(right).isNull(), F.lit(None).cast("double"))
            .when(F.col(left) == F.col(right), F.lit(1.0))
            .otherwise(F.col(f"__jwv_{name}")),
        ).drop(f"__jwv_{name}")
    return out


def code_points(col: Column) -> Column:
    """Array of the characters (Unicode code points) of a string."""
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)


def char_jaccard(left: Column, right: Column) -> Column:
    """|A ∩ B| / |A ∪ B| over the distinct characters of two strings; null when either is null."""
    a = F.array_distinct(code_points(left))
    b = F.array_distinct(code_points(right))
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return (
        F.when(left.isNull() | right.isNull(), F.lit(None).cast("double"))
        .when(union == 0, F.lit(1.0))
        .otherwise(inter.cast("double") / union.cast("double"))
    )


def qgrams(col: Column, q: int = 2) -> Column:
    """Overlapping q-grams of a string joined by one space; shorter strings stay as they are."""
    chars = code_points(col)
    n = F.size(chars)
    grams = F.transform(
        F.sequence(F.lit(1), n - F.lit(q) + 1),
        lambda i: F.array_join(F.slice(chars, i, q), ""),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).when(n < q, col).otherwise(F.array_join(grams, " "))


def word_tokens(col: Column) -> Column:
    """Lower-cased white-space tokens of a string, empty pieces dropped."""
    return F.filter(F.split(F.lower(col), r"\s+"), lambda t: t != "")


def cosine_distance(left: Column, right: Column) -> Column:
    """1 - a·b/(|a||b|) of the word-count vectors of two texts; null when either has no token."""
    ta = word_tokens(left)
    tb = word_tokens(right)

    def count_in(arr: Column, w: Column) -> Column:
        return F.size(F.filter(arr, lambda x: x == w)).cast("double")

    dot = F.aggregate(F.array_distinct(ta), F.lit(0.0), lambda acc, w: acc + count_in(ta, w) * count_in(tb, w))
    na = F.aggregate(F.array_distinct(ta), F.lit(0.0), lambda acc, w: acc + count_in(ta, w) * count_in(ta, w))
    nb = F.aggregate(F.array_distinct(tb), F.lit(0.0), lambda acc, w: acc + count_in(tb, w) * count_in(tb, w))
    return (
        F.when(left.isNull() | right.isNull() | (F.size(ta) == 0) | (F.size(tb) == 0), F.lit(None).cast("double"))
        .otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - dot / F.sqrt(na * nb)))
    )


def cross_pairs(left: Column, right: Column) -> Column:
    """Array of struct(_1, _2) for every combination of an element of ``left`` with one of ``right``."""
    return F.flatten(F.transform(left, lambda x: F.transform(right, lambda y: F.struct(x.alias("_1"), y.alias("_2")))))
