"""Exact nearest vectors by inner product, with branch and bound over dimensions.

Vectors lie in blocks, one array per dimension.  Scores grow a few dimensions at a
time.  What the dimensions still to come can add is bounded by the lengths of the
remaining parts of both vectors, so candidates that can no longer reach a query's
best scores drop out, and the arrays close ranks before the next step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS = 8192
_QUERIES = 1 << 14
_STEP = 8
_WIDE = 2.0**62
_LONG = np.iinfo(np.int64)


def _best(
    query: np.ndarray,
    block: np.ndarray,
    ids: np.ndarray,
    k: int,
    left: np.ndarray,
    scores: np.ndarray,
    query_rest: np.ndarray,
    block_rest: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best of the candidates ``left``; ties go to the smaller id.

    ``block`` has one row per dimension.  The two ``rest`` arrays hold the lengths of
    what is left of the query and of each candidate from a dimension on.
    """
    dims = len(query)
    # The lengths are rounded, by far less than this share of the greatest possible score.
    slack = 1.0 + 1e-12 * query_rest[0] * block_rest[0, left].max(initial=0.0) if dims else 1.0
    for d in range(0, dims, _STEP):
        part = slice(d, min(d + _STEP, dims))
        whole = len(left) == block.shape[1]
        scores = scores + query[part] @ (block[part] if whole else block[part, left])
        if part.stop < dims and len(left) > k:
            reach = query_rest[part.stop] * (block_rest[part.stop] if whole else block_rest[part.stop, left]) + slack
            sure = np.partition(scores - reach, len(left) - k)[len(left) - k]
            stay = scores + reach >= sure
            left, scores = left[stay], scores[stay]
    order = np.lexsort((ids[left], -scores))[:k]
    return left[order], scores[order]


def _long_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores of a few vectors, one per column, that machine integers can't add up; cut to the range of a long."""
    whole = [int(x) for x in query]
    scores = (sum(a * int(b) for a, b in zip(whole, v, strict=True)) for v in vectors.T)
    return np.array([min(max(s, _LONG.min), _LONG.max) for s in scores], np.int64)


def _integers(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers as integers; those too large for it, which only :func:`_long_scores` adds up, as 0."""
    return np.where(np.abs(numbers) < _WIDE, numbers, 0.0).astype(np.int64)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Lengths of what is left of each vector (a column) from every dimension on, cut to a value whose square is finite."""
    return np.sqrt(np.cumsum((np.clip(vectors, -1e100, 1e100) ** 2)[::-1], axis=0)[::-1])


def _scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``; null if any is missing or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double") * scale)
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(~F.coalesce(bad, F.lit(True)), numbers)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k highest inner products of each query row with every other row.

    Components count as ``floor(scale * x)``, so scores are exact whole numbers.
    Queries and candidates meet in blocks of fixed size, each pair of blocks in a
    task of its own.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.  Vectors that are null or hold a null or non-finite component, and rows
    without an id take no part.  Vectors are compared with those of their own length.
    Of several rows with one id, the one with the smallest vector counts.  A score
    beyond the range of a long counts as its largest or smallest value.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), _scaled(F.col(vector_col), scale).alias("v"), is_query.alias("asks")
    )
    rows = rows.where("v is not null").groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    rows = rows.withColumn("dims", F.size("v"))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, groups = -(-counts["all"] // _ROWS) or 1, -(-counts["asking"] // _QUERIES) or 1

    def dealt(side: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        hashed = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int"))
        return hashed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))))

    candidates = dealt(rows.select("id", "v", "dims"), "block", blocks, "group", groups)
    queries = dealt(rows.where("asks").select("id", "v", "dims"), "group", groups, "block", blocks)

    def search(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(given):
            ids = given["id"].to_numpy()
            vectors = np.ascontiguousarray(np.floor(np.stack(given["v"].to_numpy())).T)
            block = _integers(vectors)
            rest = _lengths(vectors)
            for query_id, v in zip(asking["id"], asking["v"], strict=True):
                query = np.floor(v)
                ends = _lengths(query)
                others = ids != query_id
                wide = others & (ends[0] * rest[0] >= _WIDE) if len(query) else np.zeros(len(ids), bool)
                left = np.flatnonzero(others & ~wide)
                at, scores = _best(_integers(query), block, ids, k, left, np.zeros(len(left), np.int64), ends, rest)
                if wide.any():
                    at = np.append(at, np.flatnonzero(wide))
                    scores = np.append(scores, _long_scores(query, vectors[:, wide]))
                    order = np.lexsort((ids[at], ~scores))[:k]
                    at, scores = at[order], scores[order]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["dims", "group", "block"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
    best = best.applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
