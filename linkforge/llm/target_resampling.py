"""Draw documents so that the sample's words are spread like those of a target collection.

Word runs are hashed into buckets and counted in all documents and in the target.  A
bucket's gain is the log ratio of both shares; a document's weight is the mean gain of
its runs, read from one array.  Adding Gumbel noise and keeping the highest sums draws
documents without replacement in proportion to their importance.

How many to draw grows with the input, so the lowest score that is still drawn is
searched without sorting all scores: a quantile sketch proposes two scores around it,
exact counts outside them prove the bracket or widen it, and only the rows in between
are sorted.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm.ranks import numbered
from linkforge.llm.tables import NO_ID, stored
from linkforge.llm.words import ascii_lower

BUCKETS = 10_000
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SKETCH_ACCURACY = 10_000


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A to Z in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), ascii_lower)


def buckets(words: Column, longest: int) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words, repeats included."""

    def bucket(run: Column) -> Column:
        return (F.crc32(run) % BUCKETS).cast("int")

    def runs(n: int) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: bucket(F.concat_ws(" ", *[F.get(words, i + k) for k in range(n)])))

    return F.concat(F.transform(words, bucket), *[runs(n) for n in range(2, longest + 1)])


def _counts(texts: DataFrame, text_col: str, longest: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    found = texts.select(words(F.col(text_col)).alias("words")).select(F.explode(buckets(F.col("words"), longest)).alias("bucket"))
    counts = np.zeros(BUCKETS, np.int64)
    for r in found.groupBy("bucket").agg(F.count("*").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in all texts."""
    all_features, target_features = float(of_all.sum()) + BUCKETS, float(of_target.sum()) + BUCKETS
    ratios = (of_target + 1.0) * all_features / ((of_all + 1.0) * target_features)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def _gumbel(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, the same in each run for the same key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(even)))


def _bracket(scores: DataFrame, keep: int, total: int, margin: float) -> tuple[int, int, int]:
    """Two scores with the ``keep``-th highest between them, and how many rows lie above both."""
    share = 1 - keep / total
    while True:
        ends = F.percentile_approx("score", [max(0.0, share - margin), min(1.0, share + margin)], _SKETCH_ACCURACY)
        (low, high), least, most = scores.agg(ends, F.min("score"), F.max("score")).first()
        if margin >= 1:
            low, high = least, most
        above, below = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < keep <= total - below:
            return low, high, above
        margin = max(8 * margin, 1 / _SKETCH_ACCURACY)


def _last_drawn(scores: DataFrame, keep: int, total: int, margin: float) -> tuple[int, int, int]:
    """Score, id and text hash of the ``keep``-th row in the order of drawing."""
    low, high, above = _bracket(scores, keep, total, margin)
    inside = numbered(scores.where(F.col("score").between(low, high)), "place", F.desc("score"), "doc", "text_hash")
    return inside.where(F.col("place") == keep - above).select("score", "doc", "text_hash").first()


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    least_words: int = 20,
    seed: int = 2024,
    margin: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id of every document with ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` holds the texts that the sample should resemble, in a column ``text_col``.
    ``percent`` of the documents with at least ``least_words`` words are drawn; ``rank``
    numbers them from the highest score on and is null for all others.

    Null and empty texts have no features and weight 0.  Equal scores go to the smaller
    id, then to the smaller hash of the text.  Rows without an id come first among equal
    scores and take their noise from the text.  Rows that repeat in full are documents of
    their own with equal scores.  Other columns are not read, so their names don't matter.
    """
    gains = F.lit(bucket_gains(_counts(docs, text_col, longest), _counts(target, text_col, longest)))
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    key = F.coalesce(F.col(id_col).cast("string"), text_hash.cast("string"))
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        text_hash.alias("text_hash"),
        _gumbel(key, seed).alias("noise"),
        F.coalesce(words(F.col(text_col)), F.array().cast("array<string>")).alias("words"),
    )
    rows = rows.select("doc", "text_hash", "noise", F.size("words").alias("n_words"), buckets(F.col("words"), longest).alias("buckets"))
    gain = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + F.get(gains, b))
    rows = rows.select("doc", "text_hash", "noise", "n_words", F.size("buckets").cast("long").alias("n_features"), gain.alias("gain"))
    # The remainder is taken off first, so that the mean is floored without rounding.
    whole = F.col("gain") - F.pmod("gain", F.greatest("n_features", F.lit(1)))
    weight = F.coalesce(F.try_divide(whole, "n_features"), F.lit(0)).cast("long")
    rows = rows.select("doc", "text_hash", "n_words", "n_features", weight.alias("weight"), (weight + F.col("noise")).alias("score"))
    rows = stored(rows, "importance-scores")

    long_enough = F.col("n_words") >= least_words
    scores = rows.where(long_enough)
    total = scores.count()
    keep = percent * total // 100
    columns = [F.nullif("doc", F.lit(NO_ID)).alias(id_col), "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not keep:
        return rows.select(*columns, undrawn)
    last = _last_drawn(scores, keep, total, margin)
    until = F.struct(*[F.lit(last[c]).cast("long") for c in ("doc", "text_hash")])
    ties = (F.col("score") == last["score"]) & (F.struct("doc", "text_hash") <= until)
    drawn = long_enough & ((F.col("score") > last["score"]) | ties)
    ranked = numbered(rows.where(drawn), "rank", F.desc("score"), "doc", "text_hash")
    # Rows that repeat the last one in full may go beyond the share.
    rank = F.when(F.col("rank") <= keep, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).unionByName(rows.where(~drawn).select(*columns, undrawn))
