"""Quality by importance resampling: how much likelier a text is under a target model.

Two models of hashed word unigrams and bigrams are counted, one on texts known to be
good and one on all texts.  The log ratio of a document's probability under both is its
importance.  Adding Gumbel noise and keeping the highest sums draws documents without
replacement in proportion to that importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import grams
from linkforge.llm.tables import packed, stored, unpacked

BUCKETS = 10_000
_BINS = 1024


def _buckets(t: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all unigrams and bigrams, and the document of each."""
    w = grams.words(t)
    doc = np.repeat(np.arange(len(t.ends)), w.ends - w.starts)
    pair = np.flatnonzero(doc[1:] == doc[:-1]) if len(doc) else np.zeros(0, int)
    both = np.concatenate([w.codes, grams.Sequence(w.codes).spans(pair, pair + 2)])
    return (both % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([doc, doc[pair]])


def gram_shares(texts: DataFrame) -> np.ndarray:
    """Log share of each bucket among the hashed grams of all ``text`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in grams.texts(batch.column(0)):
                total += np.bincount(_buckets(t)[0], minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "n": total})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.ones(BUCKETS)
    for r in rows.collect():
        counts[r["bucket"]] += r["n"]
    return np.log(counts / counts.sum())


def _least_kept(keys: DataFrame, keep: int) -> float:
    """The ``keep``-th highest ``key``, found by counting in ever finer bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / _BINS
        place = F.least(F.floor((F.col("key") - low) / F.lit(width)), F.lit(_BINS - 1)) if width else F.lit(0)
        inside = keys.where(F.col("key").between(low, high)).groupBy(place.alias("bin"))
        bins = inside.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for r in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if above + r["n"] >= keep:
                break
            above += r["n"]
        if (r["low"], r["high"]) == (low, high):
            break
        low, high = r["low"], r["high"]
    return low if low is not None else 0.0


def resample_by_importance(
    docs: DataFrame, target: DataFrame, share: float = 0.5, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The given columns with ``log_ratio``, ``quality`` and ``drawn``.

    ``target`` holds good texts in a column ``text``.  ``log_ratio`` is the log
    importance of the document, and ``quality`` its mean over the document's grams as a
    value from 0 to 1, above 0.5 if the target model fits better.  ``drawn`` marks the
    sample: a ``share`` of all documents by the highest importance with Gumbel noise.

    Null and empty texts have importance 0.  Rows that repeat in full draw the same
    noise, so they are kept or left together, and the sample may exceed its share by
    those that tie with its last row.  Rows without an id are drawn like any others.
    """
    rows = packed(docs, id_col, text_col)
    ratio = gram_shares(target) - gram_shares(rows)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in grams.texts(batch.column(2)):
                bucket, doc = _buckets(t)
                total = np.bincount(doc, ratio[bucket], len(t.ends)).astype(float)
                mean = total / np.maximum(np.bincount(doc, minlength=len(t.ends)), 1)
                kept = {c: batch.column(i).slice(t.first, len(t.ends)) for i, c in enumerate(batch.schema.names)}
                yield pa.record_batch({**kept, "log_ratio": total, "quality": 1 / (1 + np.exp(-mean))})

    rest = rows.schema["rest"].dataType.simpleString()
    schema = f"doc long, text_hash long, text string, rest {rest}, log_ratio double, quality double"
    even = (F.pmod(F.xxhash64(F.lit(seed), "doc", "text_hash"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    weighed = rows.mapInArrow(weigh, schema).withColumn("key", F.col("log_ratio") - F.log(-F.log(even)))
    keys = stored(weighed.select("key"), "sampling-keys")
    keep = round(share * keys.count())
    drawn = F.lit(False) if not keep else F.col("key") >= F.lit(_least_kept(keys, keep))
    return unpacked(weighed.withColumn("drawn", drawn), docs.columns, text_col, "log_ratio", "quality", "drawn")
