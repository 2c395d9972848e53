"""Document fingerprints: every shingle hash below a fixed fraction of the range.

Because the limit is the same for all texts, two fingerprints can be merged or
compared whatever the lengths of their documents, and the share of one document
that another contains can be read from them too.  Short documents keep at least a
few of their smallest hashes, so that no fingerprint is empty or left to chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.tables import packed, stored

SHINGLE = 5
FRACTION = 1 / 8
LEAST = 32
_LIMIT = -(1 << 63) + int(FRACTION * (1 << 64))


def sketch(text: Column) -> Column:
    """Sorted hashes of the five-word shingles that the fingerprint of ``text`` keeps.

    A text of fewer words is one shingle.
    """

    def kept(hashes: Column) -> Column:
        below = F.array_distinct(F.filter(hashes, lambda h: h < F.lit(_LIMIT)))
        smallest = F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST)
        return F.when(F.size(below) >= LEAST, F.array_sort(below)).otherwise(smallest)

    def shingles(words: Column) -> Column:
        first = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
        return F.transform(first, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))

    return _bound(F.split(text, r"\s+"), lambda words: _bound(shingles(words), kept))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _common(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Sizes of both sketches and of their overlap, below the limit that both cover."""

    def covers(s: Column) -> Column:
        last = F.element_at(s, -1)
        return F.when(F.size(s) < LEAST, F.lit((1 << 63) - 1)).otherwise(F.greatest(last, F.lit(_LIMIT - 1)))

    limit = F.least(covers(a), covers(b))

    def size(s: Column) -> Column:
        return F.size(F.filter(s, lambda h: h <= limit))

    return size(a), size(b), size(F.array_intersect(a, b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two sketches."""
    x, y, both = _common(a, b)
    return F.coalesce(F.try_divide(both, x + y - both), F.lit(0.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles behind ``a`` that are also behind ``b``."""
    x, _, both = _common(a, b)
    return F.coalesce(F.try_divide(both, x), F.lit(0.0))


def as_text(hashes: Column) -> Column:
    """A sketch as lowercase hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def followers(rows: DataFrame) -> DataFrame:
    """Each document's follower in ascending order; the last one's is the first.

    Keys are ranged over partitions and paired there; only the first key of each
    partition is looked at together.
    """
    keys = rows.select("doc", "text_hash", F.char_length("text").alias("chars")).distinct()
    keys = keys.repartitionByRange("doc", "text_hash").withColumn("part", F.spark_partition_id())
    keys = stored(keys, "ordered-keys")
    key = F.struct("doc", "text_hash")
    heads = keys.groupBy("part").agg(F.min(key).alias("head"))
    by_part = Window.orderBy("part")
    start = F.first("head").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = stored(heads.select("part", F.coalesce(F.lead("head").over(by_part), start).alias("head")), "next-heads")
    within = F.lead(key).over(Window.partitionBy("part").orderBy("doc", "text_hash"))
    pairs = keys.withColumn("next", within).join(heads, "part")
    return pairs.select("doc", "text_hash", "chars", F.coalesce("next", "head").alias("next"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy, and compare both and its follower.

    The edited copy has its last quarter of characters replaced by as many from the
    start of the next document in ascending id, or by all of it if it is shorter; the
    last document is followed by the first.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and ``edited_contained``,
    the share of the document that the edited copy still holds.  Null texts are
    empty; all empty texts have the same fingerprint.  Rows without an id come first.
    Rows with one id and different texts are ordered by a hash of the text; rows that
    repeat in full count as one document and get the same result.
    """
    rows = packed(docs.select(id_col, text_col), id_col, text_col)
    pairs = stored(followers(rows), "followers")
    texts = rows.select("doc", "text_hash", "text", sketch(F.col("text")).alias("sketch"))
    before = pairs.select(
        F.col("next.doc").alias("doc"),
        F.col("next.text_hash").alias("text_hash"),
        F.struct("doc", "text_hash").alias("of"),
        F.floor(F.col("chars") / 4).cast("int").alias("take"),
    )
    tails = texts.join(before.hint("shuffle_hash"), ["doc", "text_hash"])
    tails = tails.select(
        "of.doc",
        "of.text_hash",
        "take",
        F.substring("text", F.lit(1), F.col("take")).alias("tail"),
        F.col("sketch").alias("next_sketch"),
    ).dropDuplicates(["doc", "text_hash"])
    both = texts.join(tails.hint("shuffle_hash"), ["doc", "text_hash"])
    chars = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), chars - F.col("take")), "tail")
    both = both.select("doc", chars.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    both = both.withColumn("edited_sketch", sketch(F.col("edited")))
    return both.select(
        F.col("doc").alias("doc_id"),
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("edited_contained"),
    )
