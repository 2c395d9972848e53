"""Find documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same words are one class from the start.  Classes that agree on a band
of their MinHash values are compared by all of these values, and those that may reach
the threshold are joined into wide groups.  Any two similar texts are in one such group.

Within a wide group every text is compared with every other on its full shingle set.
Texts built on one template are often just below the threshold to most of their group,
so no member can stand for the others.  The pairs are compared as blocks of a matrix.
Only each text's links and what they connect leave a block, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import grams
from linkforge.llm.tables import maybe_among, packed, stored
from linkforge.operators.components import connected_components

SHINGLE = 5
BANDS, ROWS = 24, 4
STEP = 16
TOLERANCE = 1e-5
BLOCK_BYTES = 4 << 20
_MEMBER_BYTES = 4 << 10
_COLUMNS = 1 << 12
_HASHES = BANDS * ROWS
_FACTORS = grams.mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = grams.mix(np.arange(1001, _HASHES + 1001, dtype=np.uint64))
_NODE = "struct<doc:bigint,text_hash:bigint>"

#: From the values of a block's members: which of the left ones are like which of the right ones.
Alike = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def _shingles(t: grams.Texts) -> tuple[np.ndarray, np.ndarray, grams.Words]:
    """Shingle hashes of all documents joined and each one's start there; a short text is one shingle."""
    w = grams.words(t)
    size = np.maximum(w.ends - w.starts - SHINGLE + 1, 1)
    first = np.cumsum(size) - size
    start = np.repeat(w.starts - first, size) + np.arange(int(size.sum()))
    end = np.minimum(start + SHINGLE, np.repeat(w.ends, size))
    return grams.Sequence(w.codes).spans(start, end), first, w


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in grams.texts(batch.column(2)):
            codes, first, w = _shingles(t)
            least = np.empty((len(first), _HASHES), np.uint32)
            for i in range(_HASHES):
                least[:, i] = np.minimum.reduceat(codes * _FACTORS[i] + _SHIFTS[i], first) >> np.uint64(32)
            bands = least.reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
            for r in range(ROWS):
                keys = grams.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, r])
            offsets = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc": batch.column(0).slice(t.first, len(first)),
                    "text_hash": batch.column(1).slice(t.first, len(first)),
                    "same": grams.Sequence(w.codes).spans(w.starts, w.ends).view(np.int64),
                    "same_too": grams.Sequence(grams.mix(w.codes)).spans(w.starts, w.ends).view(np.int64),
                    "minima": pa.array([row.tobytes() for row in least], pa.binary()),
                    "bands": pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64)),
                }
            )


def least_matches(threshold: float, tolerance: float = TOLERANCE, step: int = STEP, hashes: int = _HASHES) -> dict[int, int]:
    """Matches that a pair needs after each number of compared values.

    With fewer, the posterior probability of a similarity of ``threshold`` or more,
    starting from a uniform prior, is below ``tolerance``.
    """
    needed = {}
    for n in range(step, hashes + 1, step):
        reached, m = (1 - threshold) ** (n + 1), 0
        while reached < tolerance:
            m += 1
            reached += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def _may_reach(threshold: float) -> Alike:
    """Whether two texts' MinHash values leave a similarity of ``threshold`` possible."""
    needed = least_matches(threshold)

    def alike(values: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        minima = np.frombuffer(b"".join(values), np.uint32).reshape(-1, _HASHES).T
        a, b = minima[:, left], minima[:, right]
        matches = np.zeros((len(left), len(right)), np.uint8)
        likely = left[:, None] != right
        for n, least in needed.items():
            part = slice(n - STEP, n)
            matches += (a[part, :, None] == b[part, None, :]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            likely &= matches >= least
            if not likely.any():
                break
        return likely

    return alike


def _reaches(threshold: float) -> Alike:
    """Whether two texts' shingle sets have a similarity of ``threshold`` or more."""

    def alike(values: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = np.array([len(v) // 8 for v in values])
        codes = np.frombuffer(b"".join(values), np.uint64)
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], np.repeat(np.arange(len(values)), sizes)[order]
        again = np.concatenate([[False], codes[1:] == codes[:-1], [False]])
        shared = again[1:] | again[:-1]
        column, owner = np.cumsum(~again[:-1] & shared)[shared] - 1, owner[shared]
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
            has = np.zeros((len(values), int(column[part][-1]) - start + 1), np.float32)
            has[owner[part], column[part] - start] = 1
            common += has[left] @ has[right].T
        common = common.astype(float)
        return common / (sizes[left][:, None] + sizes[right] - common) >= threshold

    return alike


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """``side``, ``doc`` and ``text_hash`` of each block's members, and their values.

    A block's rows are neighbours, but may lie in several batches.
    """
    numbers, values = np.zeros((6, 0), np.int64), []
    for batch in batches:
        numbers = np.concatenate([numbers, [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]], axis=1)
        values += batch.column(6).to_pylist()
        new = np.flatnonzero((numbers[:3, 1:] != numbers[:3, :-1]).any(axis=0)) + 1
        edges = [0, *new.tolist()]
        for start, end in zip(edges, edges[1:]):
            yield numbers[3:, start:end], values[start:end]
        numbers, values = numbers[:, edges[-1] :], values[edges[-1] :]
    if values:
        yield numbers[3:], values


def _roots(near: np.ndarray) -> np.ndarray:
    """The first member that each member is connected with."""
    root = np.arange(len(near))
    seen = ~near.any(axis=0)
    for i in range(len(near)):
        fresh = np.array([] if seen[i] else [i], int)
        while len(fresh):
            seen[fresh] = True
            root[fresh] = i
            fresh = np.flatnonzero(near[fresh].any(axis=0) & ~seen)
    return root


def _linked(members: DataFrame, alike: Alike) -> DataFrame:
    """Compare all members of each part with one another.

    ``members`` has ``part``, ``node`` and ``value``.  Returns ``node``, a ``root`` that it
    is connected with, and ``links``, the number of members alike, for each block in which
    it has any.  Each pair is in one block of its part, so the links of all blocks add up.

    Members are dealt into tiles of about ``BLOCK_BYTES`` by hash, and two tiles make a
    block.  So a large part spreads over many tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [np.zeros((5, 0), np.int64)], 0
        for (side, doc, text_hash), values in _blocks(batches):
            left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
            near = np.zeros((len(values), len(values)), bool)
            near[np.ix_(left, right)] = alike(values, left, right)
            near |= near.T
            np.fill_diagonal(near, False)
            links = near.sum(axis=1)
            root, some = _roots(near), links > 0
            found.append(np.stack([doc, text_hash, doc[root], text_hash[root], links])[:, some])
            rows += int(some.sum())
            if rows >= 10_000:
                yield result(found)
                found, rows = found[:1], 0
        yield result(found)

    def result(found: list[np.ndarray]) -> pa.RecordBatch:
        doc, text_hash, root, root_hash, links = np.concatenate(found, axis=1)
        ends = [pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["doc", "text_hash"]) for x, y in ((doc, text_hash), (root, root_hash))]
        return pa.record_batch({"node": ends[0], "root": ends[1], "links": pa.array(links)})

    size = F.sum(F.length("value") + _MEMBER_BYTES)
    parts = members.groupBy("part").agg(F.ceil(size / BLOCK_BYTES).alias("tiles"))
    dealt = members.join(parts, "part").withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    side = F.signum(F.col("own") - F.col("other")).cast("long").alias("side")
    blocks = dealt.select("part", low, high, side, "node.*", "value")
    blocks = blocks.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
    return blocks.mapInArrow(compare, f"node {_NODE}, root {_NODE}, links long")


def _band_members(first: DataFrame) -> DataFrame:
    """``part`` and ``node`` of all that share a band; bands with the same members are one part."""
    keyed = first.select("node", F.explode("bands").alias("part"))
    members = F.struct(F.count("*").alias("n"), F.min("code").alias("least"), F.bit_xor("code").alias("all"))
    coded = first.select(F.xxhash64("node").alias("code"), F.explode("bands").alias("part"))
    shared = coded.groupBy("part").agg(members.alias("members")).where("members.n > 1")
    shared = stored(shared.groupBy("members").agg(F.min("part").alias("part")).select("part"), "shared-bands")
    return maybe_among(keyed, shared, "part").join(shared, "part")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in grams.texts(batch.column(2)):
            codes, first, _ = _shingles(t)
            sets = [np.unique(x).tobytes() for x in np.split(codes, first[1:])]
            part, node = (batch.column(i).slice(t.first, len(sets)) for i in range(2))
            yield pa.record_batch({"part": part, "node": node, "value": pa.array(sets, pa.binary())})


def similar_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document and the number of texts similar to its own.

    Returns one row per document: ``doc``, ``text_hash``, ``class_id`` (smallest id in
    the class), ``class_text_hash`` and ``links``.  Documents without an id or with equal
    ids may be first in different classes, so only ``class_id`` and ``class_text_hash``
    together name a class.  ``links`` counts all other texts that reach the threshold with
    the document's own; texts with the same words count once.

    Null texts are empty, and all empty texts are alike.  A text under five words is
    one shingle.  Rows without an id sort before all others.  Rows that repeat in full
    are one document.
    """
    rows = packed(docs.select(id_col, text_col), id_col, text_col)
    texts = rows.select("doc", "text_hash", "text")
    schema = "doc long, text_hash long, same long, same_too long, minima binary, bands array<long>"
    signed = stored(texts.mapInArrow(_signatures, schema), "signatures")
    classes = signed.groupBy("same", "same_too").agg(F.min(F.struct("doc", "text_hash")).alias("node"))
    classes = stored(classes, "text-classes")
    node = F.struct("doc", "text_hash").alias("node")
    first = signed.select(node, "bands").join(classes.select("node"), "node").dropDuplicates(["node"])

    members = stored(_band_members(stored(first, "class-bands")), "band-members")
    minima = maybe_among(signed.select(node, F.col("minima").alias("value")), members, "node")
    members = members.join(minima, "node").dropDuplicates(["node", "part"]).select("part", "node", "value")
    likely = stored(_linked(stored(members, "member-signatures"), _may_reach(threshold)), "likely")
    wide = connected_components(likely, "node", "root").select("node", F.xxhash64("component").alias("part"))
    wide = stored(wide, "wide-groups")
    texts = maybe_among(texts.select(node, "text"), wide, "node")
    texts = texts.join(wide, "node").dropDuplicates(["node"]).select("part", "node", "text")
    sets = stored(texts.mapInArrow(_shingle_sets, f"part long, node {_NODE}, value binary"), "shingle-sets")
    links = stored(_linked(sets, _reaches(threshold)), "links")

    groups = connected_components(links, "node", "root")
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(groups, "node", "left").join(degree, "node", "left")
    known = known.select("same", "same_too", F.coalesce("component", "node").alias("first"), "links")
    return signed.join(known, ["same", "same_too"]).select(
        "doc",
        "text_hash",
        F.col("first.doc").alias("class_id"),
        F.col("first.text_hash").alias("class_text_hash"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    ).distinct()


def without_near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that come first in their class of similar texts, with their columns.

    Only documents that may have to go, or that are delivered several times, are shuffled.
    """
    node = ["doc", "text_hash"]
    classes = similar_classes(docs, threshold, id_col, text_col)
    rows = packed(docs, id_col, text_col)
    is_first = F.col("doc").eqNullSafe(F.col("class_id")) & F.col("text_hash").eqNullSafe(F.col("class_text_hash"))
    known = stored(classes.select(*node, is_first.alias("is_first")), "first-documents")
    repeated = rows.groupBy(*node).count().where("count > 1").select(*node)
    unsure = stored(known.where("not is_first").select(*node).unionByName(repeated), "unsure-documents")
    checked = maybe_among(rows, unsure, *node)
    checked = checked.join(known.where("is_first").hint("shuffle_hash"), node, "left_semi").dropDuplicates(node)
    rows = maybe_among(rows, unsure, *node, absent=True).unionByName(checked)
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in docs.columns])
