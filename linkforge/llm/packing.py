"""Pack tokenised documents into training sequences with little padding.

Documents are cut at full sequence lengths; only the last piece of each is
shorter.  How many such pieces there are of each length is all that the packing
has to know, so the plan is made on that small table: a subset-sum search by
bitset finds the lengths that leave the least slack in a sequence, and the choice
is repeated for as long as the counts allow.  Pieces then look up their places by
length and rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import grams
from linkforge.llm.ranks import running_totals
from linkforge.llm.tables import stored

_MARK = "\x01"
_CACHED_WORDS = 1 << 20


def _parts(t: grams.Texts, w: grams.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the marks that close them split off: byte spans, and each document's end in parts.

    Only marks after an ASCII letter or digit or a letter from À to ÿ are split off.
    """
    data = t.data
    alone = (data >= 128) | ((data | 32) - 97 < 26) | (data - 48 < 10)
    stem = np.maximum.accumulate(np.where(alone, np.arange(1, len(data) + 1), 0))[w.end - 1]
    last = data[stem - 1]
    accent = (last >= 128) & (data[stem - 2] == 0xC3) & (last != 0x97) & (last != 0xB7)
    split = (stem > w.start) & (stem < w.end) & ((last < 128) | accent)
    place = np.arange(len(w.start)) + np.cumsum(split) - split
    start = np.zeros(len(w.start) + int(split.sum()), np.int64)
    end = start.copy()
    start[place], end[place] = w.start, np.where(split, stem, w.end)
    start[place[split] + 1], end[place[split] + 1] = stem[split], w.end[split]
    return start, end, np.concatenate([[0], np.cumsum(1 + split)])[w.ends]


class WordTokenizer:
    """Token ids of many texts, encoding each distinct word once.

    Fits tokenizers that drop white space and never join characters across it, nor
    letters with the marks after them.  Texts that spell out one of the tokenizer's
    added tokens, which may hold such marks, are encoded whole.  Known words are kept,
    up to a fixed number, for the batches that follow.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(path)
        self._mark = self._model.encode(_MARK, add_special_tokens=False).ids
        self._added = [token.content.encode() for token in self._model.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._known = grams.Places()
        self._starts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._used = 0

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._encode(words)
        first = len(self._known)
        self._known.add(codes)
        if len(self._known) >= len(self._starts):
            self._starts = np.append(self._starts, np.zeros(len(self._known) + 1, np.int64))
        if self._used + len(ids) > len(self._ids):
            self._ids = np.append(self._ids, np.zeros(self._used + len(ids), np.uint32))
        self._starts[first + 1 : len(self._known) + 1] = self._used + np.cumsum(sizes)
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)

    def _encode(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words joined, and the number of ids of each word.

        The words are encoded as one text with a control character between them.
        """
        text = f" {_MARK} ".join(new)
        if len(self._mark) != 1 or text.count(_MARK) != len(new) - 1:
            each = [e.ids for e in self._model.encode_batch(new, add_special_tokens=False)]
            return np.array([i for ids in each for i in ids], np.uint32), np.array([len(x) for x in each], np.int64)
        ids = np.array(self._model.encode(text, add_special_tokens=False).ids, np.uint32)
        marks = np.flatnonzero(ids == self._mark[0])
        sizes = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        return ids[ids != self._mark[0]], sizes

    def ids(self, t: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents joined, and each document's end."""
        ids, ends = self._word_ids(t)
        raw = t.data.tobytes()
        if not any(token in raw for token in self._added):
            return ids, ends
        each = np.split(ids, ends[:-1])
        for i, (a, b) in enumerate(zip(t.starts, t.ends, strict=True)):
            text = raw[a:b]
            if any(token in text for token in self._added):
                each[i] = np.array(self._model.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.cumsum([len(x) for x in each])

    def _word_ids(self, t: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
        starts, stops, doc_ends = _parts(t, grams.words(t))
        codes = grams.Sequence(grams.BYTE_CODES[t.data]).spans(starts, stops)
        codes, sample, word = np.unique(codes, return_index=True, return_inverse=True)
        place = self._known.find(codes)
        new = place < 0
        if new.any():
            raw, first = t.data.tobytes(), len(self._known)
            spans = zip(starts[sample[new]].tolist(), stops[sample[new]].tolist(), strict=True)
            self._learn(codes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            place[new] = np.arange(first, len(self._known))
        start, end = self._starts[place][word], self._starts[place + 1][word]
        ends = np.concatenate([[0], np.cumsum(end - start)])
        out = self._ids[np.repeat(start - ends[:-1], end - start) + np.arange(ends[-1])], ends[doc_ends]
        if len(self._known) > _CACHED_WORDS:
            self._forget()
        return out


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into pieces of at most ``length``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        for batch in batches:
            for t in grams.texts(batch.column(1)):
                ids, ends = model.ids(t)
                rows: list[tuple[int, int, int, int, int]] = []
                for i, (a, b) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)):
                    doc = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for s in range(0, len(doc), length):
                        piece = doc[s : s + length]
                        rows.append((t.first + i, s, len(piece), zlib.crc32(piece.tobytes()), len(doc)))
                doc, start, size, crc, total = (np.array(x, np.int64) for x in zip(*rows, strict=True))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).take(pa.array(doc)),
                        "start": start,
                        "length": size,
                        "ids_crc32": crc,
                        "doc_tokens": total,
                    }
                )

    columns = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return columns.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def least_slack(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` closest to the brim, the longest piece among them.

    Bit s of ``sums`` says whether some choice of pieces has total length s.
    """
    longest = max(counts)
    chosen, room = {longest: 1}, room - longest
    within, sums = (1 << (room + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((k for k in counts if k <= room), reverse=True):
        left, take = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & within
            left, take = left - take, 2 * take
    total = sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def packing_plan(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces: (length, first rank, number, first sequence, pieces a sequence, offset).

    The plan has a few rows for each distinct length, whatever the number of pieces.
    """
    counts, used, sequence = dict(counts), dict.fromkeys(counts, 0), 0
    plan = []
    while counts:
        chosen = least_slack(counts, length)
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for k, n in chosen.items():
            plan.append((k, used[k], n * times, sequence, n, offset))
            used[k] += n * times
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
            offset += k * n
        sequence += times
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's tokens, laid out in sequences of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  Each sequence is filled from 0 without
    gaps.  A null or empty text is a document of ``end_id`` alone.  Repeated rows are
    packed as often as they occur, and rows without an id like any other.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end_id, id_col, text_col), "token-pieces")
    ranked = running_totals(pieces, ["length"], F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(1), "rank")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        packing_plan(counts, length),
        "length long, first long, pieces long, first_sequence long, each long, first_offset long",
    )
    here = (F.col("rank") >= F.col("p.first")) & (F.col("rank") < F.col("p.first") + F.col("p.pieces"))
    turn = F.col("rank") - F.col("p.first")
    return (
        ranked.alias("r")
        .join(F.broadcast(plan.alias("p")), (F.col("r.length") == F.col("p.length")) & here)
        .select(
            "doc_id",
            "start",
            "r.length",
            "ids_crc32",
            "doc_tokens",
            (F.col("first_sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + turn % F.col("each") * F.col("r.length")).alias("offset"),
        )
    )
