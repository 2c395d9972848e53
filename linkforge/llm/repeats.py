"""Find windows of text that also start earlier, in passes over longer and longer grams.

A window of ``size`` tokens is known by the smallest hash among its grams, so
equal windows always share that gram.  Neighbouring windows with the same
smallest gram travel as one *run*, which is why a pass sends about two rows per
``size`` tokens through the shuffle instead of one per token.

Each pass looks only at windows that the pass before left open:

* a gram seen once: its windows are unique and leave;
* a gram always seen inside the same run: every run but the first is a repeat;
* a gram seen inside different runs: the first run of each kind stays open for
  the next pass, which compares longer grams.

The last pass uses whole windows as grams, so nothing stays open.  Keys that many
documents share shrink in partial aggregation before they are shuffled, and no
step gathers the documents of a group.  Grouped keys are stored before rows are
joined to them, which lets Spark split the join of a key with very many rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import grams
from linkforge.llm.tables import stored

REPEATED, FIRST, OPEN = 0, 1, 2
_RUN = "gram long, body long, doc long, text_hash long, start int, windows int"
_MARKS = ["doc", "text_hash"]


@dataclass(frozen=True)
class Windows:
    """What a window is: its tokens, its length and the gram length of each pass."""

    tokens: Callable[[grams.Texts], tuple[np.ndarray, np.ndarray]]
    size: int
    passes: tuple[int, ...]


def _marked(batch: pa.RecordBatch, first: int, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Marks of the documents from ``first`` on, with positions counted from the first one's start."""
    lists = batch.column(batch.schema.get_field_index("marks")).slice(first, len(starts))
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    level, start, windows, state = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
    return level, start + np.repeat(starts, size), windows, state


def _runs(how: Windows, level: int, only_grams: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size, k = how.size, how.passes[level]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in grams.texts(batch.column(batch.schema.get_field_index("text"))):
                tokens, ends = how.tokens(t)
                if len(tokens) < size:
                    continue
                starts = np.concatenate([[0], ends[:-1]])
                gram = grams.Sequence(tokens).grams(k)
                least = grams.window_minima(gram, size - k + 1)
                at = np.arange(len(least))
                length = ends - starts
                ok = at + size <= np.repeat(ends, length)[: len(least)]
                if level:
                    of, start, windows, state = _marked(batch, t.first, starts)
                    live = (of == level - 1) & (state == OPEN)
                    ok &= grams.covered(len(least), start[live], start[live] + windows[live])
                joined = np.zeros(len(least), bool)
                joined[1:] = ok[1:] & ok[:-1] & (least[1:] == least[:-1]) & (gram[: len(least) - 1] != least[:-1])
                first = np.flatnonzero(ok & ~joined)
                if not len(first):
                    continue
                if only_grams:
                    yield pa.record_batch({"gram": least[first].view(np.int64)})
                    continue
                after = np.append(joined[1:], False)
                last = np.flatnonzero(ok & ~after)
                body = grams.Sequence(grams.mix(tokens)).spans(first, last + size)
                row = np.repeat(np.arange(len(ends)), length)[first]
                pick = pa.array(t.first + row)
                yield pa.record_batch(
                    {
                        "gram": least[first].view(np.int64),
                        "body": body.view(np.int64),
                        "doc": batch.column(0).take(pick),
                        "text_hash": batch.column(1).take(pick),
                        "start": (first - starts[row]).astype(np.int32),
                        "windows": (last - first + 1).astype(np.int32),
                    }
                )

    return scan


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    return docs.join(marks.hint("shuffle_hash"), _MARKS, how)


def later_windows(docs: DataFrame, how: Windows) -> DataFrame:
    """Marks of every document that shares a window: ``doc``, ``text_hash`` and ``marks``.

    ``docs`` has the columns of :func:`linkforge.llm.tables.packed`.  Documents are
    ordered by ``doc``, then ``text_hash``; :func:`keep_mask` reads the marks.
    """
    docs = docs.select("doc", "text_hash", "text")
    found: DataFrame | None = None
    for level in range(len(how.passes)):
        if found is None:
            runs = docs.mapInArrow(_runs(how, level, False), _RUN)
            keys = docs.mapInArrow(_runs(how, level, True), "gram long")
        else:
            open_docs = found.where(F.exists("marks", lambda m: (m.level == level - 1) & (m.state == OPEN)))
            runs = stored(
                _with_marks(docs, open_docs, "inner").mapInArrow(_runs(how, level, False), _RUN), "open-runs"
            )
            keys = runs.select("gram")
        shared = stored(keys.groupBy("gram").count().where("count > 1").select("gram"), "shared-grams")
        runs = stored(runs.join(shared, "gram", "left_semi"), "shared-runs")
        firsts = runs.groupBy("gram", "body").agg(F.min(F.struct("doc", "text_hash", "start", "windows")).alias("at"))
        firsts = stored(firsts, "first-runs")
        kinds = stored(firsts.groupBy("gram").count().where("count > 1").select("gram"), "branching-grams")
        kinds = kinds.withColumn("state", F.lit(OPEN))
        firsts = firsts.join(kinds, "gram", "left").select("at.*", F.coalesce("state", F.lit(FIRST)).alias("state"))
        marks = (
            runs.select("doc", "text_hash", "start", "windows", F.lit(REPEATED).alias("state"))
            .unionByName(firsts)
            .select(*_MARKS, F.struct(F.lit(level).alias("level"), "start", "windows", "state").alias("mark"))
        )
        if found is not None:
            marks = marks.unionByName(found.select(*_MARKS, F.explode("marks").alias("mark")))
        found = stored(marks.groupBy(*_MARKS).agg(F.collect_list("mark").alias("marks")), "window-marks")
    return found


def keep_mask(batch: pa.RecordBatch, first: int, ends: np.ndarray, size: int) -> np.ndarray:
    """Which tokens lie in no window that also starts earlier."""
    starts = np.concatenate([[0], ends[:-1]])
    total = int(ends[-1]) if len(ends) else 0
    level, start, windows, state = _marked(batch, first, starts)
    place = level.astype(np.int64) * (total + 1) + start
    later = (state == REPEATED) & ~np.isin(place, place[state != REPEATED])
    return ~grams.covered(total, start[later], start[later] + windows[later] + size - 1)


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per document from joined bytes and each document's end."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(
        pa.binary()
    )


def rewritten(
    docs: DataFrame,
    marks: DataFrame,
    schema: str,
    columns: Callable[[pa.RecordBatch, grams.Texts], dict[str, pa.Array]],
) -> DataFrame:
    """All documents with the columns that ``columns`` makes from text and marks in place of the text."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.column(batch.schema.get_field_index("rest"))
            for t in grams.texts(batch.column(batch.schema.get_field_index("text"))):
                yield pa.record_batch({"rest": rest.slice(t.first, len(t.ends)), **columns(batch, t)})

    joined = _with_marks(docs, marks, "left")
    return joined.mapInArrow(rewrite, f"rest {docs.schema['rest'].dataType.simpleString()}, {schema}")
