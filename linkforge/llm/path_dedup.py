"""Remove word passages that repeat across or within documents.

Windows of words are grouped by the smallest hash of a shorter run of words inside them,
then by longer runs up to the whole window.  Windows that are still together are the same
passage; their places tell which copy came first and which words a repeat covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkforge.llm import grams
from linkforge.llm.repeats import Windows, binary_column, keep_mask, later_windows, rewritten
from linkforge.llm.tables import packed, unpacked


def _words(t: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
    w = grams.words(t)
    return w.codes, w.ends


def _one_space_apart(t: grams.Texts, w: grams.Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    left = np.concatenate([[0], np.cumsum(keep)])[w.ends]
    start, end = w.start[keep], w.end[keep]
    gap = np.ones(len(start), np.int64)
    gap[left[np.diff(np.concatenate([[0], left])) > 0] - 1] = 0
    data = t.data.copy()
    data[end[gap == 1]] = 32
    return _chosen(t, data, grams.covered(len(data), start, end + gap))


def _as_written(t: grams.Texts, w: grams.Words, keep: np.ndarray) -> pa.Array:
    """Each document without its cut words and the white space after them; the rest stays as it is."""
    after = np.append(w.start, len(t.data))[1:]
    last = w.ends[w.ends > w.starts] - 1
    after[last] = t.ends[w.ends > w.starts]
    return _chosen(t, t.data, ~grams.covered(len(t.data), w.start[~keep], after[~keep]))


def _chosen(t: grams.Texts, data: np.ndarray, chosen: np.ndarray) -> pa.Array:
    return binary_column(data[chosen], np.concatenate([[0], np.cumsum(chosen)])[t.ends]).cast(pa.string())


def remove_repeated_passages(
    docs: DataFrame, words: int = 20, id_col: str = "doc_id", text_col: str = "text", keep_spacing: bool = False
) -> DataFrame:
    """Documents without the words of any passage of ``words`` words that also starts earlier.

    Words are runs of characters other than space, tab, line feed, vertical tab,
    form feed and carriage return.  Earlier means in a document with a smaller id,
    or before it in the same document.  Passages are judged on the text as given.

    Returns the given columns, with the kept words joined by one space as
    ``text_col``, and ``n_words`` and ``n_removed``.  With ``keep_spacing``, the text
    keeps its line breaks and other white space, and only loses that after a cut word.
    Null texts have no words and come back empty.
    Rows without an id come first in the order.  Rows with one id and different
    texts are ordered by a hash of the text; rows that repeat in full count as one
    document and get the same result.
    """
    rows = packed(docs, id_col, text_col)
    marks = later_windows(rows, Windows(_words, words, tuple(sorted({max(1, words * 3 // 10), words}))))

    def cut(batch: pa.RecordBatch, t: grams.Texts) -> dict[str, pa.Array]:
        w = grams.words(t)
        keep = keep_mask(batch, t.first, w.ends, words)
        left = np.concatenate([[0], np.cumsum(keep)])[w.ends]
        size = w.ends - w.starts
        return {
            "text": (_as_written if keep_spacing else _one_space_apart)(t, w, keep),
            "n_words": pa.array(size, pa.int64()),
            "n_removed": pa.array(size - np.diff(np.concatenate([[0], left])), pa.int64()),
        }

    cleaned = rewritten(rows, marks, "text string, n_words long, n_removed long", cut)
    return unpacked(cleaned, docs.columns, text_col, "n_words", "n_removed")
