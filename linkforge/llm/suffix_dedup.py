"""Remove byte strings that repeat across or within documents.

Every string of the length that counts as a repeat is grouped by the smallest hash of a
shorter gram inside it, and strings that overlap and share that gram travel as one run.
Groups that still hold more than one run are split by longer grams, up to the whole
string; what is still together then is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkforge.llm import grams
from linkforge.llm.repeats import Windows, binary_column, keep_mask, later_windows, rewritten
from linkforge.llm.tables import packed, unpacked


def _bytes(t: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
    return grams.BYTE_CODES[t.data], t.ends


def _depths(length: int) -> tuple[int, ...]:
    """Gram length of each sorting pass: a third, five sixths and all of the string."""
    return tuple(sorted({max(1, length // 3), max(1, length * 5 // 6), length}))


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Strings are judged on the text as given, so overlapping repeats all
    count, and none crosses the end of a document.

    Returns the given columns with ``text_col`` as binary (a cut may fall inside a
    character) and ``n_bytes``, ``n_removed`` and ``n_spans`` (stretches removed).
    Null texts are empty.  Rows without an id come first in the order.  Rows with
    one id and different texts are ordered by a hash of the text; rows that repeat
    in full count as one document and get the same result.
    """
    rows = packed(docs, id_col, text_col)
    how = Windows(_bytes, length, _depths(length))
    marks = later_windows(rows, how)

    def cut(batch: pa.RecordBatch, t: grams.Texts) -> dict[str, pa.Array]:
        keep = keep_mask(batch, t.first, t.ends, length)
        kept = np.concatenate([[0], np.cumsum(keep)])[t.ends]
        opens = ~keep
        opens[1:] &= keep[:-1] | np.isin(np.arange(1, len(keep)), t.starts)
        spans = np.diff(np.concatenate([[0], np.cumsum(opens)])[np.concatenate([[0], t.ends])])
        size = t.ends - t.starts
        return {
            "text": binary_column(t.data[keep], kept),
            "n_bytes": pa.array(size, pa.int64()),
            "n_removed": pa.array(size - np.diff(np.concatenate([[0], kept])), pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
        }

    cleaned = rewritten(rows, marks, "text binary, n_bytes long, n_removed long, n_spans long", cut)
    return unpacked(cleaned, docs.columns, text_col, "n_bytes", "n_removed", "n_spans")
