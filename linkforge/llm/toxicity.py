"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so its score is the noisy-or of theirs.
Sentence weights are learned through that rule from document labels alone, and the
sentences to blame can then be pointed out.  Features are character grams of words,
which also catch forms of a word that training never saw.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm import grams
from linkforge.llm.tables import packed, unpacked

LETTERS = regex.compile(r"\p{L}+")
_SIZE = 5
_STEPS = 400


@lru_cache(1 << 14)
def _features(word: str) -> frozenset[str]:
    """Character grams of the letters in a word; a short word is one gram."""
    found = set()
    for letters in LETTERS.findall(word.lower()):
        marked = f"^{letters}$"
        found.update(marked[i : i + _SIZE] for i in range(max(1, len(marked) - _SIZE + 1)))
    return frozenset(found)


def _sentences(t: grams.Texts, w: grams.Words) -> np.ndarray:
    """Number of the sentence each word belongs to; a word that ends in . ! or ? closes one."""
    closes = np.isin(t.data[w.end - 1], np.frombuffer(b".!?", np.uint8))
    opens = np.zeros(len(closes) + 1, np.int64)
    opens[1:] = closes
    opens[w.starts] = 1
    return np.cumsum(opens[:-1]) - 1 if len(closes) else np.zeros(0, np.int64)


@dataclass
class ToxicityModel:
    """Weights of character grams in a sentence, and the score of a sentence without any."""

    bias: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)

    def word(self, word: str) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in _features(word))])


def train_toxicity_model(
    labelled: DataFrame, documents: int = 8000, features: int = 4000, label_col: str = "toxic", text_col: str = "text"
) -> ToxicityModel:
    """Fit a model on at most ``documents`` labelled texts, a quarter of them toxic if there are as many.

    ``features`` bounds the character grams with a weight: those most unevenly spread
    over the two labels.
    """
    rows = labelled.select(F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text")).dropna()
    sample = []
    for toxic, share in ((1, 4), (0, 1)):
        some = rows.where(F.col("toxic") == toxic).orderBy(F.xxhash64("text")).limit(documents // share - len(sample))
        sample += some.collect()
    if len({r["toxic"] for r in sample}) < 2:
        return ToxicityModel()
    label = np.array([r["toxic"] for r in sample])
    seen = (Counter(), Counter())
    for r in sample:
        found = set().union(*map(_features, set(r["text"].split())))
        # Toxic texts come first; of clean ones, only grams that those have matter.
        seen[r["toxic"]].update(found if r["toxic"] else found & seen[1].keys())
    size = np.bincount(label)
    ratio = {f: np.log((n + 0.5) / size[1]) - np.log((seen[0][f] + 0.5) / size[0]) for f, n in seen[1].items() if n >= 3}
    chosen = sorted(ratio, key=lambda f: (-ratio[f] * seen[1][f] ** 0.5, f))[:features]
    return _fitted([r["text"] for r in sample], label, {f: i for i, f in enumerate(f for f in chosen if ratio[f] > 1)})


def _fitted(texts: list[str], label: np.ndarray, index: dict[str, int]) -> ToxicityModel:
    """Gradient ascent on the likelihood of the labels under noisy-or."""
    sentence, column, document, count = [], [], [], 0
    row = 0
    for t in grams.texts(pa.array(texts)):
        w = grams.words(t)
        of = _sentences(t, w)
        raw = t.data.tobytes()
        for s, a, b in zip((of + count).tolist(), w.start.tolist(), w.end.tolist(), strict=True):
            for f in _features(raw[a:b].decode()):
                if f in index:
                    sentence.append(s)
                    column.append(index[f])
        doc = np.repeat(np.arange(len(t.ends)), w.ends - w.starts)
        document.append(row + doc[np.flatnonzero(np.diff(of, prepend=-1))])
        count += int(of[-1]) + 1 if len(of) else 0
        row += len(t.ends)
    sentence, column, document = np.array(sentence, int), np.array(column, int), np.concatenate(document)
    weights, bias = np.zeros(len(index)), -6.0
    square, bias_square = np.full(len(index), 1e-6), 1e-6
    for _ in range(_STEPS):
        p = 1 / (1 + np.exp(-np.bincount(sentence, weights[column], count) - bias))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(label)))
        pull = np.where(label == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[document] * p
        step = np.bincount(column, pull[sentence], len(index)) - 0.01 * weights
        square += step**2
        bias_square += pull.sum() ** 2
        weights += 0.3 * step / np.sqrt(square)
        bias += 0.3 * pull.sum() / np.sqrt(bias_square)
    return ToxicityModel(float(min(bias, -4.0)), {f: float(weights[i]) for f, i in index.items()})


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The given columns with ``score``, ``predicted`` (1 from ``threshold`` on) and ``toxic_sentences``.

    Whole texts are read.  ``toxic_sentences`` lists the sentences that reach the
    threshold on their own.  Null and empty texts score 0, and so do all texts if the
    model was trained on one label only.  Repeated rows and rows without an id are scored
    like others.
    """
    known = grams.WordValues(model.word, 1)
    rows = packed(docs, id_col, text_col).select("text", "rest")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in grams.texts(batch.column(0)):
                w = grams.words(t)
                of = _sentences(t, w)
                p = 1 / (1 + np.exp(-np.bincount(of, known.of(t, w)[:, 0]) - model.bias))
                first = np.flatnonzero(np.diff(of, prepend=-1))
                document = np.searchsorted(w.ends, first, "right")
                clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(t.ends))
                blamed: list[list[str]] = [[] for _ in t.ends]
                for s in np.flatnonzero(p >= threshold):
                    last = first[s + 1] - 1 if s + 1 < len(first) else len(w.end) - 1
                    blamed[document[s]].append(t.data[w.start[first[s]] : w.end[last]].tobytes().decode())
                total = 1 - np.exp(clean)
                yield pa.record_batch(
                    {
                        "text": batch.column(0).slice(t.first, len(t.ends)),
                        "rest": batch.column(1).slice(t.first, len(t.ends)),
                        "score": total,
                        "predicted": (total >= threshold).astype(np.int32),
                        "toxic_sentences": pa.array(blamed, pa.list_(pa.string())),
                    }
                )

    rest = rows.schema["rest"].dataType.simpleString()
    schema = f"text string, rest {rest}, score double, predicted int, toxic_sentences array<string>"
    return unpacked(rows.mapInArrow(score, schema), docs.columns, text_col, "score", "predicted", "toxic_sentences")
