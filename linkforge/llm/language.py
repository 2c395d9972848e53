"""Language identification by words first, then by ever shorter character grams.

A word met in training is scored by its log frequency in each language.  A word that
was not is scored by its longest character grams that were, down to single letters.
A document's language is the one with the highest sum over its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm import grams
from linkforge.llm.tables import packed, unpacked

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
_LONGEST = 5


def _pieces(word: str, size: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words and of character grams, one for each language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    pieces: dict[str, np.ndarray]

    def score(self, text: str) -> np.ndarray:
        """Sums over the words of ``text`` per language, then the number of words."""
        total = np.zeros(len(self.languages) + 1)
        for word in LETTERS.findall(text.lower()):
            total[:-1] += self._word(word)
            total[-1] += 1
        return total

    def _word(self, word: str) -> np.ndarray | float:
        if word in self.words:
            return self.words[word]
        for size in range(_LONGEST, 0, -1):
            known = [self.pieces[p] for p in _pieces(word, size) if p in self.pieces]
            if known:
                return sum(known) / len(known)
        return 0.0


def _log_shares(counts: dict[str, Counter], least: int) -> dict[str, np.ndarray]:
    """Log frequencies in each language, relative to their mean, of what occurs ``least`` times or more.

    What a language lacks has the same small share in all, so that one with few texts does not gain by it.
    """
    total = sum(counts.values(), Counter())
    known = [x for x, n in total.items() if n >= least]
    if not known:
        return {}
    table = np.array([[c[x] for c in counts.values()] for x in known], float).reshape(len(known), len(counts))
    sums = table.sum(axis=0)
    table = np.log(table / np.maximum(sums, 1) + 0.5 / (sums.max() + 1))
    return dict(zip(known, table - table.mean(axis=1, keepdims=True), strict=True))


def train_language_model(labelled: DataFrame, documents: int = 2000, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit a model on a random sample of at most ``documents`` different labelled texts of each language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text", "lang"))
    # Only about twice the sample passes the hash, however many texts a language has.
    known = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("known"))
    share = F.lit(2.0 * documents) / F.greatest("known", F.lit(documents))
    near = rows.join(F.broadcast(known), "lang").where(F.shiftrightunsigned("hash", 11) < share * F.lit(2.0**53))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    sample = near.select("lang", "text", "hash").distinct().withColumn("place", place).where(F.col("place") <= documents)
    words: dict[str, Counter] = defaultdict(Counter)
    for r in sample.select("lang", "text").coalesce(8).toLocalIterator():
        words[r["lang"]].update(LETTERS.findall(r["text"].lower()))
    words = {lang: words[lang] for lang in sorted(words)}
    pieces: dict[str, Counter] = {lang: Counter() for lang in words}
    for lang, counts in words.items():
        for word, n in counts.items():
            for size in range(1, _LONGEST + 1):
                for p in _pieces(word, size):
                    pieces[lang][p] += n
    return LanguageModel(list(words), _log_shares(words, 3), _log_shares(pieces, 5))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The given columns with ``lang_pred`` and ``score``, its probability among the model's languages.

    Whole texts are read.  A text that is null or has no letter is ``und`` with score 0,
    and so is every text if the model was trained on nothing.  Of languages that tie, the
    first by name is returned.  Repeated rows and rows without an id are scored like others.
    """
    known = grams.WordValues(model.score, len(model.languages) + 1, most=1 << 20)
    names = np.array([*model.languages, UNKNOWN])
    rows = packed(docs, id_col, text_col).select("text", "rest")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in grams.texts(batch.column(0)):
                w = grams.words(t)
                sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(known.of(t, w), axis=0)])
                sums = sums[w.ends] - sums[w.starts]
                scored = (sums[:, -1] > 0.5) & (len(names) > 1)
                sums = sums[:, :-1] if len(names) > 1 else np.zeros((len(sums), 1))
                best = np.argmax(sums, axis=1)
                share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.record_batch(
                    {
                        "text": batch.column(0).slice(t.first, len(best)),
                        "rest": batch.column(1).slice(t.first, len(best)),
                        "lang_pred": pa.array(np.where(scored, names[best], UNKNOWN), pa.string()),
                        "score": np.where(scored, share, 0.0),
                    }
                )

    rest = rows.schema["rest"].dataType.simpleString()
    found = rows.mapInArrow(predict, f"text string, rest {rest}, lang_pred string, score double")
    return unpacked(found, docs.columns, text_col, "lang_pred", "score")
