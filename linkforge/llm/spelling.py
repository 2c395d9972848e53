"""Group the spelling variants of words: find words one edit apart and the likely correct form.

Pairs of words are found by pivotal grams.  Every word's bigrams are ordered from the
rarest to the commonest, and its first three (with all that equal the third) are its
prefix.  Two of them that don't overlap, chosen by dynamic programming to be as rare as
possible, are its pivots.  One edit can't touch both pivots, so for two words one edit
apart, the word whose prefix ends earlier in the order has a pivot in the other's prefix.
As the edit lies on one side of that pivot, the other side is equal: the pivot is as far
from that end in both words, and a few characters next to it agree too.  Pairs that meet
these limits are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm.tables import stored
from linkforge.llm.words import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]+"
_SHORTEST = 4
_BESIDE = 8


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts (``n``), with A to Z in lower case."""
    runs = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("run")
    return docs.select(runs).select(ascii_lower(F.col("run")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _rarest_pair(prefix: Column) -> Column:
    """The two grams of ``prefix`` with the smallest sum of ``freq`` whose places don't overlap.

    Goes through the grams by place and keeps the cheapest pair so far, the cheapest
    gram that can't overlap the next one, and the latest gram.
    """
    by_place = F.array_sort(F.transform(prefix, lambda g: F.struct(g["place"], g["freq"], g["gram"])))
    one = "struct<freq:bigint,place:int>"
    start = F.lit(None).cast(f"struct<pair:struct<freq:bigint,first:int,second:int>,free:{one},latest:{one}>")

    def step(best: Column, gram: Column) -> Column:
        latest = best["latest"]
        free = F.when(latest["place"] < gram["place"] - 1, F.least(best["free"], latest)).otherwise(best["free"])
        pair = F.struct(
            (free["freq"] + gram["freq"]).alias("freq"), free["place"].alias("first"), gram["place"].alias("second")
        )
        return F.struct(
            F.when(free.isNotNull(), F.least(best["pair"], pair)).otherwise(best["pair"]).alias("pair"),
            F.least(best["free"], latest).alias("free"),
            F.struct(gram["freq"].alias("freq"), gram["place"].alias("place")).alias("latest"),
        )

    pair = F.aggregate(by_place, start, step)["pair"]
    return F.filter(prefix, lambda g: g["place"].isin(pair["first"], pair["second"]))


def _indexed(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` with ``prefix``, ``pivots`` and ``last``, the end of the prefix in the order of grams."""
    letters = F.split("word", "")
    pairs = F.transform(F.slice(letters, F.lit(1), F.size(letters) - 1), lambda a, i: F.concat(a, F.get(letters, i + 1)))
    grams = words.select("word", "n", F.posexplode(pairs).alias("place", "gram"))
    # One row for each pair of letters of the alphabet at most.
    frequencies = F.broadcast(grams.groupBy("gram").agg(F.count("*").alias("freq")))
    gram = F.struct("freq", "gram", "place")
    words = grams.join(frequencies, "gram").groupBy("word", "n").agg(F.array_sort(F.collect_list(gram)).alias("grams"))
    third = F.get("grams", F.lit(2))
    words = words.withColumn("last", F.struct(third["freq"].alias("freq"), third["gram"].alias("gram")))
    prefix = F.filter("grams", lambda g: F.struct(g["freq"].alias("freq"), g["gram"].alias("gram")) <= F.col("last"))
    words = words.select("word", "n", "last", prefix.alias("prefix"))
    return words.withColumn("pivots", _rarest_pair(F.col("prefix")))


def _sides(words: DataFrame, grams: str) -> DataFrame:
    """Two rows for each gram: its distance from the start or the end of the word, and what stands on that side."""
    rows = words.select("word", "n", "last", F.char_length("word").alias("length"), F.explode(grams).alias("gram"))
    place = F.col("gram.place")
    first = F.greatest(place - _BESIDE, F.lit(0))
    before = F.struct(
        F.lit("start").alias("side"), place.alias("distance"), F.substring("word", first + 1, place + 2 - first).alias("piece")
    )
    after = F.struct(
        F.lit("end").alias("side"),
        (F.col("length") - place).alias("distance"),
        F.substring("word", place + 1, F.lit(_BESIDE + 2)).alias("piece"),
    )
    return rows.select("word", "n", "last", "length", F.explode(F.array(before, after)).alias("at")).select("*", "at.*").drop("at")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words exactly one inserted, deleted or replaced character apart.

    ``words`` has a row for each distinct ``word`` of at least four characters, and its
    count ``n``.  Returns ``word``, ``near`` and ``near_n``, the other word's count.
    """
    words = stored(_indexed(words), "indexed-words")
    key = ["side", "distance", "piece"]
    pivots = _sides(words, "pivots")
    others = _sides(words, "prefix").select(*key, *[F.col(c).alias(f"other_{c}") for c in ("word", "n", "last", "length")])
    close = (F.col("last") <= F.col("other_last")) & (F.abs(F.col("length") - F.col("other_length")) <= 1)
    edits = F.levenshtein("word", "other_word", 1)
    found = pivots.join(others, key).where(close & (edits == 1)).select("word", "n", "other_word", "other_n")
    pairs = found.select("word", F.col("other_word").alias("near"), F.col("other_n").alias("near_n"))
    turned = found.select(F.col("other_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each word that has a form.

    Every pass doubles the steps taken, and a form is always more frequent than its
    word, so the passes are few and end.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not links.join(onward, "root", "left_semi").limit(1).count():
            return links
        joined = links.join(onward, "root", "left")
        links = stored(joined.select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(
    docs: DataFrame, shortest: int = 6, least: int = 5, times: float = 5, text_col: str = "text"
) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is likely a variant of.

    Words are runs of Latin letters with A to Z in lower case, of at least ``shortest``
    characters (four or more) and ``least`` occurrences.  Two words are near if one
    inserted, deleted or replaced character turns one into the other.

    Returns ``word``, ``form`` (its most frequent near word, if that occurs at least
    ``times`` as often, else null; equal counts go to the first in code-point order),
    ``root`` (the last form that is reached from form to form, or the word itself),
    ``n``, ``n_near`` (number of near words) and ``form_n`` (count of ``form``).

    Null and empty texts have no words.  Repeated rows count as often as they occur.
    Other columns are not read, so their names don't matter.
    """
    if shortest < _SHORTEST or times <= 1:
        raise ValueError(f"words need at least {_SHORTEST} characters, and forms must be more frequent")
    words = word_counts(docs, text_col).where((F.char_length("word") >= shortest) & (F.col("n") >= least))
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    more = -F.col("best.less") >= F.col("n") * times
    rows = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(more, F.col("best.word")).alias("form"),
        F.when(more, -F.col("best.less")).alias("form_n"),
    )
    rows = stored(rows, "word-forms")
    rows = rows.join(_roots(rows.where("form is not null")), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
