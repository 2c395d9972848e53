"""Mix the sources of a corpus to target weights.

Each source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they come).  The exponent is found by bisection: the flattest mix
that repeats no source too often, or the most natural one that is diverse enough.
The weights are then met by whole passes over each source and one partial pass,
which takes documents in the order of a random permutation until its budget is
spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.ranks import running_totals
from linkforge.llm.tables import stored

_HALVINGS = 5
_ROUNDS = 5


def _bisected(sizes: DataFrame, passes: float, evenness: float | None) -> float:
    """The exponent for the token counts in ``sizes``.

    One query tries all exponents that several halvings could reach.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        step = (high - low) / 2**_HALVINGS
        tried = F.explode(F.array(*[F.lit(low + i * step) for i in range(2**_HALVINGS + 1)])).alias("a")
        tried = sizes.select("tokens", tried).withColumn("w", F.pow(F.col("tokens"), F.col("a")))
        total = F.sum("w")
        entropy = F.log(total) - F.sum(F.col("w") * F.log("w")) / total
        most = F.max(F.col("w") / F.col("tokens")) / F.min(F.col("w") / F.col("tokens"))
        even = F.when(F.count("*") > 1, entropy / F.log(F.count("*"))).otherwise(1.0)
        seen = tried.groupBy("a").agg(most.alias("passes"), even.alias("evenness")).orderBy("a").collect()
        if not seen:
            return 1.0
        if evenness is None:
            high = next((r["a"] for r in seen if r["passes"] <= passes * (1 + 1e-12)), 1.0)
            low = max(0.0, high - step)
        else:
            low = max((r["a"] for r in seen if r["evenness"] >= evenness - 1e-12), default=0.0)
            high = min(1.0, low + step)
    return high if evenness is None else low


def source_weights(
    sizes: DataFrame, passes: float = 2.0, evenness: float | None = None, budget: float | None = None
) -> DataFrame:
    """Target ``weight`` and number of ``passes`` of each source in ``sizes`` (``source``, ``tokens``)."""
    sizes = sizes.withColumn("tokens", F.greatest(F.col("tokens"), F.lit(1)).cast("double"))
    exponent = _bisected(sizes, passes, evenness)
    flat = sizes.withColumn("w", F.pow(F.col("tokens"), F.lit(exponent)))
    total, least = flat.agg(F.sum("w"), F.min(F.col("w") / F.col("tokens"))).first()
    per_weight = budget / total if budget is not None and total else 1 / least if least else 0.0
    return flat.select(
        "source",
        "tokens",
        (F.col("w") / F.lit(total or math.inf)).alias("weight"),
        F.round(F.col("w") * F.lit(per_weight) / F.col("tokens"), 9).alias("passes"),
    )


def mix_sources(
    docs: DataFrame,
    passes: float = 2.0,
    evenness: float | None = None,
    budget: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Documents as often as the mix reads them, with ``mix_weight``, ``mix_pass`` and ``mix_position``.

    ``evenness`` asks for an entropy of at least that share of the greatest possible
    one; without it, the mix is the flattest one in which no source is read more than
    ``passes`` times as often as the source read least.  ``budget`` is the number of
    words to read.  Without it, the mix is just long enough to read every document at
    least once, so nothing is lost.  Ordered by ``mix_position``, every stretch of the
    result holds the sources in about their target weights.

    Tokens are words between white space.  Documents without a source are a source
    of their own.  Null and empty texts count no words and go with their source.
    Rows without an id, and rows that share one, are put in order by their texts.
    Rows that repeat in id and text are read as often as they occur, and a partial pass
    takes all of them or none.  The added columns replace any of the same names.
    """
    added = ["mix_weight", "mix_pass", "mix_position"]
    keep = [c for c in docs.columns if c not in added]
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0))
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    counted = stored(docs.select(F.col(source_col).alias("source"), order.alias("order"), words.alias("words")), "words")
    weights = source_weights(counted.groupBy("source").agg(F.sum("words").alias("tokens")), passes, evenness, budget)
    weights = stored(weights, "source-weights")

    ranked = running_totals(counted, ["source"], F.col("order"), F.col("words"), "before")
    part = F.col("tokens") * (F.col("passes") - F.floor("passes"))
    budgets = weights.withColumnRenamed("source", "of")
    chosen = ranked.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where(F.col("before") < part)
    last = chosen.groupBy("of").agg(F.max("order").alias("last"))
    plan = weights.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "weight", "passes", "last")
    plan = stored(plan, "source-plan")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), order.alias("order"))
    rows = rows.join(plan, F.col("row").getField(source_col).eqNullSafe(F.col("source")))
    times = F.floor("passes") + F.when(F.col("order") <= F.col("last"), 1).otherwise(0)
    rows = rows.where(times > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), times.cast("int"))))
    spread = F.pmod(F.xxhash64("order", "pass"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    width = F.least(F.lit(1.0), F.col("passes") - F.col("pass") + 1)
    return rows.select(
        *[F.col("row").getField(c).alias(c) for c in keep],
        F.col("weight").alias("mix_weight"),
        F.col("pass").alias("mix_pass"),
        ((F.col("pass") - 1 + spread * width) / F.col("passes")).alias("mix_position"),
    )
