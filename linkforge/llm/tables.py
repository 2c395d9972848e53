"""Stored steps and row packing shared by the text operators."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import work_dir

#: Setting that bounds the bytes of a batch sent to Python, and its value for texts: a worker holds
#: a batch, its copy and the result at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = 4 << 20

#: Session settings while a step is written.
_WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", BATCH_BYTES: str(TEXT_BATCH)}

NO_ID = -(1 << 63)

#: Numbers of 64 bits in the filter that ``maybe_among`` sends to every task, about 20 MB at most.
FILTER_WORDS = 1 << 19


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    The table cuts the lineage, so a lost executor costs only the running step,
    and the shuffle files behind it are given back as soon as it is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before: dict[str, str | None] = {}
    try:
        for key, value in _WHILE_WRITING.items():
            old = spark.conf.get(key, None)
            try:
                spark.conf.set(key, value)
            except PySparkException:
                continue
            before[key] = old
        df.write.mode("overwrite").parquet(path)
    finally:
        for key, old in before.items():
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)
    return spark.read.schema(df.schema).parquet(path)


def maybe_among(rows: DataFrame, kept: DataFrame, *keys: str, absent: bool = False) -> DataFrame:
    """The rows whose ``keys`` are among those of ``kept``, and a few others.

    With ``absent``, all remaining rows instead: none of them is in ``kept``.

    Used before an exact join, so that wide rows without a partner are not shuffled.
    It is a Bloom filter with one bit for each key and a fixed size.  With many times
    more keys than bits it lets nearly all rows pass, and the exact join does the work.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(64 * FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    taken = kept.select(F.shiftright(place, 6).alias("filter_word"), bit.alias("bit"))
    taken = taken.groupBy("filter_word").agg(F.bit_or("bit").alias("filter_bits"))
    hit = (F.shiftright(place, 6) == F.col("filter_word")) & (F.col("filter_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(taken), hit, "left_anti" if absent else "left_semi")


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc``, ``text_hash``, ``text`` and ``rest`` (all other columns as one struct).

    Packing keeps the caller's column names apart from those of an operator.
    ``doc`` and ``text_hash`` together name a row; rows that repeat in full are
    one document delivered several times.  A null text is empty,
    and rows without an id come before all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        F.struct(*others).alias("rest"),
    )


def unpacked(df: DataFrame, columns: list[str], text_col: str, *added: str) -> DataFrame:
    """The caller's columns in their order, then the columns an operator adds.

    An added column replaces a caller's column of the same name.
    """
    return df.select(
        *[
            F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c)
            for c in columns
            if c not in added
        ],
        *added,
    )
