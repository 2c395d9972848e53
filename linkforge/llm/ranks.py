"""Running totals and places of rows in groups and tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.tables import stored

_SLICE_BITS = 12


def running_totals(df: DataFrame, keys: list[str], order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys that come before in ``order``.

    ``order`` is an evenly spread 64-bit hash.  Its leading bits cut each group into
    4,096 slices that are summed on their own, so a group with most of all rows is
    dealt over many tasks and no window sees a whole group.
    """
    rows = df.withColumns({"_order": order, "_value": value.cast("long")})
    rows = rows.withColumn("_slice", F.shiftright("_order", 64 - _SLICE_BITS))
    sums = rows.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_slice").alias("_in"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("_slice") == F.col("_in")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    within = Window.partitionBy(*keys, "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return rows.join(sums, same).select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))


def numbered(df: DataFrame, name: str, *order: str | Column) -> DataFrame:
    """Add ``name``: each row's place in ``order`` over the whole table, from 1.

    Rows are ranged over partitions and sorted there.  Only the partitions' sizes are
    looked at together, so no task holds more than its share of the rows.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    # The id holds the partition above its lowest 33 bits, and the row's place there in them.
    part = F.shiftright("_place", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return ranged.join(F.broadcast(sizes), part == F.col("_part")).select(*df.columns, place.alias(name))
