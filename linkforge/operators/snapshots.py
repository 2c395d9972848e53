"""Monthly deliveries of source records: de-duplicated loads, current-record upserts, change history.

The current-record table holds, per record id, the newest row plus the set of
snapshot dates seen for the id.  Merging a delivery unions it with the table
and picks each id's row again, so applying deliveries one at a time or all at
once gives the same table, and merging the same delivery twice changes
nothing.  Picking is two grouped aggregations (both combined map-side), never
a window over an id, so an id with very many rows does not strain one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.tables import maybe_among
from linkforge.operators.comparisons import valid_date

# Fields whose change makes a new version of a record, in reporting order.
TRACKED_COLUMNS = ["full_name", "dob", "gender", "occupation", "birth_place", "postcode"]


def with_dob_valid(records: DataFrame) -> DataFrame:
    """Add dob_valid: true for a real calendar date written YYYY-MM-DD, false otherwise (null too)."""
    return records.withColumn("dob_valid", F.coalesce(valid_date(F.col("dob")), F.lit(False)))


def _tiebreak(cols: list[str]) -> Column:
    """Struct whose smallest value is the preferred row: postcode then occupation ascending, nulls last."""
    return F.struct(
        F.col("postcode").isNull().alias("__pn"), F.col("postcode").alias("__p"),
        F.col("occupation").isNull().alias("__on"), F.col("occupation").alias("__o"),
        *[F.col(c) for c in cols if c not in ("postcode", "occupation")],
        F.col("postcode"), F.col("occupation"),
    )


def pick_latest(rows: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key``: latest snapshot_date, then latest recorded_at, then the tiebreak."""
    latest = rows.groupBy(*key).agg(F.max(F.struct("snapshot_date", "recorded_at")).alias("__top"))
    top = rows.join(latest, key).where(
        (F.col("snapshot_date") == F.col("__top.snapshot_date"))
        & F.coalesce(F.col("recorded_at") == F.col("__top.recorded_at"), F.col("__top.recorded_at").isNull() & F.col("recorded_at").isNull())
    ).drop("__top")
    chosen = top.groupBy(*key).agg(F.min(_tiebreak([c for c in cols if c not in key])).alias("__row"))
    return chosen.select(*key, *[F.col(f"__row.{c}").alias(c) for c in cols if c not in key]).select(*cols)


def _state_rows(records: DataFrame, cols: list[str]) -> DataFrame:
    return records.select(*cols, F.array(F.col("snapshot_date")).alias("snapshots"))


def _reduce_state(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per unique_id: the preferred row and the set of its snapshot dates.

    Rows whose id occurs once are left as they are; only the others are shuffled.
    """
    repeated = rows.groupBy("unique_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    once = maybe_among(rows, repeated, "unique_id", absent=True).where("unique_id is not null and snapshot_date is not null")
    rows = maybe_among(rows, repeated, "unique_id")
    current = pick_latest(rows.select(*cols).distinct(), ["unique_id"], cols)
    dates = rows.select("unique_id", F.explode("snapshots").alias("d")).distinct().groupBy("unique_id").agg(
        F.array_sort(F.collect_set("d")).alias("snapshots")
    )
    return current.join(dates, "unique_id").unionByName(once)


def current_records(records: DataFrame) -> DataFrame:
    """Current-record table of all deliveries at once (columns of the records, plus snapshots)."""
    cols = records.columns
    return _reduce_state(_state_rows(records, cols), cols)


def merge_delivery(state: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery into the current-record table.

    New ids are inserted; an id's row is replaced only by a row of a later
    snapshot (or a preferred row of the same snapshot); an older delivery can
    add its date to the id's snapshot set but never its row.
    """
    cols = delivery.columns
    rows = _state_rows(delivery, cols)
    if state is not None:
        rows = state.select(*cols, "snapshots").unionByName(rows)
    return _reduce_state(rows, cols)


def with_version_columns(state: DataFrame, cols: list[str]) -> DataFrame:
    return state.select(
        *cols, F.size("snapshots").cast("int").alias("version_count"), F.array_min("snapshots").alias("first_snapshot")
    )


def _differs(c: str) -> Column:
    return ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))


def change_history(records: DataFrame) -> DataFrame:
    """Versions of each record: rows whose tracked fields differ from the id's previous kept row.

    The window runs over one id's snapshots, a short ordered list per id.
    """
    cols = records.columns
    per_snapshot = pick_latest(records.distinct(), ["unique_id", "snapshot_date"], cols)
    w = Window.partitionBy("unique_id").orderBy("snapshot_date")
    prev = per_snapshot.select("*", *[F.lag(c).over(w).alias(f"__prev_{c}") for c in TRACKED_COLUMNS],
                               F.row_number().over(w).alias("__n"))
    changed = F.filter(
        F.array(*[F.when(_differs(c), F.lit(c)) for c in TRACKED_COLUMNS]), lambda x: x.isNotNull()
    )
    any_change = reduce(lambda a, b: a | b, [_differs(c) for c in TRACKED_COLUMNS])
    versions = prev.where((F.col("__n") == 1) | any_change).select(
        "unique_id", F.col("snapshot_date").alias("valid_from"), "postcode", "occupation",
        F.when(F.col("__n") == 1, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    w2 = Window.partitionBy("unique_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(w2))
    return out.select(
        "unique_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "postcode", "occupation",
        "changed_columns",
    )
