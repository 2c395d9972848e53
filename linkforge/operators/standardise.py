"""Standardise raw person records into nodes.

A node is the newest version of one record id with the derived columns that
blocking and comparison read: standardised names, postcode halves, date-of-birth
slices, a lat/long struct and Double Metaphone codes.  Everything except the
phonetic codes is a single narrow projection; the codes are computed once per
distinct name and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.geo import lat_lng_struct
from linkforge.functions.phonetic import add_phonetic_codes
from linkforge.llm.tables import maybe_among

NODE_COLUMNS = [
    "unique_id", "cluster", "source_dataset", "full_name", "dob", "gender", "occupation", "birth_place",
    "postcode", "uncorrupted_record", "snapshot_date", "recorded_at", "lat_lng",
    "surname_std", "forename1_std", "forename2_std", "forename3_std", "forename4_std", "forename5_std",
    "outward_postcode_std", "inward_postcode_std",
    "dob_year_month", "dob_month_day", "dob_year_day", "dob_year", "dob_day", "dob_month",
    "surname_dm", "forename1_dm", "forename2_dm",
]

# Names of the alternate phonetic codes kept on nodes for name comparison.
ALT_CODE_COLUMNS = ["surname_dm_alt", "forename1_dm_alt", "forename2_dm_alt"]


def newest_version_order() -> list:
    """Ordering that puts the current version of a record first."""
    return [
        F.col("snapshot_date").desc_nulls_last(),
        F.col("recorded_at").desc_nulls_last(),
        F.col("postcode").asc_nulls_last(),
        F.col("occupation").asc_nulls_last(),
    ]


def latest_versions(records: DataFrame, key: str = "unique_id") -> DataFrame:
    """One row per key: latest snapshot_date, then latest recorded_at; ties keep the smallest postcode, occupation.

    Only keys are counted for all rows.  Rows whose key occurs once stay where they
    are, and only those with several versions are shuffled and compared.
    """
    repeated = records.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    w = Window.partitionBy(key).orderBy(*newest_version_order())
    newest = maybe_among(records, repeated, key).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
    return maybe_among(records, repeated, key, absent=True).unionByName(newest)


def drop_prefixed(df: DataFrame, prefix: str = "num_") -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith(prefix)])


def name_tokens(full_name):
    """Lower-case, every non-letter to a space, split on spaces with empties dropped."""
    cleaned = F.trim(F.regexp_replace(F.lower(full_name), r"[^\p{L}]+", " "))
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def standardise_names(df: DataFrame, column: str = "full_name") -> DataFrame:
    """surname_std = last token, forename1_std..forename5_std = the first five tokens before it."""
    toks = name_tokens(F.col(column))
    out = df.withColumn("__toks", toks)
    n = F.size("__toks")
    out = out.withColumn("surname_std", F.when(n >= 1, F.element_at("__toks", -1)))
    for i in range(1, 6):
        out = out.withColumn(f"forename{i}_std", F.when(n - 1 >= i, F.get(F.col("__toks"), i - 1)))
    return out.drop("__toks")


def standardise_postcode(df: DataFrame, column: str = "postcode") -> DataFrame:
    """Upper-case, drop non-alphanumerics; with 5+ characters inward = last 3, outward = the rest."""
    clean = F.regexp_replace(F.upper(F.col(column)), "[^0-9A-Z]", "")
    ok = F.length(clean) >= 5
    return df.withColumn("__pc", clean).select(
        "*",
        F.when(ok, F.expr("substring(__pc, 1, length(__pc) - 3)")).alias("outward_postcode_std"),
        F.when(ok, F.expr("right(__pc, 3)")).alias("inward_postcode_std"),
    ).drop("__pc")


def dob_features(df: DataFrame, column: str = "dob") -> DataFrame:
    d = F.col(column)
    return df.select(
        "*",
        F.expr(f"left({column}, 7)").alias("dob_year_month"),
        F.expr(f"right({column}, 5)").alias("dob_month_day"),
        F.concat(F.expr(f"left({column}, 4)"), F.lit("-"), F.expr(f"right({column}, 2)")).alias("dob_year_day"),
        F.expr(f"left({column}, 4)").alias("dob_year"),
        F.expr(f"right({column}, 2)").alias("dob_day"),
        F.substring(d, 6, 2).alias("dob_month"),
    )


def standardise_nodes(records: DataFrame, with_alternate_codes: bool = True) -> DataFrame:
    """Raw records -> nodes, one per unique_id (see module docstring).

    With ``with_alternate_codes`` the alternate phonetic codes of surname and
    the first two forenames are kept as well; comparisons need them.
    """
    latest = latest_versions(drop_prefixed(records))
    nodes = latest.withColumn("lat_lng", lat_lng_struct(F.col("lat"), F.col("lng"))).drop("lat", "lng")
    nodes = standardise_names(nodes)
    nodes = standardise_postcode(nodes)
    nodes = dob_features(nodes)
    nodes = add_phonetic_codes(
        nodes,
        {"surname_std": "surname", "forename1_std": "forename1", "forename2_std": "forename2"},
        with_alternate=with_alternate_codes,
    )
    cols = NODE_COLUMNS + (ALT_CODE_COLUMNS if with_alternate_codes else [])
    return nodes.select(*cols)


def node_table(nodes: DataFrame) -> DataFrame:
    """The published node columns, without the alternate codes."""
    return nodes.select(*NODE_COLUMNS)
