"""Jobs that profile the node table and the score distribution.

These run before blocking and clustering choices are made: which values are
placeholders or heavy hitters, how large each candidate block would be, how
many distinct values a lookup will hold, and where the score quantiles lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkforge.operators import profiling
from linkforge.operators.blocking import CANDIDATE_KEYS
from linkforge.plans.common import nodes, scored_pairs

# Node columns of the value frequency profile.
PROFILED_COLUMNS = [
    "uncorrupted_record", "cluster", "dob", "birth_place", "gender", "occupation", "unique_id",
    "surname_std", "forename1_std", "forename2_std", "forename3_std", "forename4_std", "forename5_std",
    "postcode", "outward_postcode_std", "inward_postcode_std",
    "dob_year_month", "dob_month_day", "dob_year_day", "dob_year", "dob_month", "dob_day",
    "surname_dm", "forename1_dm", "forename2_dm",
]

# Node columns whose distinct counts size blocks and lookups.
DISTINCT_COLUMNS = [
    "surname_std", "forename1_std", "forename2_std", "postcode", "outward_postcode_std", "dob",
    "occupation", "birth_place", "surname_dm", "forename1_dm",
]

# Blocking columns searched for heavy-hitter values.
HEAVY_HITTER_COLUMNS = ["surname_std", "forename1_std", "postcode", "dob", "occupation", "birth_place"]


def profile_node_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 and bottom 20 values of each profiled node column with counts and shares."""
    return profiling.value_profile(nodes(spark, data_dir), PROFILED_COLUMNS)


def profile_blocking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest blocks of each candidate blocking key, with the pairs each key would make."""
    return profiling.block_profile(nodes(spark, data_dir), CANDIDATE_KEYS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values and exact non-null counts of node columns."""
    return profiling.distinct_counts(nodes(spark, data_dir), DISTINCT_COLUMNS)


def approx_frequent_values(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Values of blocking columns carried by at least 1 % of the nodes."""
    return profiling.frequent_values(nodes(spark, data_dir), HEAVY_HITTER_COLUMNS, min_share)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the distinct scored pairs' match probability."""
    return profiling.quantiles(scored_pairs(spark, data_dir).select("score"), "score")
