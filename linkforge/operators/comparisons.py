"""Pairwise comparison levels (gamma values).

Every comparison maps a wide pair (``<c>_l``/``<c>_r`` columns) to an integer
level: -1 when its inputs are null, otherwise the first matching branch.  All
levels are Spark ``CASE`` expressions; only Jaro-Winkler similarity comes from
a lookup of distinct value pairs (see ``functions.similarity``), and the
distance bands read one haversine column computed once per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.functions.geo import haversine_km
from linkforge.functions.similarity import add_jaro_winkler
from linkforge.operators.pairs import with_node_columns

NAME_COLUMNS = ["surname_std", "forename1_std", "forename2_std", "forename3_std", "forename4_std", "forename5_std"]
# Standardised name column of each name comparison, and the prefix of its phonetic codes.
NAME_COMPARISONS = {"surname": "surname_std", "forename1": "forename1_std", "forename2": "forename2_std"}

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _l(c: str) -> Column:
    return F.col(f"{c}_l")


def _r(c: str) -> Column:
    return F.col(f"{c}_r")


def _either_null(c: str) -> Column:
    return _l(c).isNull() | _r(c).isNull()


def within_edits(a: Column, b: Column, n: int) -> Column:
    """Levenshtein distance <= n; the bounded form returns -1 above the limit."""
    return F.levenshtein(a, b, n).between(0, n)


def valid_date(c: Column) -> Column:
    """A real calendar date written YYYY-MM-DD."""
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parsed_date(c: Column) -> Column:
    """The date of a YYYY-MM-DD text, null for anything else."""
    return F.when(valid_date(c), F.try_to_date(c, "yyyy-MM-dd"))


# Node columns derived once per node rather than once per pair.
DERIVED_NODE_COLUMNS = {"dob_date": lambda: parsed_date(F.col("dob"))}


def with_derived_columns(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Add the derived node columns that ``columns`` asks for."""
    extra = [c for c in columns if c in DERIVED_NODE_COLUMNS and c not in nodes.columns]
    for c in extra:
        nodes = nodes.withColumn(c, DERIVED_NODE_COLUMNS[c]())
    return nodes


def day_difference(col: str = "dob") -> Column:
    """dob_l - dob_r in days, null unless both are valid dates (reads the per-node parsed date)."""
    return F.datediff(F.col(f"{col}_date_l"), F.col(f"{col}_date_r"))


def exact_level(col: str) -> Column:
    """-1 null, 1 equal as exact text, 0 otherwise."""
    return F.when(_either_null(col), -1).when(_l(col) == _r(col), 1).otherwise(0)


def name_inversion_level(comparison: str, jw_col: str) -> Column:
    """3 equal; 2 equal to another name column of the right node; 1 phonetic codes or JW >= 0.88; else 0."""
    x = NAME_COMPARISONS[comparison]
    others = [c for c in NAME_COLUMNS if c != x]
    inverted = reduce(lambda a, b: a | b, [F.coalesce(_l(x) == _r(o), F.lit(False)) for o in others])
    phon = F.coalesce(_l(f"{comparison}_dm") == _r(f"{comparison}_dm"), F.lit(False)) | F.coalesce(
        _l(f"{comparison}_dm_alt") == _r(f"{comparison}_dm_alt"), F.lit(False)
    )
    return (
        F.when(_either_null(x), -1)
        .when(_l(x) == _r(x), 3)
        .when(inverted, 2)
        .when(phon | F.coalesce(F.col(jw_col) >= 0.88, F.lit(False)), 1)
        .otherwise(0)
    )


def name_inversion_needs_jw(comparison: str) -> Column:
    """Rows whose inversion level depends on Jaro-Winkler (all earlier branches failed)."""
    x = NAME_COMPARISONS[comparison]
    others = [c for c in NAME_COLUMNS if c != x]
    inverted = reduce(lambda a, b: a | b, [F.coalesce(_l(x) == _r(o), F.lit(False)) for o in others])
    phon = F.coalesce(_l(f"{comparison}_dm") == _r(f"{comparison}_dm"), F.lit(False)) | F.coalesce(
        _l(f"{comparison}_dm_alt") == _r(f"{comparison}_dm_alt"), F.lit(False)
    )
    return ~inverted & ~phon


def jaro_level(col: str, jw_col: str, thresholds: tuple[float, ...]) -> Column:
    """len(thresholds)+1 levels: the top level for s >= thresholds[0], down to 0 below the last."""
    expr = F.when(_either_null(col), -1)
    top = len(thresholds)
    for i, t in enumerate(thresholds):
        expr = expr.when(F.col(jw_col) >= t, top - i)
    return expr.otherwise(0)


def dob_level_6(col: str = "dob", signed: bool = False, max_edits: int = 1) -> Column:
    """5 equal, 4 equal on 1 January, 3 within edits, 2 within a year, 1 within ten years, else 0."""
    diff = day_difference(col)
    d = diff if signed else F.abs(diff)
    eq = _l(col) == _r(col)
    return (
        F.when(_either_null(col), -1)
        .when(eq & (F.expr(f"right({col}_l, 5)") == "01-01"), 4)
        .when(eq, 5)
        .when(within_edits(_l(col), _r(col), max_edits), 3)
        .when(F.coalesce(d <= 365, F.lit(False)), 2)
        .when(F.coalesce(d <= 3650, F.lit(False)), 1)
        .otherwise(0)
    )


def dob_level_4(col: str = "dob", max_edits: int = 1) -> Column:
    eq = _l(col) == _r(col)
    return (
        F.when(_either_null(col), -1)
        .when(eq & (F.expr(f"right({col}_l, 5)") == "01-01"), 2)
        .when(eq, 3)
        .when(within_edits(_l(col), _r(col), max_edits), 1)
        .otherwise(0)
    )


def dob_level_3(col: str = "dob", max_edits: int = 1) -> Column:
    return (
        F.when(_either_null(col), -1)
        .when(_l(col) == _r(col), 2)
        .when(within_edits(_l(col), _r(col), max_edits), 1)
        .otherwise(0)
    )


def _near(km: str, limit: float) -> Column:
    return F.coalesce(F.col(km) < limit, F.lit(False))


def place_level_6(km: str = "km") -> Column:
    """5 same postcode, 4 < 5 km, 3 < 50 km, 2 same birth place, 1 < 150 km, else 0."""
    return (
        F.when(_either_null("postcode") & _either_null("birth_place"), -1)
        .when(F.coalesce(_l("postcode") == _r("postcode"), F.lit(False)), 5)
        .when(_near(km, 5), 4)
        .when(_near(km, 50), 3)
        .when(F.coalesce(_l("birth_place") == _r("birth_place"), F.lit(False)), 2)
        .when(_near(km, 150), 1)
        .otherwise(0)
    )


def place_level_5(km: str = "km") -> Column:
    return (
        F.when(_either_null("postcode"), -1)
        .when(_l("postcode") == _r("postcode"), 4)
        .when(_near(km, 5), 3)
        .when(_near(km, 50), 2)
        .when(_near(km, 150), 1)
        .otherwise(0)
    )


def postcode_level_3(col: str = "postcode", max_edits: int = 1) -> Column:
    return (
        F.when(_either_null(col), -1)
        .when(_l(col) == _r(col), 2)
        .when(within_edits(_l(col), _r(col), max_edits), 1)
        .otherwise(0)
    )


@dataclass(frozen=True)
class Comparison:
    """One comparison of a model: its name and the kind of level function."""

    name: str
    kind: str  # name_inversion, jaro3, jaro4, exact, dob6, dob4, dob3, place6, place5, postcode_exact


# The six comparisons of the main scoring model.
MAIN_COMPARISONS = [
    Comparison("surname", "name_inversion"),
    Comparison("forename1", "name_inversion"),
    Comparison("forename2", "name_inversion"),
    Comparison("occupation", "exact"),
    Comparison("dob", "dob6"),
    Comparison("place", "place6"),
]


def comparisons_for_levels(num_levels: dict[str, int], inversion_names: bool) -> list[Comparison]:
    """Comparison kinds of a preset model, chosen by each comparison's number of levels."""
    out = []
    for name in ["surname", "forename1", "forename2", "occupation", "dob", "place"]:
        n = num_levels.get(name)
        if n is None:
            continue
        if name in NAME_COMPARISONS:
            kind = "exact" if n == 2 else ("name_inversion" if inversion_names and n == 4 else f"jaro{n}")
        elif name == "occupation":
            kind = "exact"
        elif name == "dob":
            kind = {2: "exact", 3: "dob3", 4: "dob4", 6: "dob6"}[n]
        else:
            kind = {2: "postcode_exact", 5: "place5", 6: "place6"}[n]
        out.append(Comparison(name, kind))
    return out


def _source_column(c: Comparison) -> str:
    if c.name in NAME_COMPARISONS:
        return NAME_COMPARISONS[c.name]
    return c.name


def comparison_level(c: Comparison) -> Column:
    """The level expression of a comparison on a prepared wide pair table."""
    src = _source_column(c)
    if c.kind == "exact":
        return exact_level(src)
    if c.kind == "postcode_exact":
        return exact_level("postcode")
    if c.kind == "name_inversion":
        return name_inversion_level(c.name, f"__jw_{c.name}")
    if c.kind == "jaro3":
        return jaro_level(src, f"__jw_{c.name}", (0.94, 0.88))
    if c.kind == "jaro4":
        return jaro_level(src, f"__jw_{c.name}", (0.94, 0.88, 0.70))
    if c.kind == "dob6":
        return dob_level_6("dob")
    if c.kind == "dob4":
        return dob_level_4("dob")
    if c.kind == "dob3":
        return dob_level_3("dob")
    if c.kind == "place6":
        return place_level_6()
    if c.kind == "place5":
        return place_level_5()
    raise ValueError(f"unknown comparison kind {c.kind}")


def needed_node_columns(comparisons: list[Comparison]) -> list[str]:
    cols: list[str] = []

    def add(*cs: str) -> None:
        for c in cs:
            if c not in cols:
                cols.append(c)

    for c in comparisons:
        if c.kind == "name_inversion":
            add(*NAME_COLUMNS, f"{c.name}_dm", f"{c.name}_dm_alt")
        elif c.kind in ("jaro3", "jaro4", "exact"):
            add(_source_column(c))
        elif c.kind == "dob6":
            add("dob", "dob_date")
        elif c.kind.startswith("dob"):
            add("dob")
        elif c.kind == "postcode_exact":
            add("postcode")
        elif c.kind == "place6":
            add("postcode", "birth_place", "lat_lng")
        elif c.kind == "place5":
            add("postcode", "lat_lng")
    return cols


def prepare_pairs(pairs: DataFrame, nodes: DataFrame, comparisons: list[Comparison], extra: list[str] | None = None) -> DataFrame:
    """Wide pair table with every node column, distance and similarity the comparisons read."""
    cols = needed_node_columns(comparisons)
    for c in extra or []:
        if c not in cols:
            cols.append(c)
    wide = with_node_columns(pairs, with_derived_columns(nodes, cols), cols)
    return add_comparison_inputs(wide, comparisons)


def add_comparison_inputs(wide: DataFrame, comparisons: list[Comparison]) -> DataFrame:
    """Add the km and Jaro-Winkler helper columns to an already wide pair table."""
    if any(c.kind in ("place6", "place5") for c in comparisons):
        wide = wide.withColumn("km", haversine_km(F.col("lat_lng_l"), F.col("lat_lng_r")))
    specs = []
    for c in comparisons:
        if c.kind == "name_inversion":
            src = NAME_COMPARISONS[c.name]
            specs.append((f"{src}_l", f"{src}_r", f"__jw_{c.name}", name_inversion_needs_jw(c.name)))
        elif c.kind in ("jaro3", "jaro4"):
            src = NAME_COMPARISONS[c.name]
            specs.append((f"{src}_l", f"{src}_r", f"__jw_{c.name}", None))
    if specs:
        wide = add_jaro_winkler(wide, specs)
    return wide


def gamma_columns(comparisons: list[Comparison]) -> list[Column]:
    return [comparison_level(c).cast("int").alias(f"gamma_{c.name}") for c in comparisons]


def comparison_vectors(pairs: DataFrame, nodes: DataFrame, comparisons: list[Comparison] = MAIN_COMPARISONS,
                       keep: list[str] | None = None, extra_node_columns: list[str] | None = None) -> DataFrame:
    """Pairs (unique_id_l, unique_id_r, ...) -> the same rows with one gamma_<name> column per comparison.

    ``keep`` lists pair columns to carry through; ``extra_node_columns`` node
    columns to carry as ``<c>_l``/``<c>_r``.
    """
    keep = keep or [c for c in pairs.columns if c not in ("unique_id_l", "unique_id_r")]
    wide = prepare_pairs(pairs, nodes, comparisons, extra_node_columns)
    extra = []
    for c in extra_node_columns or []:
        extra += [f"{c}_l", f"{c}_r"]
    return wide.select("unique_id_l", "unique_id_r", *keep, *gamma_columns(comparisons), *extra)


JW_KINDS = ("name_inversion", "jaro3", "jaro4")


def level_before_similarity(c: Comparison) -> Column:
    """The level when it does not depend on Jaro-Winkler, else null."""
    x = NAME_COMPARISONS[c.name]
    if c.kind == "name_inversion":
        others = [o for o in NAME_COLUMNS if o != x]
        inverted = reduce(lambda a, b: a | b, [F.coalesce(_l(x) == _r(o), F.lit(False)) for o in others])
        phon = F.coalesce(_l(f"{c.name}_dm") == _r(f"{c.name}_dm"), F.lit(False)) | F.coalesce(
            _l(f"{c.name}_dm_alt") == _r(f"{c.name}_dm_alt"), F.lit(False)
        )
        return F.when(_either_null(x), -1).when(_l(x) == _r(x), 3).when(inverted, 2).when(phon, 1)
    top = 2 if c.kind == "jaro3" else 3
    return F.when(_either_null(x), -1).when(_l(x) == _r(x), top)


def level_from_similarity(c: Comparison, jw: Column) -> Column:
    """The level of a pair whose level is decided by its Jaro-Winkler similarity."""
    if c.kind == "name_inversion":
        return F.when(jw >= 0.88, 1).otherwise(0)
    if c.kind == "jaro3":
        return F.when(jw >= 0.94, 2).when(jw >= 0.88, 1).otherwise(0)
    return F.when(jw >= 0.94, 3).when(jw >= 0.88, 2).when(jw >= 0.70, 1).otherwise(0)


def marginal_level_counts(wide: DataFrame, comparisons: list[Comparison], keys: list[str]) -> DataFrame:
    """(key, level, pairs) of each comparison over a wide pair table, in one scan.

    Each pair contributes one row per comparison: its level when Spark
    expressions decide it, or else the (smaller, larger) value pair.  The
    group count collapses repeated value pairs map-side, so Jaro-Winkler runs
    once per distinct value pair of the table, and the pair table itself is
    never joined back.
    """
    from linkforge.functions.similarity import jaro_winkler_udf

    if any(c.kind in ("place6", "place5") for c in comparisons):
        wide = wide.withColumn("km", haversine_km(F.col("lat_lng_l"), F.col("lat_lng_r")))
    # Levels and value pairs are computed in a projection first and only then
    # exploded: level expressions nested inside the exploded array make one
    # very large generated method, which ran about 2.5 times slower.
    per_pair = []
    for i, c in enumerate(comparisons):
        if c.kind in JW_KINDS:
            x = NAME_COMPARISONS[c.name]
            pre = level_before_similarity(c)
            per_pair += [
                pre.cast("int").alias(f"__l{i}"),
                F.when(pre.isNull(), F.least(_l(x), _r(x))).alias(f"__a{i}"),
                F.when(pre.isNull(), F.greatest(_l(x), _r(x))).alias(f"__b{i}"),
            ]
        else:
            per_pair += [
                comparison_level(c).cast("int").alias(f"__l{i}"),
                F.lit(None).cast("string").alias(f"__a{i}"),
                F.lit(None).cast("string").alias(f"__b{i}"),
            ]
    entries = [
        F.struct(F.lit(k).alias("key"), F.col(f"__l{i}").alias("level"), F.col(f"__a{i}").alias("a"), F.col(f"__b{i}").alias("b"))
        for i, k in enumerate(keys)
    ]
    long = wide.select(*per_pair).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    # Stored once: both the decided and the open branches read it, and the pair scan must not run twice.
    from linkforge.session import checkpoint_dir

    checkpoint_dir(wide.sparkSession)
    grouped = long.groupBy("key", "level", "a", "b").agg(F.count(F.lit(1)).alias("pairs")).checkpoint(eager=True)
    decided = grouped.where(F.col("level").isNotNull()).select("key", "level", "pairs")
    open_ = grouped.where(F.col("level").isNull()).withColumn("__jw", jaro_winkler_udf("a", "b"))
    jw_pairs = [(c, k) for c, k in zip(comparisons, keys) if c.kind in JW_KINDS]
    if not jw_pairs:
        return decided.groupBy("key", "level").agg(F.sum("pairs").alias("pairs"))
    # One pass over the open value pairs: the similarity is computed once per row, the level by its key.
    level = F.coalesce(*[F.when(F.col("key") == k, level_from_similarity(c, F.col("__jw"))) for c, k in jw_pairs])
    resolved = open_.select("key", level.cast("int").alias("level"), "pairs")
    return decided.unionByName(resolved).groupBy("key", "level").agg(F.sum("pairs").alias("pairs"))
