"""Blocking: candidate pairs from ordered lists of equality rules.

A rule is a list of (left column, right column) equalities; nulls never match.
Each rule becomes one equi-join of the node table with itself, with the
residual ``l.unique_id < r.unique_id`` so every unordered pair appears once.
Rule i also carries the residual "meets no earlier rule", so the per-rule
outputs are disjoint and their union needs no de-duplicating shuffle; each pair
keeps the index of the first rule it meets (``match_key``, 0-based).  An OR of
rules in one join would lose the hash keys and become a cartesian product.

A block of n nodes makes n² / 2 pairs, so a common name or postcode is small as
input and huge as output.  Blocks above a set size are cut into tiles that meet
pairwise, each in its own join group, and no pair is lost.  Each rule's join gets
as many tasks as its pairs need, since the size of the nodes says little about that.  ``rule_pair_counts``
reports the pairs each rule would generate, from key counts alone, so an
exploding rule is found before any join runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.tables import stored
from linkforge.operators.pairs import possible_pairs
from linkforge.session import checkpoint_dir


#: Pairs for each node up to which a rule's pairs are joined to count them.
FEW_PAIRS = 2

#: Blocks of up to this many nodes make so few pairs for each node that they are not counted.
SMALL_BLOCK = 8

#: Pairs that a task of a rule's join makes on average, and the most tasks of such a join.
TASK_PAIRS = 2_000_000
MOST_TASKS = 5_000


@dataclass(frozen=True)
class Rule:
    """Equalities between a left node column and a right node column."""

    equalities: tuple[tuple[str, str], ...]

    @staticmethod
    def same(*cols: str) -> "Rule":
        return Rule(tuple((c, c) for c in cols))

    @property
    def symmetric(self) -> bool:
        return all(a == b for a, b in self.equalities)

    @property
    def self_mirrored(self) -> bool:
        """The rule reads the same with left and right swapped (true for crossed-name rules)."""
        return set(self.equalities) == {(b, a) for a, b in self.equalities}

    def columns(self) -> list[str]:
        seen = []
        for a, b in self.equalities:
            for c in (a, b):
                if c not in seen:
                    seen.append(c)
        return seen

    def sql(self) -> str:
        return " and ".join(f"l.{a} = r.{b}" for a, b in self.equalities)


def crossed_names(*extra: str) -> Rule:
    """Forename and surname phonetic codes swapped between the two nodes, plus equal extra columns."""
    return Rule((("forename1_dm", "surname_dm"), ("surname_dm", "forename1_dm")) + tuple((c, c) for c in extra))


# The ten blocking rules of the scoring model, in order.
SCORING_RULES: list[Rule] = [
    Rule.same("forename1_dm", "occupation", "dob_year"),
    Rule.same("postcode", "surname_dm"),
    Rule.same("postcode", "forename1_dm"),
    Rule.same("outward_postcode_std", "dob"),
    Rule.same("forename1_dm", "surname_dm", "forename2_std"),
    Rule.same("forename1_dm", "surname_dm", "birth_place"),
    Rule.same("forename1_dm", "surname_dm"),
    crossed_names("dob_year"),
    crossed_names(),
    Rule.same("outward_postcode_std", "surname_dm", "dob_year"),
]

# Blocking rules for comparing the preset models.
PRESET_RULES: list[Rule] = [
    Rule.same("outward_postcode_std", "dob"),
    Rule.same("postcode", "dob_year"),
    Rule.same("postcode", "dob_month"),
    Rule.same("postcode", "dob_day"),
    Rule.same("forename1_dm", "occupation", "dob_year"),
    Rule.same("forename1_dm", "surname_dm", "dob_year"),
]

# Wide rule set for scoring with the trained preset models.
WIDE_RULES: list[Rule] = [
    *[Rule.same("postcode", c) for c in ("dob_year", "dob_month", "dob_day", "forename1_dm", "forename2_dm", "surname_dm")],
    *[Rule.same("dob", c) for c in ("outward_postcode_std", "inward_postcode_std", "forename1_dm", "forename2_dm", "surname_dm")],
    *[
        Rule.same("forename1_dm", name, c)
        for c in ("dob_year", "dob_month", "dob_day", "inward_postcode_std", "outward_postcode_std")
        for name in ("occupation", "surname_dm")
    ],
    Rule.same("surname_std", "outward_postcode_std"),
    Rule.same("surname_std", "inward_postcode_std"),
    Rule.same("forename1_std", "forename2_std"),
]

# Strict agreement rules of the deterministic baseline, placed before SCORING_RULES.
STRICT_RULES: list[Rule] = [
    Rule.same("postcode", "dob", "forename1_dm"),
    Rule.same("dob", "forename1_dm", "forename2_dm", "surname_dm"),
    Rule.same("postcode", "forename1_dm", "forename2_dm", "surname_dm"),
    Rule.same("forename1_dm", "forename2_dm", "surname_dm", "occupation"),
    Rule.same("outward_postcode_std", "forename1_std", "surname_std"),
]

# Single-rule blocks used to train models by expectation-maximisation.
POSTCODE_DOB_RULE = Rule.same("dob", "postcode")
NAME_OCCUPATION_RULE = Rule.same("forename1_std", "surname_std", "occupation")

# Candidate keys profiled for block sizes.
CANDIDATE_KEYS: list[tuple[str, ...]] = [
    ("outward_postcode_std", "dob"),
    ("inward_postcode_std", "outward_postcode_std", "forename1_dm"),
    ("inward_postcode_std", "outward_postcode_std", "surname_dm"),
    ("forename1_dm", "surname_dm"),
    ("forename1_dm", "occupation", "dob_year"),
]


def _rules_columns(rules: list[Rule]) -> list[str]:
    cols: list[str] = []
    for r in rules:
        for c in r.columns():
            if c not in cols:
                cols.append(c)
    return cols


def wide_condition(rule: Rule, left_suffix: str = "_l", right_suffix: str = "_r") -> Column:
    """The rule on a wide pair table (``<c>_l``/``<c>_r``); null comparisons count as false."""
    parts = [F.col(f"{a}{left_suffix}") == F.col(f"{b}{right_suffix}") for a, b in rule.equalities]
    cond = reduce(lambda x, y: x & y, parts)
    if not rule.self_mirrored:
        # A swapped pair meets the mirrored rule; pairs are unordered.
        mirrored = reduce(lambda x, y: x & y, [F.col(f"{b}{left_suffix}") == F.col(f"{a}{right_suffix}") for a, b in rule.equalities])
        cond = cond | mirrored
    return F.coalesce(cond, F.lit(False))


def first_rule_met(rules: list[Rule], offset: int = 0) -> Column:
    """0-based index of the first rule a wide pair meets, null when none."""
    return F.coalesce(*[F.when(wide_condition(r), F.lit(i + offset)) for i, r in enumerate(rules)], F.lit(None).cast("int"))


def _side(nodes: DataFrame, cols: list[str], suffix: str, keep: list[str]) -> DataFrame:
    want = ["unique_id"] + [c for c in cols if c != "unique_id"] + [c for c in keep if c not in cols and c != "unique_id"]
    return nodes.select(*[F.col(c).alias(f"{c}{suffix}") for c in want])


def _all_equal(pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(a) == F.col(b) for a, b in pairs])


def _large_blocks(nodes: DataFrame, keys: list[tuple[str, ...]], tile: int) -> tuple[dict[tuple[str, ...], DataFrame], dict[tuple[str, ...], int]]:
    """(block, tiles) of the values of each key that more than ``tile`` nodes hold, and about how many pairs each key makes.

    Keys without such values are left out.  ``block`` is a hash of the value: values that
    share one are tiled alike, which costs no pair.
    """
    def held(at: int, key: tuple[str, ...]) -> Column:
        whole = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in key])
        return F.when(whole, F.struct(F.lit(at).alias("at"), F.xxhash64(*key).alias("block")))

    blocks = nodes.select(F.explode(F.array_compact(F.array(*[held(i, k) for i, k in enumerate(keys)]))).alias("k"))
    blocks = blocks.groupBy("k.at", "k.block").agg(F.count("*").alias("n")).where(F.col("n") > min(tile, SMALL_BLOCK))
    checkpoint_dir(nodes.sparkSession)
    blocks = blocks.checkpoint()
    large = blocks.where(F.col("n") > tile).select("at", "block", F.ceil(F.col("n") / tile).cast("int").alias("tiles"))
    size = F.col("n").cast("double")
    counts = blocks.groupBy("at").agg(F.max("n").alias("largest"), F.sum(size * size / 2).cast("long").alias("pairs")).collect()
    tiled = {keys[r["at"]]: large.where(F.col("at") == r["at"]).drop("at") for r in counts if r["largest"] > tile}
    return tiled, {keys[r["at"]]: r["pairs"] for r in counts}


def _spread_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], on: Column, pairs: int) -> DataFrame:
    """Inner join of rows with equal ``keys``, in as many tasks as about ``pairs`` pairs need."""
    tasks = min(MOST_TASKS, pairs // TASK_PAIRS + 1)
    if tasks > 1:
        lkeys, rkeys = zip(*keys, strict=True)
        left, right = left.repartition(tasks, *lkeys), right.repartition(tasks, *rkeys)
    return left.join(right, on, "inner")


def _tiled_join(left: DataFrame, right: DataFrame, equalities: list[tuple[str, str]], condition: Column,
                large: dict[tuple[str, ...], DataFrame], pairs: dict[tuple[str, ...], int]) -> DataFrame:
    """Inner join on column equalities in which large blocks meet in tiles.

    A large block is cut into rows of tiles on the left and columns of tiles on
    the right.  Each node is copied along the other side's tiles, so every pair
    of nodes meets in exactly one tile.
    """
    keys = [(f"{a}_l", f"{b}_r") for a, b in equalities]
    on = _all_equal(keys) & condition
    lkey, rkey = zip(*equalities, strict=True)
    # Two blocks that meet make no more pairs than both do by themselves.
    most = (pairs.get(lkey, 0) + pairs.get(rkey, 0)) // 2
    if lkey not in large and rkey not in large:
        return _spread_join(left, right, keys, on, most)
    none = next(iter(large.values())).limit(0)
    rows = large.get(lkey, none).withColumnRenamed("tiles", "__rows")
    cols = large.get(rkey, none).withColumnRenamed("tiles", "__cols")
    tiles = rows.join(cols, "block", "full_outer").withColumnRenamed("block", "__block")

    def dealt(side: DataFrame, key: tuple[str, ...], suffix: str, own: str, other: str) -> DataFrame:
        # block_pairs bounds the number of large blocks, so their table can be broadcast.
        found = side.join(F.broadcast(tiles), F.xxhash64(*[f"{c}{suffix}" for c in key]) == F.col("__block"), "left")
        found = found.withColumns({
            f"{own}_at": F.pmod(F.xxhash64(f"unique_id{suffix}"), F.coalesce(own, F.lit(1))).cast("int"),
            f"{other}_at": F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)),
        })
        return found.select(*side.columns, (F.col("__rows_at") * F.lit(1 << 32) + F.col("__cols_at")).alias(f"__tile{suffix}"))

    a, b = dealt(left, lkey, "_l", "__rows", "__cols"), dealt(right, rkey, "_r", "__cols", "__rows")
    tile = ("__tile_l", "__tile_r")
    return _spread_join(a, b, [*keys, tile], on & _all_equal([tile]), most).drop(*tile)


def block_pairs(nodes: DataFrame, rules: list[Rule], keep: list[str] | None = None, tile: int = 2000) -> DataFrame:
    """Candidate pairs (unique_id_l, unique_id_r, match_key) of the rules, each unordered pair once.

    ``keep`` lists extra node columns to carry as ``<c>_l``/``<c>_r``.  Blocks of
    more than ``tile`` nodes are joined in tiles of that size; above 2e8 nodes
    tiles grow, so that at most 100,000 blocks of a rule are large.
    """
    tile = max(tile, nodes.count() // 100_000)
    sides = {tuple(side) for r in rules for side in zip(*r.equalities, strict=True)}
    large, pairs = _large_blocks(nodes, sorted(sides), tile)
    keep = keep or []
    cols = _rules_columns(rules)
    left = _side(nodes, cols, "_l", keep)
    right = _side(nodes, cols, "_r", keep)
    parts = []
    for i, rule in enumerate(rules):
        conds = [F.col(f"{a}_l") == F.col(f"{b}_r") for a, b in rule.equalities]
        cond = F.col("unique_id_l") < F.col("unique_id_r")
        for earlier in rules[:i]:
            cond = cond & ~wide_condition(earlier)
        part = _tiled_join(left, right, list(rule.equalities), cond, large, pairs).withColumn("match_key", F.lit(i))
        parts.append(part)
        if not rule.self_mirrored:
            # The join finds (a, b) with a < b only in the orientation the keys name.
            mirror = [(b, a) for a, b in rule.equalities]
            mcond = F.col("unique_id_l") < F.col("unique_id_r")
            # Pairs that the first orientation already produced are excluded.
            mcond = mcond & ~F.coalesce(reduce(lambda x, y: x & y, conds), F.lit(False))
            for earlier in rules[:i]:
                mcond = mcond & ~wide_condition(earlier)
            parts.append(_tiled_join(left, right, mirror, mcond, large, pairs).withColumn("match_key", F.lit(i)))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    sel = ["unique_id_l", "unique_id_r", "match_key"]
    for c in keep:
        sel += [f"{c}_l", f"{c}_r"]
    return out.select(*sel)


def rule_pair_counts(nodes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule: pairs it meets and its largest block, from key counts only (no pair join).

    Symmetric rules: Σ n(n-1)/2 over keys with every column non-null, largest n.
    Crossed rules: for a key (x, y, ...) the pairs are n(x,y)·n(y,x) for x < y,
    and n(n-1)/2 when x = y; the largest block is the largest such product n(x,y)·n(y,x).
    """
    rows = []
    for i, rule in enumerate(rules):
        if rule.symmetric:
            cols = [a for a, _ in rule.equalities]
            nn = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in cols])
            counts = nodes.where(nn).groupBy(*cols).count()
            agg = counts.agg(
                F.sum(possible_pairs(F.col("count"))).alias("pairs_meeting"),
                F.max("count").cast("long").alias("largest_block"),
            )
        else:
            lcols = [a for a, _ in rule.equalities]
            rcols = [b for _, b in rule.equalities]
            nn = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in lcols])
            keyed = nodes.where(nn).groupBy(*[F.col(c).alias(f"k{j}") for j, c in enumerate(lcols)]).count()
            # The crossing side of key (x, y, e) is key (y, x, e): swap the first two.
            mirrored = keyed.select(
                F.col("k1").alias("k0"), F.col("k0").alias("k1"),
                *[F.col(f"k{j}") for j in range(2, len(lcols))], F.col("count").alias("count_r"),
            )
            joined = keyed.join(mirrored, [f"k{j}" for j in range(len(lcols))], "inner")
            agg = joined.agg(
                F.sum(
                    F.when(F.col("k0") < F.col("k1"), F.col("count") * F.col("count_r"))
                    .when(F.col("k0") == F.col("k1"), possible_pairs(F.col("count")))
                    .otherwise(0)
                ).cast("long").alias("pairs_meeting"),
                F.max(F.col("count") * F.col("count_r")).cast("long").alias("largest_block"),
            )
        rows.append(agg.select(F.lit(i).alias("rule_index"), "pairs_meeting", "largest_block"))
    return reduce(lambda a, b: a.unionByName(b), rows)


def _terms_of_new_pairs(rule: Rule, earlier: list[Rule]) -> dict[frozenset, int]:
    """How often to add the pairs that meet each set of equalities, so that those of ``rule`` but no earlier rule are left.

    This is inclusion and exclusion over the earlier rules.  Rules that are met together
    are one set of equalities, and equal sets cancel out, so few of them remain.
    """
    terms = Counter({frozenset(rule.equalities): 1})
    for other in earlier:
        for equalities, times in list(terms.items()):
            terms[equalities | frozenset(other.equalities)] -= times
    return {equalities: times for equalities, times in terms.items() if times}


def _pairs_meeting_all(nodes: DataFrame, sets: list[frozenset]) -> DataFrame:
    """(at, pairs): unordered node pairs that meet every equality of each set, from counts of the sets' key values.

    A set reads the same with both nodes swapped, so half of the ordered pairs with
    equal keys, less each node's pair with itself, are counted.  Keys are compared by
    two 64-bit hashes.
    """
    def key(columns: tuple[str, ...]) -> Column:
        return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))

    entries = []
    for at, equalities in enumerate(sets):
        left, right = zip(*sorted(equalities), strict=True)
        whole = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in {*left, *right}])
        sides = [(left, 1, 1, F.lit(1))] if left == right else [(left, 1, 0, (key(left) == key(right)).cast("int")), (right, 0, 1, F.lit(0))]
        for columns, is_left, is_right, itself in sides:
            entry = F.struct(
                F.lit(at).alias("at"), key(columns).alias("key"), F.lit(is_left).alias("l"), F.lit(is_right).alias("r"), itself.alias("itself")
            )
            entries.append(F.when(whole, entry))
    keys = nodes.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).groupBy("e.at", "e.key")
    counts = keys.agg(F.sum("e.l").alias("l"), F.sum("e.r").alias("r"), F.sum("e.itself").alias("itself"))
    ordered = F.sum(F.col("l").cast("decimal(19,0)") * F.col("r") - F.col("itself"))
    return counts.groupBy("at").agg((ordered / 2).cast("long").alias("pairs"))


def _first_rule_counts(nodes: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """(rule_index, pairs_new): pairs that meet each of the numbered rules and none before it, from key counts."""
    numbers = list(rules)
    terms = {i: _terms_of_new_pairs(rules[i], [rules[j] for j in numbers[:at]]) for at, i in enumerate(numbers)}
    sets = sorted({s for t in terms.values() for s in t}, key=sorted)
    times = [(i, sets.index(s), n) for i, t in terms.items() for s, n in t.items()]
    times = nodes.sparkSession.createDataFrame(times, "rule_index int, at int, times int")
    found = F.broadcast(times).join(_pairs_meeting_all(nodes, sets), "at")
    return found.groupBy("rule_index").agg(F.sum(F.col("times") * F.col("pairs")).alias("pairs_new"))


def new_pair_counts(nodes: DataFrame, rules: list[Rule], joined: Collection[int] = ()) -> DataFrame:
    """(rule_index, pairs_new): pairs that meet each rule and none before it.

    Only the pairs of the ``joined`` rules are built, which should be few; the others are
    counted from key values.  Each joined rule spares the many sets of equalities that it
    forms with the rest.  The rest is counted as if there were no joined rules, and every
    joined pair then moves from the rule it counts for there to the first that it meets.
    """
    if not all(r.self_mirrored for r in rules):
        raise ValueError("rules must read the same with both nodes swapped")
    others = {i: r for i, r in enumerate(rules) if i not in joined}
    counts = [_first_rule_counts(nodes, others)] if others else []
    if joined:
        pairs = block_pairs(nodes, [rules[i] for i in sorted(joined)], keep=_rules_columns(rules))
        counted = F.coalesce(*[F.when(wide_condition(r), F.lit(i)) for i, r in others.items()], F.lit(None).cast("int"))
        moves = pairs.select(first_rule_met(rules).alias("to"), counted.alias("from")).where("not (to <=> from)")
        moves = moves.groupBy("to", "from").agg(F.count(F.lit(1)).alias("n"))
        changes = F.inline(F.array(*[F.struct(F.col(c).alias("rule_index"), (F.col("n") * sign).alias("pairs_new")) for c, sign in (("to", 1), ("from", -1))]))
        counts.append(moves.select(changes).where("rule_index is not null"))
    return reduce(DataFrame.unionByName, counts).groupBy("rule_index").agg(F.sum("pairs_new").alias("pairs_new"))


def blocking_rule_pair_counts(nodes: DataFrame, rules: list[Rule]) -> DataFrame:
    """rule_index, pairs_meeting, pairs_new, pairs_cumulative, largest_block for each rule.

    Rules that meet few pairs for each node are joined to find their new pairs; all else comes from key counts.
    """
    meeting = stored(rule_pair_counts(nodes, rules), "pairs_meeting")
    most = FEW_PAIRS * nodes.count()
    few = [r["rule_index"] for r in meeting.where(F.coalesce("pairs_meeting", F.lit(0)) <= most).collect()]
    idx = nodes.sparkSession.range(len(rules)).select(F.col("id").cast("int").alias("rule_index"))
    out = (
        idx.join(meeting, "rule_index", "left")
        .join(new_pair_counts(nodes, rules, few), "rule_index", "left")
        .select(
            "rule_index",
            F.coalesce("pairs_meeting", F.lit(0)).cast("long").alias("pairs_meeting"),
            F.coalesce("pairs_new", F.lit(0)).cast("long").alias("pairs_new"),
            F.coalesce("largest_block", F.lit(0)).cast("long").alias("largest_block"),
        )
    )
    # Ten rows: a global running sum is fine here.
    w = Window.orderBy("rule_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(
        "rule_index", "pairs_meeting", "pairs_new",
        F.sum("pairs_new").over(w).cast("long").alias("pairs_cumulative"), "largest_block",
    )
