"""Effective-dated code harmonisation.

A change log holds dated edges ``from -> to``. Rolling codes forward to an
anchor date applies, oldest date first, one simultaneous substitution per
date: on each date a code equal to some edge's ``from`` becomes its ``to``,
without chaining inside that date. Rolling back undoes the changes after the
anchor, newest first, mapping ``to -> from``. When a date has two edges for
the same key, the one with the highest ``ord`` wins.

The substitution is computed on the distinct codes only, never on the facts.
Each round follows, for every code, the first edge dated strictly after the
date of its last change; rounds repeat until no code moves. Dates only move on,
so this ends after the longest chain of changes, whatever its length. The state
of each round is checkpointed, which keeps the plan from growing with the
rounds. Facts then join the small code map once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.session import stored

# Edges removed from the published change log before harmonising
# (old code, new code): corrections to the published municipality history.
DEFAULT_DROPPED_EDGES = [
    ("0114", "0128"), ("0412", "0403"), ("0720", "0704"), ("1850", "1806"),
    ("5012", "5056"), ("5012", "5055"), ("1534", "1507"), ("1507", "1580"),
]
# Edges added to the change log (old code, new code, date).
DEFAULT_ADDED_EDGES = [("1534", "1580", "2024-01-01")]


def patch_change_log(log: DataFrame, dropped: Sequence[tuple[str, str]] = DEFAULT_DROPPED_EDGES,
                     added: Sequence[tuple[str, str, str]] = DEFAULT_ADDED_EDGES) -> DataFrame:
    """Drop listed ``(from, to)`` edges and add new ones after the highest ``ord``.

    ``log`` has columns ``ord, munid_from, munid_to, date, oldName, newName``.
    Repeated edges stay repeated (they have different ``ord``).
    """
    spark = log.sparkSession
    drop_df = spark.createDataFrame(list(dropped), "munid_from string, munid_to string")
    kept = log.join(F.broadcast(drop_df), ["munid_from", "munid_to"], "left_anti")
    if not added:
        return kept
    top = F.coalesce(log.select(F.max("ord")).scalar(), F.lit(-1))
    add_df = spark.createDataFrame(
        [(i + 1, f, t, d) for i, (f, t, d) in enumerate(added)],
        "_i long, munid_from string, munid_to string, _d string")
    extra = (add_df
             .select((top + F.col("_i")).alias("ord"), "munid_from", "munid_to",
                     F.to_date("_d").alias("date"),
                     F.lit(None).cast("string").alias("oldName"),
                     F.lit(None).cast("string").alias("newName")))
    return kept.select(*extra.columns).unionByName(extra)


def one_edge_per_key(edges: DataFrame, key: str, value: str) -> DataFrame:
    """Per (date, key) keep the edge with the highest ``ord``."""
    return (edges.groupBy("date", key)
                 .agg(F.max_by(F.col(value), F.col("ord")).alias(value)))


def _roll(codes: DataFrame, steps: DataFrame, key: str, value: str, forward: bool) -> DataFrame:
    """Apply dated substitutions ``key -> value`` to the column ``cur``.

    ``codes`` has ``code, cur``; ``steps`` has ``date, key, value`` with one
    row per (date, key). ``forward`` applies dates in ascending order.
    """
    state = codes.withColumn("_at", F.lit(None).cast("date"))
    st = stored(steps.select(F.col("date").alias("_d"), F.col(key).alias("_k"), F.col(value).alias("_v")))
    moved = True
    while moved:
        after = (F.col("_d") > F.col("_at")) if forward else (F.col("_d") < F.col("_at"))
        near = (F.min_by if forward else F.max_by)(F.struct("_d", "_v"), F.col("_d"))
        state = stored(state.join(st, (F.col("cur") == F.col("_k")) & (F.col("_at").isNull() | after), "left")
                       .groupBy("code", "cur", "_at").agg(near.alias("_h"))
                       .select("code", F.coalesce(F.col("_h._v"), F.col("cur")).alias("cur"),
                               F.coalesce(F.col("_h._d"), F.col("_at")).alias("_at"),
                               F.col("_h").isNotNull().alias("_moved")))
        moved = not state.where("_moved").isEmpty()
    return state.select("code", "cur")


def code_crosswalk(codes: DataFrame, log: DataFrame, anchor: str) -> DataFrame:
    """Map each code to its code at ``anchor``.

    ``codes`` has one column ``code``; ``log`` is a patched change log.
    Returns ``code, code_forward, code_anchor``: the code after the forward
    pass (changes dated on or before the anchor) and after the backward pass
    (changes dated after the anchor undone).
    """
    anchor_d = F.to_date(F.lit(anchor))
    log = stored(log)
    fwd = one_edge_per_key(log.filter(F.col("date") <= anchor_d), "munid_from", "munid_to")
    back = one_edge_per_key(log.filter(F.col("date") > anchor_d), "munid_to", "munid_from")
    start = codes.select("code").distinct().withColumn("cur", F.col("code"))
    forward = _roll(start, fwd, "munid_from", "munid_to", forward=True)
    forward = forward.withColumnRenamed("cur", "code_forward")
    backward = _roll(forward.select("code", F.col("code_forward").alias("cur")),
                     back, "munid_to", "munid_from", forward=False)
    return (forward.join(backward.withColumnRenamed("cur", "code_anchor"), "code")
                   .select("code", "code_forward", "code_anchor"))


def apply_crosswalk(facts: DataFrame, crosswalk: DataFrame, code_col: str, target: str,
                    out_col: str = "munid") -> DataFrame:
    """Replace ``code_col`` by the crosswalk's ``target`` column (one join)."""
    cw = crosswalk.select(F.col("code").alias(code_col), F.col(target).alias(out_col))
    return facts.join(cw, code_col, "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.col(code_col)))


def linked_codes(log: DataFrame) -> DataFrame:
    """(code, region) for every code of a patched change log: codes linked by
    changes of any date and direction share a region, named by its smallest code.

    Every round gives a code the smallest region among its neighbours and then
    the region of that region, so long chains of changes need few rounds. Rounds
    are checkpointed and end when no region changes.
    """
    edges = log.where("munid_from is not null and munid_to is not null").select("munid_from", "munid_to")
    a, b = F.col("munid_from"), F.col("munid_to")
    pairs = F.array(F.struct(a.alias("code"), b.alias("near")), F.struct(b.alias("code"), a.alias("near")),
                    F.struct(a.alias("code"), a.alias("near")), F.struct(b.alias("code"), b.alias("near")))
    near = stored(edges.select(F.inline(pairs)).distinct())
    regions = stored(near.groupBy("code").agg(F.min("near").alias("region")))
    moved = True
    while moved:
        of = lambda name, column: regions.select(F.col("code").alias(name), F.col("region").alias(column))
        lowest = (near.join(of("near", "_r"), "near").groupBy("code").agg(F.min("_r").alias("_low"))
                      .join(of("_low", "_jump"), "_low"))
        new = stored(lowest.join(regions, "code").select(
            "code", F.col("_jump").alias("region"), (F.col("_jump") != F.col("region")).alias("_moved")))
        moved = not new.where("_moved").isEmpty()
        regions = new.select("code", "region")
    return regions


def target_shares(edges: DataFrame, sizes: DataFrame) -> DataFrame:
    """Divide each code that changes among its targets.

    ``edges`` has ``date, key, target, size_year`` and ``sizes`` has ``code, year,
    size``. A target's share is its size in ``size_year`` over that of all targets
    of the same key and date; targets without any size share equally. Returns
    ``date, key, targets`` with an array of ``target, share``.
    """
    sized = edges.join(sizes.select(F.col("code").alias("target"), F.col("year").alias("size_year"), "size"),
                       ["target", "size_year"], "left")
    grouped = sized.groupBy("date", "key").agg(
        F.collect_list(F.struct("target", F.coalesce("size", F.lit(0)).alias("size"))).alias("_t"),
        F.sum("size").alias("_all"))
    share = lambda t: F.when(F.col("_all") > 0, t["size"] / F.col("_all")).otherwise(F.lit(1.0) / F.size("_t"))
    return grouped.select("date", "key", F.transform("_t", lambda t: F.struct(
        t["target"].alias("target"), share(t).cast("double").alias("share"))).alias("targets"))


def carry_shares(units: DataFrame, changes: DataFrame, keys: Sequence[str], forward: bool = True) -> DataFrame:
    """Follow codes through dated changes that may divide them.

    ``units`` has ``keys``, the code ``cur`` and the date ``at``; ``changes`` comes
    from ``target_shares``. Changes dated after ``at`` (before it when not
    ``forward``) apply one date at a time, and the shares of successive changes
    multiply. Returns ``keys, cur, share``; the shares of a unit sum to 1.

    As with ``code_crosswalk``, each round moves every code by its next change,
    and paths that meet on one code and date are added up, so the state stays
    within codes times dates.
    """
    changes = stored(changes.select(F.col("date").alias("_d"), F.col("key").alias("_k"), "targets"))
    state = stored(units.select(*keys, "cur", "at", F.lit(1.0).alias("share")))
    moved = True
    while moved:
        due = (F.col("_d") > F.col("at")) if forward else (F.col("_d") < F.col("at"))
        near = (F.min_by if forward else F.max_by)(F.struct("_d", "targets"), F.col("_d"))
        steps = (state.join(changes, (F.col("cur") == F.col("_k")) & due, "left")
                      .groupBy(*keys, "cur", "at").agg(F.first("share").alias("share"), near.alias("_next")))
        stay = F.array(F.struct(F.col("cur").alias("target"), F.lit(1.0).alias("share")))
        state = stored(steps
                       .select(*keys, F.coalesce("_next._d", "at").alias("at"), F.col("share").alias("_before"),
                               F.col("_next").isNotNull().alias("_moved"),
                               F.inline(F.coalesce("_next.targets", stay)))
                       .groupBy(*keys, F.col("target").alias("cur"), "at")
                       .agg(F.sum(F.col("_before") * F.col("share")).alias("share"), F.max("_moved").alias("_moved")))
        moved = not state.where("_moved").isEmpty()
    return state.groupBy(*keys, "cur").agg(F.sum("share").alias("share"))
