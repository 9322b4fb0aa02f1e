"""Greedy duplicate groups, found without forming pairs of rows.

The rule: walk a scope (a file or an account) in order of date and id. A row
that no earlier anchor claimed, and that has a later match, is an anchor and
claims all its later matches; a row that several anchors claim joins the latest.

Whether two rows match depends on their match keys, amounts and dates only. So
rows with the same key and amount form one profile, and profiles are compared
instead of rows: thousands of equal charges are one profile and give no pair.
The walk then remembers one anchor for each profile, because a second anchor of
a profile can only arise when the first is too old to claim anything.

The timeline of each scope is cut into segments of ``segment_days``, at least as
long as the match window. Segments are walked in parallel, each given the
anchors still open at its start. These are first assumed to be none and then
taken from the previous pass, until nothing changes. The first segment is right
at once and every pass settles at least one more, so the passes end, and they
end in the result of the sequential walk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerlens.functions.similarity import similar_udf
from ledgerlens.operators.duplicates import (AMOUNT_TOLERANCE, MICROS_PER_DAY, SIMILARITY_THRESHOLD, WINDOW_DAYS,
                                             amount_bucket, epoch_micros)
from ledgerlens.session import ship_package, shuffled, staged

SEGMENT_DAYS = 30

# Kinds of records that a segment's walk reads, in this order.
LINK, OPEN_ANCHOR, ROW = 0, 1, 2

#: Score of equal match keys, in points; other links may have less.
EQUAL = 500


def _floor_div(x: Column, width: int) -> Column:
    return F.call_function("div", x - F.pmod(x, F.lit(width)), F.lit(width))


def _linked_profiles(periods: DataFrame, scope: list[str], window: int, tolerance: Decimal,
                     score: Callable[[Column, Column], Column] | None, near_amounts: Callable[[Column, Column], Column]) -> DataFrame:
    """Profiles that match, as (scope..., before, before_period, after, after_period, points).

    ``periods`` has one row per profile and period of one window's length. Rows
    of ``before`` in its period come early enough to claim rows of ``after``.
    """
    steps = [(dt, da) for dt in (0, 1) for da in ((-1, 0, 1) if tolerance > 0 else (0,))]
    step = F.explode(F.array(*[F.struct(F.lit(dt).alias("dt"), F.lit(da).alias("da")) for dt, da in steps]))
    left = periods.select("*", step.alias("step")).select(
        *scope, (F.col("period") + F.col("step.dt")).alias("period"), (F.col("bucket") + F.col("step.da")).alias("bucket"),
        F.col("period").alias("before_period"), F.col("profile").alias("before"), F.col("match_key").alias("x"),
        F.col("amount").alias("x_amount"), F.col("first_us").alias("x_first"), F.col("last_us").alias("x_last"), "n")
    right = periods.select(*scope, "period", "bucket", F.col("profile").alias("after"), F.col("match_key").alias("y"),
                           F.col("amount").alias("y_amount"), F.col("first_us").alias("y_first"),
                           F.col("last_us").alias("y_last"))
    one_row = (F.col("before") == F.col("after")) & (F.col("before_period") == F.col("period")) & (F.col("n") == 1)
    near = staged(left.join(right, [*scope, "period", "bucket"])
                  .filter(near_amounts(F.col("x_amount"), F.col("y_amount"))
                          & (F.col("x_first") <= F.col("y_last"))
                          & (F.col("y_first") - F.col("x_last") <= F.lit(window)) & ~one_row)
                  .select(*scope, "before", "before_period", "after", F.col("period").alias("after_period"), "x", "y"))
    equal = near.filter(F.col("x") == F.col("y")).withColumn("points", F.lit(EQUAL))
    if score is None:
        return staged(equal.drop("x", "y"))
    unequal = near.filter(F.col("x") != F.col("y"))
    scored = unequal.select("x", "y").distinct().withColumn("points", score(F.col("x"), F.col("y"))).filter("points is not null")
    return staged(equal.unionByName(unequal.join(scored, ["x", "y"])).drop("x", "y"))


def _walk(key_width: int, columns: list[str], window: int):
    """Body of ``mapInPandas`` over records sorted by segment, kind, date and id.

    It holds the links and open anchors of one segment, never its rows.
    """
    def run(batches):
        segment = None
        for batch in batches:
            out = []
            for record in batch.itertuples(index=False, name=None):
                kind, us, row_id, profile, before = record[key_width:]
                if record[:key_width] != segment:
                    segment, links, anchors = record[:key_width], {}, {}
                if kind == LINK:
                    links.setdefault(profile, []).append(before)
                    continue
                if kind == OPEN_ANCHOR:
                    anchors[profile] = (us, row_id)
                    continue
                claims = [anchors[p] for p in (profile, *links.get(profile, ()))
                          if p in anchors and us - anchors[p][0] <= window and anchors[p][1] != row_id]
                if not claims:
                    anchors[profile] = (us, row_id)
                    claims = [(us, row_id)]
                out += [(*segment, row_id, us, profile, *anchor) for anchor in claims]
            if out:
                yield pd.DataFrame(out, columns=columns)
    return run


def _walk_segments(records: DataFrame, scope: list[str], window: int, length: int) -> DataFrame:
    """(scope..., segment, id, us, profile, anchor_us, anchor_id) of every claim; anchors claim themselves."""
    key = [*scope, "segment"]
    schema = T.StructType([*[records.schema[c] for c in key], *[T.StructField(c, T.LongType()) for c in
                                                              ("id", "us", "profile", "anchor_us", "anchor_id")]])
    at_start = records.limit(0)
    while True:
        work = records.unionByName(at_start).repartition(*key).sortWithinPartitions(*key, "kind", "us", "id")
        claims = staged(work.mapInPandas(_walk(len(key), schema.names, window), schema))
        still_open = (claims.filter((F.col("id") == F.col("anchor_id"))
                                    & (F.col("us") + window >= (F.col("segment") + 1) * length))
                      .select(*scope, (F.col("segment") + 1).alias("segment"), F.lit(OPEN_ANCHOR).alias("kind"), "us", "id",
                              "profile", F.lit(0).cast("long").alias("before")))
        if still_open.subtract(at_start).isEmpty() and at_start.subtract(still_open).isEmpty():
            return claims
        at_start = still_open


@dataclass(frozen=True)
class ComparedRows:
    """Rows whose profiles have been compared once, ready to be grouped by any threshold."""

    rows: DataFrame
    periods: DataFrame
    linked: DataFrame
    scope: list[str]
    window_days: int


def compare_rows(rows: DataFrame, scope: list[str], score: Callable[[Column, Column], Column] | None, *,
                 window_days: int = WINDOW_DAYS, tolerance: Decimal = AMOUNT_TOLERANCE,
                 near_amounts: Callable[[Column, Column], Column] | None = None) -> ComparedRows:
    """Find the profiles that can match.

    ``score`` gives the points of two unequal match keys, null for no match;
    without it only equal keys match. ``near_amounts`` can narrow what counts as
    amounts within ``tolerance``.
    """
    ship_package(rows.sparkSession)
    tolerance = Decimal(tolerance)
    period = max(window_days * MICROS_PER_DAY, 1)
    kind = [*scope, "match_key", "amount"]
    # Stored, as match keys take long to build and are read twice.
    rows = staged(rows.select(*kind, "id", epoch_micros(F.col("date")).alias("us")).dropna()
                  .withColumn("period", _floor_div(F.col("us"), period)))
    # A profile is named by its smallest row id.
    periods = staged(rows.groupBy(*kind, "period")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("first_us"), F.max("us").alias("last_us"),
                          F.min("id").alias("first_id"))
                     .withColumn("profile", F.min("first_id").over(Window.partitionBy(*kind)))
                     .withColumn("bucket", amount_bucket(F.col("amount"), tolerance)))
    near = near_amounts or (lambda x, y: F.abs(x - y) <= F.lit(tolerance))
    linked = _linked_profiles(periods, scope, window_days * MICROS_PER_DAY, tolerance, score, near)
    return ComparedRows(rows, periods, linked, scope, window_days)


def greedy_groups(rows: DataFrame, scope: list[str], *, window_days: int = WINDOW_DAYS,
                  tolerance: Decimal = AMOUNT_TOLERANCE, threshold: float = SIMILARITY_THRESHOLD,
                  segment_days: int = SEGMENT_DAYS) -> DataFrame:
    """(scope..., id, duplicate_group, role) of every row in a group; groups count from 0 in each scope.

    ``rows`` has the scope columns, ``id`` (a long, unique in its scope),
    ``date``, ``amount`` and ``match_key``. Rows without one of these are in no
    group.
    """
    def score(x: Column, y: Column) -> Column:
        return F.when(similar_udf(threshold)(x, y), F.lit(EQUAL))

    return group_compared(compare_rows(rows, scope, score, window_days=window_days, tolerance=tolerance), segment_days=segment_days)


def group_compared(compared: ComparedRows, least_points: int = 0, *, segment_days: int = SEGMENT_DAYS) -> DataFrame:
    """``greedy_groups`` of compared rows, over the links of at least ``least_points``."""
    rows, periods, scope = compared.rows, compared.periods, compared.scope
    if segment_days < compared.window_days:
        raise ValueError("segment_days must be at least window_days")
    window, length = compared.window_days * MICROS_PER_DAY, segment_days * MICROS_PER_DAY
    period, kind = max(window, 1), [*scope, "match_key", "amount"]
    linked = compared.linked.filter(F.col("points") >= least_points)
    busy = (linked.select(*scope, F.col("before").alias("profile"), F.col("before_period").alias("period"))
            .union(linked.select(*scope, "after", "after_period")).distinct())
    named = periods.join(busy, [*scope, "profile", "period"], "left_semi").select(*kind, "period", "profile")
    no_id = F.lit(0).cast("long")
    row_records = shuffled(rows).join(named, [*kind, "period"]).select(
        *scope, _floor_div(F.col("us"), length).alias("segment"), F.lit(ROW).alias("kind"), "us", "id", "profile",
        no_id.alias("before"))
    start = F.col("after_period") * period
    link_records = linked.filter(F.col("before") != F.col("after")).select(
        *scope, F.explode(F.array_distinct(F.array(_floor_div(start, length), _floor_div(start + period - 1, length))))
        .alias("segment"), F.lit(LINK).alias("kind"), no_id.alias("us"), no_id.alias("id"),
        F.col("after").alias("profile"), "before").distinct()
    claims = _walk_segments(staged(row_records.unionByName(link_records)), scope, window, length) \
        .filter(F.col("id") != F.col("anchor_id"))

    anchors = claims.select(*scope, F.col("anchor_id").alias("id"), F.col("anchor_us").alias("us")).distinct() \
        .withColumn("segment", _floor_div(F.col("us"), length))
    before = F.sum("n").over(Window.partitionBy(*scope).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    starts = anchors.groupBy(*scope, "segment").agg(F.count(F.lit(1)).alias("n")) \
        .select(*scope, "segment", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*scope, "segment").orderBy("us", "id"))
    heads = anchors.withColumn("place", place).join(starts, [*scope, "segment"]).select(
        *scope, "id", (F.col("start") + F.col("place") - 1).cast("long").alias("duplicate_group"),
        F.lit("anchor").alias("role"))
    latest = claims.groupBy(*scope, "id").agg(F.max(F.struct("anchor_us", "anchor_id")).alias("by")) \
        .select(*scope, F.col("id").alias("member"), F.col("by.anchor_id").alias("id"))
    members = latest.join(heads, [*scope, "id"]).select(*scope, F.col("member").alias("id"), "duplicate_group",
                                                        F.lit("member").alias("role"))
    return heads.unionByName(members)
