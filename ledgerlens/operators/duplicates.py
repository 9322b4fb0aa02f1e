"""Near-duplicate pairs: candidates and their scores.

Two rows of one scope are candidates when the later one is at most
``window_days`` after the earlier one and their signed amounts differ by at
most ``tolerance``. Written directly this is a theta self-join, which Spark
plans as a Cartesian product. Instead each row gets a time bucket (width
``window_days``) and an amount bucket (width ``tolerance``); the earlier side
is expanded to its own and the next time bucket and the three neighbouring
amount buckets, and the two sides meet in an equi-join on
(scope, time bucket, amount bucket), after which the exact predicates apply.
The later row has one key, so each pair appears exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package, shuffled, staged
from ledgerlens.functions.similarity import fuzzy_parts_udf, fuzzy_similarity, strict_similarity

WINDOW_DAYS = 5
AMOUNT_TOLERANCE = Decimal("0.01")
SIMILARITY_THRESHOLD = 0.85
MICROS_PER_DAY = 86_400_000_000
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def amount_bucket(amount: Column, tolerance: Decimal) -> Column:
    """Number of the amount's bucket; amounts within ``tolerance`` lie in the same or adjoining ones."""
    return F.floor(amount / F.lit(tolerance)).cast("bigint") if tolerance > 0 else amount


def _bucketed(df: DataFrame, scope: list[str], window_days: int, tolerance: Decimal) -> DataFrame:
    width = window_days * MICROS_PER_DAY
    tb = F.expr(f"us div {width}")
    return (df.withColumn("us", epoch_micros(F.col("date")))
            .select(*scope, "id", "date", "amount", tb.cast("bigint").alias("tb"),
                    amount_bucket(F.col("amount"), tolerance).alias("ab")))


def candidate_pairs(rows: DataFrame, scope: list[str], *, window_days: int = WINDOW_DAYS,
                    tolerance: Decimal = AMOUNT_TOLERANCE) -> DataFrame:
    """(scope..., left_id, right_id, gap_seconds, amount_diff) of candidate pairs.

    ``rows`` has the scope columns, a row id ``id`` (unique in its scope),
    ``date`` (timestamp_ntz) and ``amount`` (decimal). Ledger order is
    (date, id) within a scope; left is the earlier row.
    """
    tolerance = Decimal(tolerance)
    b = _bucketed(rows, scope, window_days, tolerance)
    shifts = [(dt, da) for dt in (0, 1) for da in ((-1, 0, 1) if tolerance > 0 else (0,))]
    shift = F.explode(F.array(*[F.struct(F.lit(dt).alias("dt"), F.lit(da).alias("da")) for dt, da in shifts]))
    left = (b.select(*scope, "id", "date", "amount", "tb", "ab", shift.alias("s"))
            .select(*[F.col(c) for c in scope],
                    F.col("id").alias("left_id"), F.col("date").alias("l_date"), F.col("amount").alias("l_amount"),
                    (F.col("tb") + F.col("s.dt")).alias("tb"), (F.col("ab") + F.col("s.da")).alias("ab")))
    right = b.select(*scope, F.col("id").alias("right_id"), F.col("date").alias("r_date"),
                     F.col("amount").alias("r_amount"), "tb", "ab")
    gap_us = F.timestamp_diff("MICROSECOND", F.col("l_date"), F.col("r_date"))
    diff = F.abs(F.col("l_amount") - F.col("r_amount"))
    before = (F.col("l_date") < F.col("r_date")) | ((F.col("l_date") == F.col("r_date")) & (F.col("left_id") < F.col("right_id")))
    pairs = (left.join(shuffled(right), [*scope, "tb", "ab"])
             .filter(before & (gap_us <= F.lit(window_days * MICROS_PER_DAY)) & (diff <= F.lit(tolerance))))
    return pairs.select(*scope, "left_id", "right_id",
                        F.timestamp_diff("SECOND", F.col("l_date"), F.col("r_date")).alias("gap_seconds"),
                        diff.cast("decimal(18,4)").alias("amount_diff"),
                        epoch_micros(F.col("l_date")).alias("l_us"), epoch_micros(F.col("r_date")).alias("r_us"))


def _attach_keys(pairs: DataFrame, keys: DataFrame, scope: list[str]) -> DataFrame:
    """``pairs`` with the match keys of both rows, as x and y; keys are built only for rows in a pair."""
    sides = pairs.select(*scope, F.explode(F.array("left_id", "right_id")).alias("id")).distinct()
    k = staged(shuffled(keys.select(*scope, "id", "match_key")).join(sides, [*scope, "id"], "left_semi"))
    left = k.withColumnsRenamed({"id": "left_id", "match_key": "x"})
    right = k.withColumnsRenamed({"id": "right_id", "match_key": "y"})
    return pairs.join(shuffled(left), [*scope, "left_id"]).join(shuffled(right), [*scope, "right_id"])


def score_pairs_fuzzy(pairs: DataFrame, keys: DataFrame, scope: list[str]) -> DataFrame:
    """Fuzzy similarity of each pair's match keys.

    Equal keys score 1 without leaving the JVM. Distinct unequal key pairs are
    scored once each by the LCS pandas UDF and joined back.
    """
    ship_package(pairs.sparkSession)
    withkeys = staged(_attach_keys(pairs, keys, scope))
    distinct = (withkeys.filter(F.col("x") != F.col("y")).select("x", "y").distinct()
                .withColumn("parts", fuzzy_parts_udf(F.col("x"), F.col("y")))
                .select("x", "y", fuzzy_similarity(F.col("parts")).alias("sim")))
    scored = withkeys.join(shuffled(distinct), ["x", "y"], "left")
    sim = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(F.col("sim"))
    return scored.select(*scope, "left_id", "right_id", sim.alias("similarity"),
                         "gap_seconds", "amount_diff", "l_us", "r_us")


def score_pairs_strict(pairs: DataFrame, keys: DataFrame, scope: list[str]) -> DataFrame:
    """Strict similarity: equality, word overlap and edit distance, all built-ins."""
    withkeys = _attach_keys(pairs, keys, scope)
    return withkeys.select(*scope, "left_id", "right_id",
                           strict_similarity(F.col("x"), F.col("y")).alias("similarity"))


def score_pairs_weighted(fuzzy: DataFrame, scope: list[str], *, window_days: int = WINDOW_DAYS,
                         tolerance: Decimal = AMOUNT_TOLERANCE) -> DataFrame:
    """0.6 * description + 0.3 * amount closeness + 0.1 * time closeness."""
    tol = float(tolerance)
    limit = window_days * 86400
    amount_close = F.lit(1.0) if tol == 0 else F.lit(1.0) - F.col("amount_diff").cast("double") / F.lit(tol)
    time_close = F.lit(1.0) if limit == 0 else F.lit(1.0) - F.col("gap_seconds").cast("double") / F.lit(float(limit))
    score = F.lit(0.6) * F.col("similarity") + F.lit(0.3) * amount_close + F.lit(0.1) * time_close
    return fuzzy.select(*scope, "left_id", "right_id", score.alias("score"))


def match_pairs(scored: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    return scored.filter(F.col("similarity") >= F.lit(threshold))


def mark_duplicates(ledger: DataFrame, groups: DataFrame, scope: list[str], id_col: str) -> DataFrame:
    """Ledger with is_duplicate and duplicate_group; no rows are removed."""
    g = groups.select(*scope, F.col("id").alias(id_col), "duplicate_group")
    return (ledger.join(g, [*scope, id_col], "left")
            .withColumn("is_duplicate", F.col("duplicate_group").isNotNull()))
