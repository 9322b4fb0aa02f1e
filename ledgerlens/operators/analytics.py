"""Spending analytics over a processed ledger: outliers, recurrences, trends, flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.text import match_key
from ledgerlens.operators.reports import monthly_net

FILE = ["source_file"]
Z_95 = 1.959964
MAD_SCALE = 0.6745
MAD_CUTOFF = 3.5


def unusual_transactions(ledger: DataFrame, scope=FILE) -> DataFrame:
    """Rows whose modified z-score 0.6745 * |x - median| / MAD exceeds 3.5 in their category."""
    keys = [*scope, "category"]
    x = ledger.select(*keys, "txn_id", F.abs("amount").cast("double").alias("x"))
    med = x.groupBy(*keys).agg(F.median("x").alias("median"))
    dev = x.join(med, keys).withColumn("dev", F.abs(F.col("x") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.median("dev").alias("mad")).filter(F.col("mad") > 0)
    scored = dev.join(mad, keys).withColumn("score", F.lit(MAD_SCALE) * F.col("dev") / F.col("mad"))
    return scored.filter(F.col("score") > MAD_CUTOFF).select(*scope, "txn_id", "category", "median", "mad", "score")


def recurring_payments(ledger: DataFrame, scope=FILE, min_rows: int = 3, tolerance_days: int = 3,
                       min_gap: int = 6, max_gap: int = 35) -> DataFrame:
    """Charges recurring at a steady interval per account and merchant key.

    Gaps are whole calendar days between consecutive rows of a group; a group
    recurs when every gap lies within ``tolerance_days`` of the median gap and
    the median lies between ``min_gap`` and ``max_gap`` days.
    """
    keys = [*scope, "account", "match_key"]
    rows = (ledger.select(*scope, "account", "txn_id", "date", "amount",
                          match_key(F.col("description")).alias("match_key"))
            .filter(F.col("match_key") != ""))
    w = Window.partitionBy(*keys).orderBy("date", "txn_id")
    gaps = rows.withColumn("gap", F.datediff(F.to_date("date"), F.to_date(F.lag("date").over(w))))
    stats = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.median("gap").alias("median_gap_days"),
        F.avg(F.abs("amount").cast("double")).alias("mean_amount"))
    spread = (gaps.join(stats.select(*keys, "median_gap_days"), keys)
              .groupBy(*keys).agg(F.max(F.abs(F.col("gap") - F.col("median_gap_days"))).alias("spread")))
    return (stats.join(spread, keys)
            .filter((F.col("n") >= min_rows) & (F.col("spread") <= tolerance_days)
                    & F.col("median_gap_days").between(min_gap, max_gap))
            .select(*keys, "n", "median_gap_days", "mean_amount"))


def monthly_trend(ledger: DataFrame, scope=FILE) -> DataFrame:
    """Least-squares line of net monthly amount, with a one-month-ahead forecast."""
    m = monthly_net(ledger, scope).select(
        *scope, (F.lit(12) * F.substring("month", 1, 4).cast("int") + F.substring("month", 6, 2).cast("int"))
        .cast("double").alias("x"), F.col("net").cast("double").alias("y"))
    fit = m.groupBy(*scope).agg(F.count(F.lit(1)).alias("months"), F.regr_slope("y", "x").alias("slope"),
                                F.regr_intercept("y", "x").alias("intercept"), F.max("x").alias("last_x"))
    return fit.filter(F.col("months") >= 2).select(
        *scope, "months", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + 1)).alias("forecast"))


def account_merchant_flows(ledger: DataFrame) -> DataFrame:
    """Edges account -> merchant key over all files: rows, net amount, files."""
    return (ledger.select("account", "source_file", "amount", match_key(F.col("description")).alias("match_key"))
            .groupBy("account", "match_key")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net"),
                 F.count_distinct("source_file").alias("files")))


def category_confidence_intervals(ledger: DataFrame) -> DataFrame:
    """Mean amount per category with a 95% normal interval."""
    s = ledger.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("amount").cast("double").alias("mean"),
                                       F.stddev_samp(F.col("amount").cast("double")).alias("sd"))
    half = F.when(F.col("n") > 1, F.lit(Z_95) * F.col("sd") / F.sqrt(F.col("n").cast("double")))
    return s.select("category", "n", "mean", F.when(F.col("n") > 1, F.col("sd")).alias("sd"),
                    (F.col("mean") - half).alias("low"), (F.col("mean") + half).alias("high"))
