"""Card activity over any run of days, from stored daily summaries.

A summary holds sketches in place of accounts, merchants and amounts: they have a
fixed size, and the sketch of several days is the merger of theirs. So any period
is answered from a few rows without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_description

#: Registers of a distinct-count sketch as a power of two: a standard error of 0.8%.
LG_REGISTERS = 14
#: Size of a quantile sketch: ranks are off by less than 0.5% in 99 of 100 cases.
QUANTILE_SIZE = 800
WINDOW_DAYS = 30


def daily_summaries(current: DataFrame) -> DataFrame:
    """One row per calendar day of ``event_time`` with its rows, accounts, merchants and sizes of charges.

    ``current`` is the card ledger's current state; rows without a time are left out.
    """
    merchant = F.nullif(normalize_description(F.col("description")), F.lit(""))
    charge = F.when(F.col("amount") < 0, -F.col("amount").cast("double"))
    return current.filter(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("account_id", LG_REGISTERS).alias("accounts"),
        F.hll_sketch_agg(merchant, LG_REGISTERS).alias("merchants"),
        F.count(charge).alias("charges"), F.kll_sketch_agg_double(charge, QUANTILE_SIZE).alias("sizes"))


def period_activity(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Activity of each period (first, last), both days included; periods without rows count 0.

    The result has the columns of ``periods``, n, accounts, merchants, median_charge and p95_charge.
    """
    inside = F.col("day_of_summary").between(F.col("first"), F.col("last"))
    # Each period names its days, so the join is by equality.
    days = periods.withColumn("day_of_summary", F.explode(F.sequence("first", "last")))
    merged = (days.join(summaries.withColumnRenamed("day", "day_of_summary"), "day_of_summary", "left").filter(inside)
              .groupBy(*periods.columns).agg(
                  F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.hll_union_agg("accounts").alias("accounts"),
                  F.hll_union_agg("merchants").alias("merchants"), F.coalesce(F.sum("charges"), F.lit(0)).alias("charges"),
                  F.kll_merge_agg_double("sizes").alias("sizes")))

    def estimate(sketch: str):
        return F.when(F.col("n") > 0, F.hll_sketch_estimate(sketch)).otherwise(0).cast("double")

    def quantile(rank: float):
        return F.when(F.col("charges") > 0, F.kll_sketch_get_quantile_double("sizes", F.lit(rank)))

    return merged.select(*periods.columns, "n", estimate("accounts").alias("accounts"), estimate("merchants").alias("merchants"),
                         quantile(0.5).alias("median_charge"), quantile(0.95).alias("p95_charge"))


def rolling_activity(summaries: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Activity of the ``window_days`` that end with each day, from the first to the last day with rows."""
    ends = summaries.agg(F.min("day").alias("opens"), F.max("day").alias("closes")).filter("opens is not null")
    days = ends.select("opens", F.explode(F.sequence("opens", "closes")).alias("last"))
    periods = days.select(F.greatest("opens", F.date_sub("last", window_days - 1)).alias("first"), "last")
    return period_activity(summaries, periods).withColumnRenamed("last", "day").drop("first")
