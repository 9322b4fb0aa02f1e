"""Which purchase each card refund pays back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.card_feed import description_rule


def match_refunds(current: DataFrame) -> DataFrame:
    """Each refund of a card account with the latest earlier charge of its size that no refund has taken yet.

    ``current`` is the card ledger's current state. In order of time, charges and
    refunds of one size nest like opening and closing brackets: a refund takes the
    last charge still open. So a running count of open charges gives each event a
    level, and on its level a refund follows directly on the charge that it takes.
    The count is kept per day first and then within each day, so an account with
    much of the traffic is spread over its days.
    """
    category, _ = description_rule(F.col("description"))
    is_refund = (F.col("amount") > 0) & (F.coalesce(category, F.lit("")) == "Refund")
    events = (current.filter(is_refund | (F.col("amount") < 0))
              .select("auth_id", "account_id", "event_time", "amount", F.abs("amount").alias("size"), is_refund.alias("refund"),
                      F.to_date("event_time").alias("day")))
    account = ["account_id", "size"]
    # Sizes that were never refunded need no matching.
    events = events.join(events.filter("refund").select(*account).distinct(), account, "left_semi")
    step = F.when(F.col("refund"), -1).otherwise(1)
    days = events.groupBy(*account, "day").agg(F.sum(step).alias("opened"))
    earlier = Window.partitionBy(*account).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*account, "day", F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*account, "day").orderBy("event_time", "auth_id")
    open_after = F.col("before") + F.sum(step).over(within.rowsBetween(Window.unboundedPreceding, 0))
    # A charge's level is the count before it, a refund's the count after it.
    levels = events.join(days, [*account, "day"]).withColumn("level", open_after - F.when(F.col("refund"), 0).otherwise(1))
    last = F.lag(F.struct("refund", "auth_id", "event_time")).over(Window.partitionBy(*account, "level").orderBy("event_time", "auth_id"))
    taken = F.when(~F.col("last.refund"), F.col("last"))
    return (levels.withColumn("last", last).filter("refund").withColumn("taken", taken)
            .select("auth_id", "account_id", "event_time", "amount", F.col("taken.auth_id").alias("charge_id"),
                    F.col("taken.event_time").alias("charge_time")))
