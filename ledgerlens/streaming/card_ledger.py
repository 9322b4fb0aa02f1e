"""Stored tables that follow the card feed: its current state, its history, and the bursts of use of each account.

All of them take batches in any order, and repeated ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators import card_feed as cf
from ledgerlens.streaming.merge_store import MergeStore

VERSION = "version struct<received_at: timestamp_ntz, delivery_id: bigint>"
ROW = ("row struct<account_id: bigint, status: string, event_time: timestamp_ntz, amount: decimal(18,4), "
       "description: string>")
STATE_SCHEMA = f"auth_id bigint, {ROW}, {VERSION}, first_seen timestamp_ntz, deliveries array<bigint>"
USE_SCHEMA = f"auth_id bigint, used_at timestamp_ntz, {ROW}, {VERSION}"
DELIVERY_SCHEMA = ("delivery_id bigint, auth_id bigint, received_at timestamp_ntz, account_id bigint, status string, "
                   "event_time timestamp_ntz, amount decimal(18,4), description string")
#: Uses of an account less than this apart belong to one session.
SESSION_GAP = "INTERVAL 60 MINUTES"


class CardLedgerStore(MergeStore):
    """The newest version of each authorization."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STATE_SCHEMA, cf.card_versions, cf.merge_versions)

    def current(self) -> DataFrame:
        return cf.current_view(self.state())


class CardHistoryStore(MergeStore):
    """Every delivery once, and from them every state that an authorization has had."""

    def __init__(self, spark: SparkSession, root: str):
        columns = [c.split()[0] for c in DELIVERY_SCHEMA.split(", ")]
        super().__init__(spark, root, DELIVERY_SCHEMA, lambda batch: batch.select(*columns).dropDuplicates(["delivery_id"]),
                         lambda rows: rows.dropDuplicates(["delivery_id"]))

    def history(self) -> DataFrame:
        """One row per state with the time it held; ``valid_to`` is null for the present one.

        A version holds until the next one arrives. Reversed authorizations have no
        state, and a version replaced in the moment of its arrival never held.
        """
        after = F.lead("received_at").over(Window.partitionBy("auth_id").orderBy("received_at", "delivery_id"))
        reversed_ = F.coalesce(cf.plain_status(F.col("status")) == "REVERSED", F.lit(False))
        return (self.state().withColumn("valid_to", after)
                .filter(~reversed_ & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at"))))
                .select("auth_id", F.col("received_at").alias("valid_from"), "valid_to", "delivery_id", "account_id", "status",
                        "event_time", "amount", "description"))


def _uses(batch: DataFrame) -> DataFrame:
    return cf.card_versions(batch, F.min("event_time").alias("used_at")).select("auth_id", "used_at", "row", "version")


def _merged_uses(uses: DataFrame) -> DataFrame:
    return uses.groupBy("auth_id").agg(F.min("used_at").alias("used_at"), F.max_by("row", "version").alias("row"),
                                       F.max("version").alias("version"))


class CardSessionStore(MergeStore):
    """Each authorization as one use of its account, at the earliest time that any delivery gave."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, USE_SCHEMA, _uses, _merged_uses)

    def sessions(self) -> DataFrame:
        """Each account's runs of uses with less than an hour between neighbours, as known so far.

        Uses first join to runs within each day, so an account with much of the
        traffic is worked on in many tasks; then the days' runs join where they meet.
        """
        uses = self.state().select(
            F.col("row.account_id").alias("account_id"), F.col("used_at").alias("started"), F.col("used_at").alias("ended"),
            F.lit(1).alias("uses"), F.coalesce(F.col("row.status") == "REVERSED", F.lit(False)).alias("gone"), F.col("row.amount").alias("amount"))
        uses = uses.select("account_id", "started", "ended", "uses", F.col("gone").cast("int").alias("reversed"),
                           F.when(~F.col("gone"), F.col("amount")).alias("net"))
        return _joined(_joined(uses.withColumn("day", F.to_date("started")), ["account_id", "day"]), ["account_id"])


def _joined(runs: DataFrame, within: list[str]) -> DataFrame:
    """Runs of each group joined where less than a session's gap lies between them."""
    order = Window.partitionBy(*within).orderBy("started", "ended")
    opens = F.coalesce(F.col("started") >= F.lag("ended").over(order) + F.expr(SESSION_GAP), F.lit(True))
    numbered = runs.withColumn("opens", opens.cast("int")) \
        .withColumn("session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("uses").alias("uses"), F.sum("reversed").alias("reversed"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(28,4)").alias("net")).drop("session")
