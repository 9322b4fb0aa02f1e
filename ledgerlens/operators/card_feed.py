"""Card feed operators: description forms, validation, current state, duplicates.

The feed is at-least-once: a delivery can arrive twice as identical rows, and
an authorization arrives in versions (PENDING, POSTED, REVERSED). The current
state keeps the newest version of each authorization, decided by a hash
aggregate with ``max_by``, which combines partially on every executor before
the shuffle, so a hot account does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.taxonomy import first_match
from ledgerlens.functions.text import cap_description, clean_description, match_key

# Fixed description rules, first match wins: (test, text, category, confidence).
DESCRIPTION_RULES = (
    ("startswith", "atm", "Cash Withdrawal", 0.9),
    ("contains", "refund", "Refund", 0.8),
    ("contains", "transfer", "Transfer", 0.85),
    ("contains", "payroll", "Income", 0.95),
)


def distinct_descriptions(feed: DataFrame) -> DataFrame:
    return feed.select("description").filter(F.col("description").isNotNull()).distinct()


def clean_descriptions(feed: DataFrame) -> DataFrame:
    return distinct_descriptions(feed).select("description", clean_description(F.col("description")).alias("cleaned"))


def normalize_descriptions(feed: DataFrame) -> DataFrame:
    return distinct_descriptions(feed).select(
        "description", match_key(clean_description(F.col("description"))).alias("match_key"))


def cap_descriptions(feed: DataFrame) -> DataFrame:
    capped, cut = cap_description(clean_description(F.col("description")))
    return distinct_descriptions(feed).select("description", capped.alias("capped"), cut.alias("truncated"))


def description_rule(raw_description) -> tuple:
    """(category, confidence) columns from the fixed rules on lower-cased raw text."""
    t = F.lower(raw_description)
    cat, conf = None, None
    for test, text, category, confidence in DESCRIPTION_RULES:
        cond = t.startswith(text) if test == "startswith" else t.contains(text)
        cat = F.when(cond, F.lit(category)) if cat is None else cat.when(cond, F.lit(category))
        conf = F.when(cond, F.lit(confidence)) if conf is None else conf.when(cond, F.lit(confidence))
    return cat, conf


def description_rules(feed: DataFrame) -> DataFrame:
    cat, conf = description_rule(F.col("description"))
    return distinct_descriptions(feed).select("description", cat.alias("category"), conf.alias("confidence"))


def validate_ledger(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Violations of each record: 'date' without event_time, 'amount' without amount.

    In strict mode the job fails on the first invalid row.
    """
    violations = F.array_compact(F.array(F.when(F.col("event_time").isNull(), F.lit("date")),
                                         F.when(F.col("amount").isNull(), F.lit("amount"))))
    out = feed.select("delivery_id", "auth_id", violations.alias("violations")) \
        .withColumn("valid", F.size("violations") == 0)
    if strict:
        # A filter is kept even when nothing reads its columns.
        out = out.filter(F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid card record: delivery "), F.col("delivery_id").cast("string"),
                                   F.lit(" lacks "), F.array_join("violations", ", "))).cast("boolean")))
    return out


def plain_status(col):
    return F.upper(F.trim(col))


def card_versions(feed: DataFrame, *more) -> DataFrame:
    """Per-authorization state of a batch: newest version, first arrival, deliveries, and further aggregates if asked for."""
    version = F.struct(F.col("received_at"), F.col("delivery_id"))
    row = F.struct("account_id", plain_status(F.col("status")).alias("status"), "event_time", "amount", "description")
    return feed.groupBy("auth_id").agg(
        F.max_by(row, version).alias("row"),
        F.max(version).alias("version"),
        F.min("received_at").alias("first_seen"),
        F.array_sort(F.collect_set("delivery_id")).alias("deliveries"), *more)


def merge_versions(states: DataFrame) -> DataFrame:
    """Merge the states of several batches by authorization; a batch that is there twice changes nothing."""
    return states.groupBy("auth_id").agg(
        F.max_by("row", "version").alias("row"),
        F.max("version").alias("version"),
        F.min("first_seen").alias("first_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("deliveries")))).alias("deliveries"))


def current_view(state: DataFrame) -> DataFrame:
    """One row per authorization whose newest version is not REVERSED."""
    s = state.filter(F.coalesce(F.col("row.status") != F.lit("REVERSED"), F.lit(True)))
    return s.select("auth_id", "row.account_id", "row.status", "row.event_time", "row.amount",
                    "row.description", "first_seen", F.size("deliveries").cast("bigint").alias("versions"))


def stream_categorize(feed: DataFrame) -> DataFrame:
    """Stateless per-record categorization: cleaned text, first-match rules, amount fallback."""
    cleaned = F.coalesce(clean_description(F.col("description")), F.lit(""))
    r = first_match(cleaned, F.col("amount"))
    return feed.select("delivery_id", "auth_id", "event_time", "amount", cleaned.alias("description"),
                       r["category"].alias("category"), r["confidence"].alias("confidence"))


def monthly_spend(current: DataFrame) -> DataFrame:
    """Per card account and calendar month of event_time: posted charges, spending and refunds.

    Reads the current state (one row per authorization, reversed ones already
    gone) and keeps POSTED rows with an amount. spend is the sum of negative
    amounts shown positive, refunds the sum of positive ones, net their signed
    sum. One hash aggregate, combined partially before the shuffle, so the
    account holding a tenth of all rows adds no hot task.
    """
    posted = current.filter((F.col("status") == F.lit("POSTED")) & F.col("amount").isNotNull())
    zero = F.lit(0).cast("decimal(18,4)")
    return posted.groupBy("account_id", F.date_format("event_time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("posted"),
        (-F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(zero))).alias("spend"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(zero)).alias("refunds"),
        F.sum("amount").alias("net"))
