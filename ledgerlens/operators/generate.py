"""Synthetic labelled ledgers and planted near-duplicates, for tests and benchmarks.

Randomness comes from hashing (seed, row id, purpose), never from a generator
state, so every row is the same whatever the partitioning and on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank

COPY_SUFFIXES = (" PENDING", " POSTED", " TEMP")
_UNIT = 1 << 53


def uniform(seed: int, ident: Column, purpose: str) -> Column:
    """A deterministic uniform double in [0, 1) for (seed, id, purpose)."""
    return F.pmod(F.xxhash64(F.lit(seed), ident, F.lit(purpose)), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def _pick(options, u: Column) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.floor(u * len(options)) + 1).cast("int"))


def generate_ledger(ledger: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """``n`` labelled rows shaped like a categorized ledger, or as many as it has.

    Each row takes category, description and account from a ledger row drawn at
    random, so their shares follow the ledger's. The amount is drawn evenly from
    the middle nine tenths of its category's amounts, and the day evenly from the
    ledger's dates. An empty ledger gives no rows.
    """
    spark = ledger.sparkSession
    order = [F.col("source_file"), F.col("txn_id")]
    ranked = global_rank(ledger.select("source_file", "txn_id", "description", "account", "category"), order, "pos")
    size, first, last = ledger.agg(F.count(F.lit(1)), F.min("date"), F.max("date")).first()
    rid = F.col("row_id")
    draws = spark.range((size if n is None else n) if size else 0).withColumnRenamed("id", "row_id") \
        .withColumn("pos", (F.floor(uniform(seed, rid, "row") * size) + 1).cast("long"))
    limits = ledger.groupBy("category").agg(*[F.expr(f"percentile(cast(amount AS double), {p})").alias(name)
                                              for name, p in (("low", 0.05), ("high", 0.95))])
    amount = F.col("low") + (F.col("high") - F.col("low")) * uniform(seed, rid, "amount")
    days = (last - first).days + 1 if size else 1
    day = F.date_trunc("day", F.lit(first).cast("timestamp_ntz")).cast("timestamp_ntz") + F.make_interval(
        days=F.floor(uniform(seed, rid, "day") * days).cast("int"))
    return draws.join(ranked.select("pos", "description", "account", "category"), "pos").join(limits, "category").select(
        F.lit("generated").alias("source_file"), rid.alias("txn_id"), day.alias("date"),
        F.round(amount, 2).cast("decimal(18,4)").alias("amount"), "description", "account", "category")


def inject_duplicates(ledger: DataFrame, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Append floor(n * rate) near-copies of rows drawn with replacement.

    A copy is 1-3 days later; 30% move by up to two cents; 40% get a PENDING,
    POSTED or TEMP suffix. ``origin_txn_id`` keeps the copied row as ground truth.
    """
    spark = ledger.sparkSession
    base = ledger.select("source_file", "txn_id", "date", "amount", "description")
    n = base.count()
    m = int(n * rate)
    out = base.withColumn("origin_txn_id", F.lit(None).cast("bigint"))
    if n == 0 or m == 0:
        return out
    ranked = global_rank(base, [F.col("source_file"), F.col("txn_id")], "pos")
    c = F.col("copy")
    draws = spark.range(m).withColumnRenamed("id", "copy").withColumn(
        "pos", (F.pmod(F.xxhash64(F.lit(seed), c, F.lit("pick")), F.lit(n)) + 1).cast("bigint"))
    cents = F.when(uniform(seed, c, "move") < 0.3,
                   F.floor(uniform(seed, c, "cents") * 5).cast("int") - 2).otherwise(F.lit(0))
    suffix = F.when(uniform(seed, c, "suffix") < 0.4, _pick(COPY_SUFFIXES, uniform(seed, c, "suffix_word"))) \
        .otherwise(F.lit(""))
    copies = draws.join(ranked, "pos").select(
        "source_file", (F.lit(1 << 62) + c).alias("txn_id"),
        (F.col("date") + F.make_interval(days=(F.floor(uniform(seed, c, "shift") * 3) + 1).cast("int"))).alias("date"),
        (F.col("amount") + cents.cast("decimal(18,4)") / 100).cast("decimal(18,4)").alias("amount"),
        F.concat("description", suffix).alias("description"),
        F.col("txn_id").alias("origin_txn_id"))
    return out.unionByName(copies)
