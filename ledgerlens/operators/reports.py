"""Summary and report tables over a processed ledger.

Every table is a hash aggregate with partial (map-side) and final phases, or a
small window over already aggregated rows. Top-k per file uses a row_number
filter, which Spark turns into a per-partition group limit before the shuffle.
``scope`` is the grouping of the cross-row reports, ``["source_file"]`` for
per-file results and ``[]`` for one ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.taxonomy import UNCATEGORIZED

FILE = ["source_file"]
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
HISTOGRAM_BINS = 20


def summary_net(ledger: DataFrame, scope=FILE) -> DataFrame:
    """Rows, unique and duplicate counts, signed total, date range, distinct categories."""
    return ledger.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.count_if(F.col("is_duplicate"))).alias("unique_rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicate_rows"),
        F.sum("amount").alias("total_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("category").alias("categories"),
    )


def summary_gross(ledger: DataFrame, scope=FILE) -> DataFrame:
    """As summary_net, with the total of absolute amounts and mean confidence."""
    return ledger.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.count_if(F.col("is_duplicate"))).alias("unique_rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicate_rows"),
        F.sum(F.abs("amount")).alias("gross_amount"),
        F.avg("confidence").alias("mean_confidence"),
    )


def confidence_stats(ledger: DataFrame, scope=FILE) -> DataFrame:
    return ledger.groupBy(*scope).agg(
        F.avg("confidence").alias("mean"),
        F.median("confidence").alias("median"),
        F.stddev_samp("confidence").alias("stddev_sample"),
        F.stddev_pop("confidence").alias("stddev_population"),
    )


def category_totals(ledger: DataFrame, scope=FILE) -> DataFrame:
    return ledger.groupBy(*scope, "category").agg(
        F.sum("amount").alias("net"),
        F.sum(F.abs("amount")).alias("gross"),
        F.count(F.lit(1)).alias("n"),
    )


def category_shares(ledger: DataFrame, scope=FILE) -> DataFrame:
    """Pie slices: abs(net) over the sum of abs(net), and gross over total gross."""
    t = category_totals(ledger, scope)
    w = Window.partitionBy(*scope)
    net = F.abs(F.col("net")).cast("double")
    gross = F.col("gross").cast("double")
    return t.select(*scope, "category",
                    F.try_divide(net, F.sum(net).over(w)).alias("net_share"),
                    F.try_divide(gross, F.sum(gross).over(w)).alias("gross_share"))


def category_summary(ledger: DataFrame, scope=FILE) -> DataFrame:
    return ledger.groupBy(*scope, "category").agg(
        F.bround(F.sum("amount"), 2).cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("count"),
        F.bround(F.avg("amount"), 2).cast("decimal(28,2)").alias("mean_amount"),
        F.bround(F.avg("confidence"), 2).alias("mean_confidence"),
    )


def _month(col="date"):
    return F.date_format(col, "yyyy-MM")


def monthly_net(ledger: DataFrame, scope=FILE) -> DataFrame:
    return ledger.groupBy(*scope, _month().alias("month")).agg(
        F.sum("amount").alias("net"), F.count(F.lit(1)).alias("n"))


def monthly_gross(ledger: DataFrame, scope=FILE) -> DataFrame:
    g = ledger.groupBy(*scope, _month().alias("month")).agg(F.sum(F.abs("amount")).alias("gross"))
    return g.withColumn("rank", F.row_number().over(Window.partitionBy(*scope).orderBy("month")).cast("int"))


def amount_histogram(ledger: DataFrame, scope=FILE, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of abs(amount) from min to max; the max joins the last bin."""
    a = ledger.select(*scope, F.abs("amount").alias("x"))
    bounds = a.groupBy(*scope).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    binned = (a.join(bounds, scope)
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(0))
                          .otherwise(F.least(F.expr(f"({bins} * (x - lo)) div (hi - lo)"), F.lit(bins - 1)))
                          .cast("int"))
              .groupBy(*scope, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*scope, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    return (grid.join(binned, [*scope, "bin"], "left")
            .select(*scope, F.col("bin").cast("int").alias("bin"),
                    (F.col("lo").cast("double") + F.col("bin").cast("double") * width).alias("bin_start"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def weekday_hour_counts(ledger: DataFrame, scope=FILE) -> DataFrame:
    """Row counts for every weekday and hour, zero-filled."""
    counts = ledger.groupBy(*scope, F.date_format("date", "EEEE").alias("weekday"),
                            F.hour("date").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    keys = ledger.select(*scope).distinct() if scope else ledger.sparkSession.range(1).select()
    grid = keys.select(*scope, F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("weekday")) \
        .select(*scope, "weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (grid.join(counts, [*scope, "weekday", "hour"], "left")
            .select(*scope, "weekday", F.col("hour").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def duplicate_stats(ledger: DataFrame, scope=FILE) -> DataFrame:
    return ledger.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("total"),
        (F.count(F.lit(1)) - F.count_if(F.col("is_duplicate"))).alias("unique_rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicates"),
        F.count_distinct("duplicate_group").alias("groups"),
    )


def confidence_by_category(ledger: DataFrame, scope=FILE) -> DataFrame:
    return ledger.groupBy(*scope, "category").agg(F.avg("confidence").alias("mean_confidence"),
                                                  F.count(F.lit(1)).alias("n"))


def confidence_quartiles(ledger: DataFrame, scope=FILE) -> DataFrame:
    """min, q1, median, q3, max by linear interpolation between order statistics."""
    q = ledger.groupBy(*scope, "category").agg(
        F.min("confidence").alias("min"),
        F.percentile("confidence", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("confidence").alias("max"))
    return q.select(*scope, "category", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "max")


def categorization_coverage(ledger: DataFrame, scope=FILE) -> DataFrame:
    """Share of rows given a real category (not Uncategorized), and mean confidence."""
    return ledger.groupBy(*scope).agg(
        F.avg((F.col("category") != F.lit(UNCATEGORIZED)).cast("double")).alias("coverage"),
        F.avg("confidence").alias("mean_confidence"))


def _top(df: DataFrame, scope, order, k: int) -> DataFrame:
    w = Window.partitionBy(*scope).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_categories(ledger: DataFrame, scope=FILE, k: int = 10) -> DataFrame:
    t = category_totals(ledger, scope)
    return _top(t, scope, [F.abs("net").desc(), F.col("category").asc()], k) \
        .select(*scope, "rank", "category", "net")


def largest_transactions(ledger: DataFrame, scope=FILE, k: int = 5) -> DataFrame:
    return _top(ledger, scope, [F.col("amount").desc(), F.col("txn_id").asc()], k) \
        .select(*scope, "rank", "txn_id", "date", "amount", "description", "category")


def latest_transactions(ledger: DataFrame, scope=FILE, k: int = 50) -> DataFrame:
    return _top(ledger, scope, [F.col("date").desc(), F.col("txn_id").asc()], k) \
        .select(*scope, "rank", "txn_id", "date", F.abs("amount").alias("abs_amount"), "category", "is_duplicate")


def filter_duplicates(ledger: DataFrame) -> DataFrame:
    """Every row tagged 'duplicates' (flagged, anchors included) or 'unique'."""
    return ledger.select("source_file", "txn_id",
                         F.when(F.col("is_duplicate"), F.lit("duplicates")).otherwise(F.lit("unique")).alias("part"))


LEDGER_ORDER = ("date", "source_file", "txn_id")


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger in its output order: date, then file, then row id, all ascending.

    A global sort: Spark samples the keys, range-partitions the rows and sorts
    each range, so no task holds more than its share. Only outputs use it;
    every other operator is order-free.
    """
    return ledger.orderBy(*[F.col(c).asc_nulls_first() for c in LEDGER_ORDER])


def union_ledgers(*ledgers: DataFrame) -> DataFrame:
    """One ledger from several, repeats kept; columns one input lacks are null in its rows.

    Duplicate matching and group numbers are per file, so ledgers of different
    files combine without renumbering.
    """
    if not ledgers:
        raise ValueError("union_ledgers needs at least one ledger")
    out = ledgers[0]
    for other in ledgers[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
