"""Ledgers of whole customers (tenants), from all statements that they uploaded.

Statements overlap and are uploaded twice, so their rows can't simply be added
up. Rows of files that the upload listing doesn't name belong to no customer and
are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.text import match_key

TRANSACTION = ["tenant_id", "account", "date", "amount", "description"]


def with_tenants(ledger: DataFrame, files: DataFrame, *more: str) -> DataFrame:
    """Ledger rows with the ``tenant_id`` of their file, and further columns of the listing if asked for."""
    return ledger.join(files.select(F.col("file_path").alias("source_file"), "tenant_id", *more), "source_file")


def consolidate_ledger(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """One ledger per customer, in which each transaction comes from one statement only.

    Repeats inside a file are transactions of their own. So of the files that show
    a transaction, the one with most copies supplies them all; ties go to the
    file uploaded first, then to the smaller path. ``files`` counts the files that
    show it. All of it is decided in one shuffle by the transaction's columns.
    """
    same, in_file = Window.partitionBy(*TRANSACTION), Window.partitionBy(*TRANSACTION, "source_file")
    supplier = F.min(F.struct((-F.col("copies")).alias("copies"), "modified_at", "source_file")).over(same)
    return (with_tenants(ledger, files, "modified_at")
            .withColumn("copies", F.count(F.lit(1)).over(in_file))
            .withColumn("first_copy", F.row_number().over(in_file.orderBy("txn_id")) == 1)
            .withColumn("supplier", supplier).withColumn("files", F.count_if("first_copy").over(same))
            .filter(F.col("supplier.source_file") == F.col("source_file"))
            .select("tenant_id", "source_file", "txn_id", "date", "amount", "description", "account", "files"))


def tax_year_report(consolidated: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Money in and out per customer, calendar year and category, without near-duplicate charges.

    ``categories`` holds category and source of each row, ``groups`` the duplicate
    groups, whose members are left out and whose anchors stay.
    """
    key = ["source_file", "txn_id"]
    rows = (consolidated.join(groups.filter(F.col("role") == "member").select(*key), key, "left_anti")
            .join(categories.select(*key, "category", "source"), key))
    amount, none = F.col("amount"), F.lit(0).cast("decimal(18,4)")
    inflow = F.sum(F.when(amount > 0, amount).otherwise(none))
    outflow = F.sum(F.when(amount < 0, amount).otherwise(none))
    return rows.groupBy("tenant_id", F.year("date").alias("year"), "category").agg(
        F.count(F.lit(1)).alias("n"), inflow.alias("inflow"), outflow.alias("outflow"), F.sum("amount").alias("net"),
        F.count_if(F.col("source") == "confirmed").alias("confirmed"))


def missing_statements(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Months without transactions per account, as unbroken runs within the customer's whole period."""
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    months = with_tenants(ledger, files).select("tenant_id", "account", month).distinct()
    # Only months remain here, so even the largest customer has few rows.
    customer = Window.partitionBy("tenant_id")
    account = Window.partitionBy("tenant_id", "account").orderBy("month")
    known = (months.withColumn("opens", F.min("month").over(customer)).withColumn("closes", F.max("month").over(customer))
             .withColumn("before", F.lag("month").over(account)).withColumn("after", F.lead("month").over(account)))
    later = F.struct((F.col("month") + 1).alias("first"), (F.coalesce("after", F.col("closes") + 1) - 1).alias("last"))
    earlier = F.struct(F.when(F.col("before").isNull(), F.col("opens")).alias("first"), (F.col("month") - 1).alias("last"))
    runs = known.select("tenant_id", "account", F.inline(F.array(earlier, later))).filter("first <= last")

    def first_day(column: str):
        return F.make_date(F.floor(F.col(column) / 12).cast("int"), F.col(column) % 12 + 1, F.lit(1))

    return runs.select("tenant_id", "account", first_day("first").alias("first_month"), first_day("last").alias("last_month"),
                       (F.col("last") - F.col("first") + 1).cast("long").alias("months"))


def drilldown_totals(processed: DataFrame, files: DataFrame) -> DataFrame:
    """Totals of every level from all customers down to one category of one file in one month.

    A null tenant, file, category or month stands for all of them. Rows first
    combine per merchant, which keeps the distinct merchants countable and leaves
    little to repeat for the twelve kinds of totals.
    """
    levels = ["tenant_id", "source_file", "category", "month"]
    rows = with_tenants(processed, files).select(
        "tenant_id", "source_file", "category", F.date_format("date", "yyyy-MM").alias("month"), "is_duplicate", "amount",
        "confidence", F.nullif(match_key(F.col("description")), F.lit("")).alias("merchant"))
    merchants = rows.groupBy(*levels, "merchant").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_duplicate").alias("duplicates"), F.sum("amount").alias("net"),
        F.sum(F.abs("amount")).alias("gross"), F.sum("confidence").alias("confidence"))
    sets = [[F.col(c) for c in (*place, *category, *month)] for place in ((), ("tenant_id",), ("tenant_id", "source_file"))
            for category in ((), ("category",)) for month in ((), ("month",))]
    totals = merchants.groupingSets(sets, *[F.col(c) for c in levels]).agg(
        F.sum("n").alias("n"), F.sum("duplicates").alias("duplicates"), F.sum("net").cast("decimal(28,4)").alias("net"),
        F.sum("gross").cast("decimal(28,4)").alias("gross"), F.count_distinct("merchant").alias("merchants"),
        (F.sum("confidence") / F.sum("n")).alias("confidence"))
    # The total over everything exists only if there are rows.
    return totals.filter(F.col("n") > 0)


def unify_signs(categorized: DataFrame, spending_confidence: float = 0.95) -> DataFrame:
    """Amounts with one meaning of plus and minus: sheets that show spending as positive are turned round.

    Rows whose category was found by keyword stand for spending. A sheet is turned
    if more of them are above 0 than below. ``turned`` says whether it was.
    """
    sheet = ["source_file", "sheet"]
    rows = categorized.select("source_file", "txn_id", "amount", "confidence", F.shiftright("txn_id", 32).alias("sheet"))
    by_keyword = rows.filter(F.col("confidence") == spending_confidence)
    turned = by_keyword.groupBy(*sheet).agg((F.sum(F.signum(F.col("amount"))) > 0).alias("turned")).filter("turned")
    amount = F.when(F.col("turned"), -F.col("amount")).otherwise(F.col("amount"))
    return rows.join(turned, sheet, "left").select("source_file", "txn_id", amount.cast("decimal(18,4)").alias("amount"),
                                                   F.coalesce("turned", F.lit(False)).alias("turned"))
