"""What users confirmed: categories applied to the whole ledger, rows left to review, and how good the rules are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.text import match_key
from ledgerlens.operators.categorize import CONFIDENCE_THRESHOLD, categorize_first_match, fill_categories
from ledgerlens.operators.duplicates import epoch_micros
from ledgerlens.session import shuffled

KEY = ["source_file", "txn_id"]


def labelled_rows(labels: DataFrame) -> DataFrame:
    """User labels with the ledger's row key."""
    return labels.withColumn("source_file", F.col("file_path")).withColumn(
        "txn_id", F.col("sheet_idx").cast("bigint") * F.lit(1 << 32) + F.col("row_idx"))


def confirmed_labels(labels: DataFrame) -> DataFrame:
    """(source_file, txn_id, label): each row's latest label, trimmed and in lower case; ties go to the smaller text."""
    text = F.lower(F.trim("category"))
    latest = F.min(F.struct((-epoch_micros(F.col("labeled_at"))).alias("age"), text.alias("label")))
    return labelled_rows(labels).filter(text != "").groupBy(*KEY).agg(latest.alias("latest")).select(*KEY, "latest.label")


def apply_confirmed_categories(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Category of every ledger row by the first that applies: its own label, its merchant's, or the rules'.

    A merchant is a match key other than the empty one, in all files. Its category
    is the most frequent label among its confirmed rows, and the confidence that
    label's share of them. ``source`` is confirmed, merchant or rule.
    """
    rows = (fill_categories(categorize_first_match(ledger)).select(*KEY, "category", "confidence", match_key(F.col("description")).alias("match_key"))
            .join(confirmed_labels(labels), KEY, "left"))
    votes = rows.filter(F.col("label").isNotNull() & (F.col("match_key") != "")).groupBy("match_key", "label").agg(F.count(F.lit(1)).alias("n"))
    winners = votes.groupBy("match_key").agg(F.min(F.struct((-F.col("n")).alias("n"), "label")).alias("best"), F.sum("n").alias("all")) \
        .select("match_key", F.col("best.label").alias("merchant_label"), (-F.col("best.n") / F.col("all")).alias("share"))
    source = F.when(F.col("label").isNotNull(), "confirmed").when(F.col("merchant_label").isNotNull(), "merchant").otherwise("rule")
    confidence = F.when(F.col("label").isNotNull(), 1.0).otherwise(F.coalesce("share", "confidence"))
    return rows.join(winners, "match_key", "left").select(
        *KEY, F.coalesce("label", "merchant_label", F.lower("category")).alias("category"), confidence.alias("confidence"),
        source.alias("source"))


def review_queue(processed: DataFrame, labels: DataFrame, unusual: DataFrame) -> DataFrame:
    """Ledger rows that a person should look at, most pressing first in each file, with the reasons.

    A row is uncertain if its confidence is low and nobody has labelled it yet. More
    reasons come first, then larger amounts, then smaller ids.
    """
    rows = (processed.join(labelled_rows(labels).select(*KEY).distinct().withColumn("labelled", F.lit(True)), KEY, "left")
            .join(unusual.select(*KEY).withColumn("unusual", F.lit(True)), KEY, "left"))
    uncertain = (F.col("confidence") < CONFIDENCE_THRESHOLD) & F.col("labelled").isNull()
    reasons = F.array_compact(F.array(F.when(uncertain, "uncertain"), F.when(F.col("is_duplicate"), "duplicate"),
                                      F.when(F.col("unusual"), "unusual")))
    order = Window.partitionBy("source_file").orderBy(F.size("reasons").desc(), F.abs("amount").desc(), "txn_id")
    return (rows.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .select("source_file", "rank", "txn_id", "date", "amount", "description", "category", "reasons"))


def compare_categorizers(truth: DataFrame, methods: dict[str, DataFrame]) -> DataFrame:
    """Precision and recall per category, and accuracy, of each method on rows with a known category.

    ``truth`` and each method hold (source_file, txn_id, category). Case and outer
    spaces don't matter.
    """
    def plain(category: str):
        return F.lower(F.trim(category))

    judged = truth.select(*KEY, plain("category").alias("truth"))
    assigned = None
    for name, result in methods.items():
        part = shuffled(judged).join(result.select(*KEY, plain("category").alias("assigned")), KEY).select(F.lit(name).alias("method"), "truth", "assigned")
        assigned = part if assigned is None else assigned.union(part)
    counts = assigned.groupBy("method", "truth", "assigned").agg(F.count(F.lit(1)).alias("n"))
    right = F.when(F.col("truth") == F.col("assigned"), F.col("n")).otherwise(0)
    # Each pair of categories counts for the one that is true and for the one that was assigned.
    sides = F.inline(F.array(
        F.struct(F.col("truth").alias("category"), F.col("n").alias("confirmed"), F.lit(0).cast("long").alias("assigned_n"), right.alias("correct")),
        F.struct(F.col("assigned").alias("category"), F.lit(0).cast("long").alias("confirmed"), F.col("n").alias("assigned_n"), F.lit(0).cast("long").alias("correct"))))
    totals = counts.select("method", sides).groupBy("method", "category").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("assigned_n").alias("assigned"), F.sum("correct").alias("correct"))
    whole = Window.partitionBy("method")
    return totals.select("method", "category", "confirmed", "assigned", "correct",
                         F.try_divide("correct", "assigned").alias("precision"), F.try_divide("correct", "confirmed").alias("recall"),
                         (F.sum("correct").over(whole) / F.sum("confirmed").over(whole)).alias("accuracy"))
