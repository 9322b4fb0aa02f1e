"""Rule-based categorization of ledger rows.

All strategies are single projections of built-in expressions, so they run
with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import taxonomy as tx
from ledgerlens.operators.features import heuristic_features

CONFIDENCE_THRESHOLD = 0.8


def categorize_first_match(ledger: DataFrame) -> DataFrame:
    """First base-taxonomy category with a keyword hit (0.95), else the amount fallback."""
    r = tx.first_match(F.col("description"), F.col("amount"))
    return ledger.withColumn("_c", r).withColumn("category", F.col("_c.category")) \
        .withColumn("confidence", F.col("_c.confidence")).drop("_c")


def categorize_best_match(ledger: DataFrame) -> DataFrame:
    """Best keyword score over the extended taxonomy, else the amount fallback."""
    r = tx.best_match(F.col("description"), F.col("amount"))
    return ledger.withColumn("_c", r).withColumn("category", F.col("_c.category")) \
        .withColumn("confidence", F.col("_c.confidence")).drop("_c")


def heuristic_category(ledger: DataFrame) -> DataFrame:
    """Per-category heuristic scores; the best label if its score exceeds 0.3."""
    f = heuristic_features(ledger)
    best = tx.heuristic_best(F.col("description"), F.col("amount_band"), F.col("day"), F.col("is_weekend"))
    return (f.withColumn("_h", best)
            .withColumn("best_category", F.col("_h.category"))
            .withColumn("score", F.col("_h.score"))
            .withColumn("label", F.when(F.col("score") > F.lit(0.3), F.col("best_category"))
                        .otherwise(F.lit(tx.UNCATEGORIZED)))
            .drop("_h"))


def cascade_heuristic(ledger: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Best-match rules; below the threshold a strictly more confident heuristic label wins."""
    rules = categorize_best_match(ledger)
    h = heuristic_category(rules.withColumnRenamed("category", "rule_category")
                           .withColumnRenamed("confidence", "rule_confidence"))
    use_h = (F.col("rule_confidence") < F.lit(threshold)) & (F.col("score") > F.col("rule_confidence"))
    return (h.withColumn("category", F.when(use_h, F.col("label")).otherwise(F.col("rule_category")))
            .withColumn("confidence", F.when(use_h, F.col("score")).otherwise(F.col("rule_confidence")))
            .withColumn("source", F.when(use_h, F.lit("heuristic")).otherwise(F.lit("rule"))))


def fill_categories(ledger: DataFrame) -> DataFrame:
    """Null or empty category becomes Uncategorized."""
    return ledger.withColumn("category", F.coalesce(F.nullif(F.col("category"), F.lit("")),
                                                    F.lit(tx.UNCATEGORIZED)))
