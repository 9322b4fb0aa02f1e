"""How well duplicate detection finds known near-copies, at several similarity thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.similarity import fuzzy_points_udf
from ledgerlens.functions.text import match_key
from ledgerlens.operators.greedy_groups import EQUAL, compare_rows, group_compared
from ledgerlens.session import staged

THRESHOLDS = tuple(map(Decimal, ("0.70", "0.75", "0.80", "0.85", "0.90", "0.95")))


def tune_duplicate_threshold(ledger: DataFrame, thresholds: Sequence[Decimal] = THRESHOLDS) -> DataFrame:
    """Recall and precision of the duplicate flags, one row per threshold.

    ``ledger`` says of each row whether it is a ``planted`` copy and whether it
    ``was_copied``. A flagged row of either kind is a hit. Precision is a lower
    bound where the ledger has duplicates of its own. Descriptions are compared
    once, for the lowest threshold; the links kept with their score then serve all
    of them.
    """
    rows = staged(ledger.select("source_file", F.col("txn_id").alias("id"), "date", "amount", match_key(F.col("description")).alias("match_key"),
                                "planted", "was_copied"))
    points = {threshold: int(threshold * EQUAL) for threshold in thresholds}
    compared = compare_rows(rows, ["source_file"], fuzzy_points_udf(min(points.values())))
    planted = rows.agg(F.count_if("planted").alias("planted"))
    out = None
    for threshold, least in points.items():
        flagged = group_compared(compared, least).select("source_file", "id").join(rows, ["source_file", "id"])
        counts = flagged.agg(F.count_if("planted").alias("found"), F.count(F.lit(1)).alias("flagged"),
                             F.count_if(F.col("planted") | F.col("was_copied")).alias("hits"))
        row = planted.join(counts).select(F.lit(threshold).cast("decimal(3,2)").alias("threshold"), "planted", "found", "flagged", "hits",
                                          F.try_divide("found", "planted").alias("recall"), F.try_divide("hits", "flagged").alias("precision"))
        out = row if out is None else out.union(row)
    return out
