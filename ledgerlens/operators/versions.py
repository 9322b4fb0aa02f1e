"""Where the browser version of the ledger tool and the batch version disagree.

Both read the same statements. The browser version recognises lookup sheets,
headers and amounts by other rules, categorizes with the heuristic cascade, and
takes only charges with equal match keys as duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import prefix_amount
from ledgerlens.functions.text import match_key
from ledgerlens.operators.categorize import cascade_heuristic
from ledgerlens.operators.duplicates import AMOUNT_TOLERANCE, mark_duplicates
from ledgerlens.operators.greedy_groups import compare_rows, group_compared
from ledgerlens.session import staged
from ledgerlens.sources import statements as st

KEY = ["source_file", "txn_id"]
COMPARED = ("date", "amount", "description", "category", "is_duplicate")
#: Names of the compared columns in ``differs``, where they are others.
SHOWN_AS = {"is_duplicate": "duplicate"}


def _by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Header and alias match if more than 0.7 of the longer text stays unedited."""
    longest = F.greatest(F.length("header"), F.length("alias"))
    kept = longest - F.levenshtein("header", "alias")
    return pairs.withColumn("ratio", kept / longest).filter(kept * 10 > longest * 7)


def browser_ledger(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """The typed ledger as the browser version reads it."""
    sheets = sheets.filter(~st.is_lookup_sheet(F.col("sheet_name"), "contains"))
    mapping = st.choose_columns(sheets, F.lower("raw"), _by_edit_distance)
    return st.to_ledger(st.classify_rows(sheets, rows, mapping, prefix_amount))


def _within_tolerance(x: Column, y: Column) -> Column:
    """Amounts are compared as doubles, where a difference of one cent can come out as slightly more."""
    return F.abs(x.cast("double") - y.cast("double")) <= F.lit(float(AMOUNT_TOLERANCE))


def browser_version(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """The processed ledger as the browser version makes it."""
    ledger = staged(browser_ledger(sheets, rows))
    charges = ledger.select("source_file", F.col("txn_id").alias("id"), "date", "amount", match_key(F.col("description")).alias("match_key"))
    groups = group_compared(compare_rows(charges, ["source_file"], None, near_amounts=_within_tolerance))
    return mark_duplicates(cascade_heuristic(ledger), groups, ["source_file"], "txn_id")


def compare_versions(batch: DataFrame, browser: DataFrame) -> DataFrame:
    """Rows that only one version keeps or that differ in a value, with both versions' values."""
    def side(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.select(*KEY, F.struct(*COMPARED).alias(name))

    both = side(batch, "batch").join(side(browser, "browser"), KEY, "full")
    values = [F.when(~F.col(f"batch.{c}").eqNullSafe(F.col(f"browser.{c}")), SHOWN_AS.get(c, c)) for c in COMPARED]
    differs = F.when(F.col("batch").isNull() | F.col("browser").isNull(), F.array(F.lit("kept"))).otherwise(F.array_compact(F.array(*values)))
    shown = [F.col(f"{version}.{c}").alias(f"{version}_{SHOWN_AS.get(c, c)}") for c in ("amount", "category", "is_duplicate")
             for version in ("batch", "browser")]
    return both.withColumn("differs", differs).filter(F.size("differs") > 0).select(*KEY, "differs", *shown)
