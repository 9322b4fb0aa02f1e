"""The end-to-end ledger job: ingest, categorize, mark duplicates, summarize.

Duplicate matching and group numbers never span files (scope
``["source_file"]``), so each file's result is independent of the others and
the same code serves batch and streaming runs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import match_key
from ledgerlens.operators import duplicates as dup
from ledgerlens.operators.categorize import categorize_first_match, fill_categories
from ledgerlens.operators.greedy_groups import SEGMENT_DAYS, greedy_groups
from ledgerlens.operators.reports import summary_net
from ledgerlens.session import staged
from ledgerlens.sources import statements as st
from ledgerlens.tables import statement_tables

FILE_SCOPE = ["source_file"]


@dataclass(frozen=True)
class DuplicateParams:
    """How rows match: at most ``window_days`` (1 to 30) apart, amounts within ``tolerance``,
    similarity at least ``threshold`` (0 to 1)."""

    window_days: int = dup.WINDOW_DAYS
    tolerance: Decimal = dup.AMOUNT_TOLERANCE
    threshold: float = dup.SIMILARITY_THRESHOLD
    segment_days: int = SEGMENT_DAYS

    def __post_init__(self):
        if not (1 <= self.window_days <= 30 and self.tolerance >= 0 and 0 <= self.threshold <= 1):
            raise ValueError(f"duplicate parameters out of bounds: {self}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage."""
    return staged(df)


def ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed ledger of a statement inbox, materialized once."""
    _, sheets, rows = statement_tables(spark, base_dir)
    return checkpointed(st.ingest_statements(sheets, rows))


def match_rows(ledger: DataFrame, scope=FILE_SCOPE, id_col: str = "txn_id",
               date_col: str = "date", description_col: str = "description") -> DataFrame:
    """Rows as the duplicate detector sees them: scope, id, date, amount, match key."""
    return ledger.select(*scope, F.col(id_col).alias("id"), F.col(date_col).alias("date"), "amount",
                         match_key(F.col(description_col)).alias("match_key"))


def pair_tables(rows: DataFrame, scope=FILE_SCOPE, params: DuplicateParams = DuplicateParams()):
    """(candidate pairs, fuzzy-scored pairs) of match rows."""
    pairs = dup.candidate_pairs(rows.filter(F.col("amount").isNotNull() & F.col("date").isNotNull()), scope,
                                window_days=params.window_days, tolerance=params.tolerance)
    pairs = checkpointed(pairs)
    return pairs, dup.score_pairs_fuzzy(pairs, rows, scope)


def duplicate_groups(rows: DataFrame, scope=FILE_SCOPE, params: DuplicateParams = DuplicateParams()) -> DataFrame:
    """(scope..., id, duplicate_group, role) of every row in a greedy group."""
    return greedy_groups(rows, scope, window_days=params.window_days, tolerance=params.tolerance,
                         threshold=params.threshold, segment_days=params.segment_days)


def process_ledger(ledger: DataFrame, params: DuplicateParams = DuplicateParams()) -> DataFrame:
    """Categorized ledger with is_duplicate and duplicate_group set per file."""
    categorized = categorize_first_match(ledger)
    groups = duplicate_groups(match_rows(ledger), FILE_SCOPE, params)
    return dup.mark_duplicates(categorized, groups, FILE_SCOPE, "txn_id")


def processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """process_ledger over the inbox in ``base_dir``, with categories filled."""
    return fill_categories(process_ledger(ingest(spark, base_dir)))


PROCESSED_COLUMNS = ("source_file", "txn_id", "category", "confidence", "is_duplicate", "duplicate_group")


def run_process_ledger(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Batch job: write ledger, quarantine, processed ledger and per-file summary.

    Outputs go under ``out_dir``: ``ledger``, ``quarantine``, ``processed``
    and ``summary``. All files are processed together, so a file's
    ``elapsed_seconds`` are its share of ``run_seconds`` by its rows.
    Returns the processed ledger read back.
    """
    started = time.monotonic()
    _, sheets, rows = statement_tables(spark, base_dir)
    # Both outputs come from one classification.
    classified = checkpointed(st.classify_rows(sheets, rows))
    st.to_ledger(classified).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    st.to_rejects(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ledger = spark.read.parquet(f"{out_dir}/ledger")
    result = fill_categories(process_ledger(ledger))
    result.write.mode("overwrite").parquet(f"{out_dir}/processed")
    done = spark.read.parquet(f"{out_dir}/processed")
    run_seconds = time.monotonic() - started
    share = F.col("total_rows") / F.lit(max(done.count(), 1))
    summary_net(done).withColumns({"elapsed_seconds": share * run_seconds, "run_seconds": F.lit(run_seconds)}) \
        .write.mode("overwrite").parquet(f"{out_dir}/summary")
    return done.select(*PROCESSED_COLUMNS)
