"""Output jobs over a statement inbox: exports, reports, streams and generators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import generate as gen
from ledgerlens.operators import reports as rep
from ledgerlens.operators.categorize import categorize_first_match, fill_categories
from ledgerlens.plans import ledger as lp
from ledgerlens.session import run_dir
from ledgerlens.sinks import exports as ex
from ledgerlens.sources import statements as st
from ledgerlens.tables import statement_tables


def export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.export_csv(lp.processed(spark, base_dir), run_dir(spark, "export-csv"))


def export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    _, sheets, rows = statement_tables(spark, base_dir)
    return ex.export_json(lp.processed(spark, base_dir), st.raw_cells_map(sheets, rows),
                          run_dir(spark, "export-json"))


def export_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "workbooks")
    return ex.export_workbooks(lp.processed(spark, base_dir), out)


def text_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.export_text_reports(lp.processed(spark, base_dir), run_dir(spark, "text-reports"))


REPORTS = {
    "summary_net": rep.summary_net, "summary_gross": rep.summary_gross,
    "confidence_stats": rep.confidence_stats, "category_totals": rep.category_totals,
    "category_shares": rep.category_shares, "category_summary": rep.category_summary,
    "monthly_net": rep.monthly_net, "monthly_gross": rep.monthly_gross,
    "amount_histogram": rep.amount_histogram, "weekday_hour_counts": rep.weekday_hour_counts,
    "duplicate_stats": rep.duplicate_stats, "confidence_by_category": rep.confidence_by_category,
    "confidence_quartiles": rep.confidence_quartiles, "categorization_coverage": rep.categorization_coverage,
    "top_categories": rep.top_categories, "largest_transactions": rep.largest_transactions,
    "latest_transactions": rep.latest_transactions,
}


def _exports(spark: SparkSession, base_dir: str) -> dict[str, Callable[[DataFrame, str], DataFrame]]:
    """What writes each export format under a folder and reads it back."""
    def json(ledger: DataFrame, out: str) -> DataFrame:
        _, sheets, rows = statement_tables(spark, base_dir)
        return ex.export_json(ledger, st.raw_cells_map(sheets, rows), out)

    return {"csv": ex.export_csv, "json": json, "workbooks": ex.export_workbooks, "text": ex.export_text_reports}


EXPORT_FORMATS = ("csv", "json", "workbooks", "text")


def report_tables(spark: SparkSession, base_dir: str, formats: Sequence[str] = EXPORT_FORMATS) -> DataFrame:
    """Every report output from one processed ledger, materialized once and reused.

    Writes each table, the duplicate and unique lists and the exports of the given
    formats under one run folder; returns (output, rows, path).
    """
    exports = _exports(spark, base_dir)
    if unknown := sorted(set(formats) - set(exports)):
        raise ValueError(f"unknown export formats: {', '.join(unknown)}; known are {', '.join(exports)}")
    out = run_dir(spark, "reports")
    ledger = spark.read.parquet(_write(lp.processed(spark, base_dir), f"{out}/ledger"))
    tables = {name: report(ledger) for name, report in REPORTS.items()}
    tables |= {"duplicates": ledger.filter(F.col("is_duplicate")), "unique": ledger.filter(~F.col("is_duplicate"))}
    written = [(name, spark.read.parquet(_write(table, f"{out}/{name}")).count(), f"{out}/{name}") for name, table in tables.items()]
    written += [(f"export_{name}", exports[name](ledger, f"{out}/export_{name}").count(), f"{out}/export_{name}") for name in formats]
    return spark.createDataFrame(written, "output string, rows long, path string")


def _write(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def stream_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    from ledgerlens.streaming.statements import stream_statements as run
    out = run_dir(spark, "inbox-stream")
    ledger = run(spark, base_dir, f"{out}/output", f"{out}/checkpoint")
    return ledger.select(*lp.PROCESSED_COLUMNS)


def generate_ledger(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A labelled synthetic ledger as large as the inbox's ledger, over the same dates."""
    return gen.generate_ledger(fill_categories(categorize_first_match(lp.ingest(spark, base_dir))), seed=seed)


def inject_duplicates(spark: SparkSession, base_dir: str, rate: float = 0.1, seed: int = 42) -> DataFrame:
    return gen.inject_duplicates(lp.ingest(spark, base_dir), rate, seed)
