"""The upload listing: which files may be processed, and how each one went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank

ACCEPTED_SUFFIXES = (".xlsx", ".xls")
MAX_BYTES = 10 * 1024 * 1024
MAX_BYTES_SYNC = 5 * 1024 * 1024
UNREADABLE = "unsupported or unreadable"


def admit_files(files: DataFrame) -> DataFrame:
    """Per file: admitted, or the first reason it is refused (type, then size)."""
    name = F.substring_index(F.col("file_path"), "/", -1)
    accepted = name.endswith(ACCEPTED_SUFFIXES[0]) | name.endswith(ACCEPTED_SUFFIXES[1])
    limit = F.when(F.col("route") == "sync", F.lit(MAX_BYTES_SYNC)).otherwise(F.lit(MAX_BYTES))
    reason = (F.when(~accepted, F.lit("unsupported_type"))
              .when(F.col("size_bytes") > limit, F.lit("too_large")))
    return files.select("file_path", reason.isNull().alias("admitted"), reason.alias("reason"))


def ingest_manifest(files: DataFrame, sheets: DataFrame, processed: DataFrame) -> DataFrame:
    """Per listed file: status, error, ledger rows and flagged duplicates, newest first.

    A refused file is 'rejected' with its reason; an admitted file with no
    decoded sheets, or a legacy '.xls' file, is 'failed'; the rest 'completed'.
    """
    admitted = admit_files(files)
    has_sheets = sheets.select("file_path").distinct().withColumn("has_sheets", F.lit(True))
    counts = processed.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_duplicate")).alias("n_dups"))
    j = (files.select("file_path", "modified_at").join(admitted, "file_path")
         .join(has_sheets, "file_path", "left").join(counts, "file_path", "left"))
    failed = F.col("has_sheets").isNull() | F.col("file_path").endswith(".xls")
    status = (F.when(~F.col("admitted"), F.lit("rejected")).when(failed, F.lit("failed"))
              .otherwise(F.lit("completed")))
    out = j.select("file_path", "modified_at", status.alias("status"),
                   F.when(~F.col("admitted"), F.col("reason")).when(failed, F.lit(UNREADABLE)).alias("error"),
                   F.when(status == "completed", F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
                   F.when(status == "completed", F.coalesce("n_dups", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("duplicates"))
    ranked = global_rank(out, [F.col("modified_at").desc(), F.col("file_path").asc()])
    return ranked.select("file_path", "status", "error", "rows", "duplicates", "rank")
