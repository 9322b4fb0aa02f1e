"""Reading the input tables of a statement inbox from one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATEMENT_TABLES = ("statement_files", "statement_sheets", "statement_rows")
FEED_TABLES = ("card_feed",)
RULE_TABLES = ("custom_rules", "category_labels")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The same table as a stream of its files, whether it is one file or a folder of parts."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def statement_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The file listing, the sheet headers and the sheet rows."""
    return tuple(read_table(spark, base_dir, n) for n in STATEMENT_TABLES)
