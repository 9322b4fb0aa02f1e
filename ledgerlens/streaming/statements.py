"""Watch the statement inbox and process each file whose data arrives.

The listing, the sheets and the rows are all read as streams, since a file's
sheets and rows may arrive after its listing. Each micro-batch files what arrived
under ``arrived``, partitioned by a hash of the file, then runs the batch ledger
job on every file that it touches, over all of that file's data so far. It reads
the partitions of these files only, never the whole inbox. All outputs go under
``batch_id=<n>`` and replace those of any earlier attempt of the same batch. A file's newest batch holds its result. Matching and group
numbers never span files, so a file's rows do not depend on which batch brought
them, and the checkpoint lets a restarted query continue where it stopped.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.categorize import fill_categories
from ledgerlens.plans import ledger as lp
from ledgerlens.session import small_enough, staged
from ledgerlens.sources import files as fl
from ledgerlens.sources import statements as st
from ledgerlens.tables import STATEMENT_TABLES, table_stream


#: Arrived data is kept in this many partitions, each holding the files of one hash value.
FILE_GROUPS = 256
#: A partition's rows are written in tasks of at most this many rows of one sheet.
TASK_ROWS = 500_000


def arrivals(tables: Iterable[DataFrame]) -> DataFrame:
    """The statement tables as one: ``file_path`` and, in the column named by its table, the row."""
    parts = [table.select("file_path", F.struct("*").alias(name)) for name, table in zip(STATEMENT_TABLES, tables)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def keep_arrivals(batch: DataFrame, folder: str, batch_id: int) -> tuple[DataFrame, list[DataFrame]]:
    """Store what a batch brought; return its file paths and all data that these files have so far, by table."""
    spark = batch.sparkSession
    group = F.pmod(F.xxhash64("file_path"), F.lit(FILE_GROUPS)).cast("int")
    slice_ = F.floor(F.coalesce(F.col("statement_rows.row_idx"), F.lit(0)) / TASK_ROWS)
    (batch.withColumn("file_group", group).repartition("file_group", slice_)
     .write.mode("overwrite").partitionBy("file_group").parquet(f"{folder}/batch_id={batch_id}"))
    own = spark.read.schema(batch.schema).parquet(f"{folder}/batch_id={batch_id}")
    names = staged(own.select("file_path").distinct())
    groups = [r[0] for r in names.select(group).distinct().collect()]
    stored = spark.read.schema(f"{batch.schema.toDDL()}, batch_id bigint, file_group int").parquet(folder)
    # A batch that is tried again must not see later ones.
    so_far = (stored.filter((F.col("batch_id") <= batch_id) & F.col("file_group").isin(groups))
              .join(small_enough(names), "file_path", "left_semi"))
    return names, [so_far.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in STATEMENT_TABLES]


def process_batch(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Process the files that ``batch`` touches and record their outcome."""
    spark = batch.sparkSession
    started = time.monotonic()
    names, (listed, sheets, rows) = keep_arrivals(batch, f"{out_dir}/arrived", batch_id)
    processed = fill_categories(lp.process_ledger(staged(st.ingest_statements(sheets, rows))))
    processed.write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}")
    done = spark.read.parquet(f"{out_dir}/ledger/batch_id={batch_id}")
    manifest = fl.ingest_manifest(listed, sheets, done).withColumn(
        "elapsed_seconds", F.lit(time.monotonic() - started))
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifest/batch_id={batch_id}")
    names.write.mode("overwrite").parquet(f"{out_dir}/touched/batch_id={batch_id}")


def current_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The processed rows of every file, from the newest batch that touched it."""
    newest = spark.read.parquet(f"{out_dir}/touched").groupBy(F.col("file_path").alias("source_file")) \
        .agg(F.max("batch_id").alias("batch_id"))
    ledger = spark.read.parquet(f"{out_dir}/ledger")
    return ledger.join(newest, ["source_file", "batch_id"], "left_semi").drop("batch_id")


def stream_statements(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the inbox stream until the available files are consumed; return the processed ledger."""
    q = (arrivals(table_stream(spark, inbox, name) for name in STATEMENT_TABLES).writeStream
         .foreachBatch(lambda batch, batch_id: process_batch(batch, out_dir, batch_id))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_ledger(spark, out_dir)
