"""Structured Streaming over the card feed.

``stream_categorize_feed`` is stateless: each arriving record is cleaned and
categorized by the batch expressions and appended to a parquet table, with a
checkpoint so a restarted query resumes without loss or repeats.
``stream_card_ledger`` merges each micro-batch into the current-state store;
merges are idempotent, so a batch replayed after a failure is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import card_feed as cf
from ledgerlens.streaming.card_ledger import CardLedgerStore, CardSessionStore
from ledgerlens.streaming.merge_store import MergeStore
from ledgerlens.tables import table_stream


def stream_categorize_feed(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the categorizing stream until the available input is consumed; return the output table."""
    q = (cf.stream_categorize(table_stream(spark, inbox, "card_feed"))
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(out_dir))
    q.awaitTermination()
    return spark.read.parquet(out_dir)


def follow_feed(spark: SparkSession, inbox: str, store: MergeStore, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Merge every micro-batch of the feed into ``store`` until the available input is consumed.

    The store can be read after each batch. A restarted query goes on where it stopped.
    """
    q = (table_stream(spark, inbox, "card_feed", files_per_batch).writeStream
         .foreachBatch(lambda batch, _epoch: store.merge(batch))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_card_ledger(spark: SparkSession, inbox: str, store_dir: str, checkpoint: str) -> DataFrame:
    """The current state of each authorization, after following the feed."""
    store = CardLedgerStore(spark, store_dir)
    follow_feed(spark, inbox, store, checkpoint)
    return store.current()


def stream_card_sessions(spark: SparkSession, inbox: str, store_dir: str, checkpoint: str) -> DataFrame:
    """Each account's bursts of card use, after following the feed; a delivery counts however late it comes."""
    store = CardSessionStore(spark, store_dir)
    follow_feed(spark, inbox, store, checkpoint)
    return store.sessions()
