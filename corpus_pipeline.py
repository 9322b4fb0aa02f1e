"""The corpus pipeline: from raw documents to training shards.

Each stage takes the documents that its predecessor kept and returns those that
go on. ``run`` writes every stage's result as Parquet in the shared checkpoint
folder and reads it back for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.hilbert_shards import shard_documents_of
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.quality_rules import keep_good_documents
from ledgerlens.llm.source_mix import mix_sources
from ledgerlens.session import staged
from ledgerlens.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the surface rules and read like those labelled good."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, on shingles of five words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights of sources, languages and topics."""
    return mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document a shard and a place in it, along the Hilbert curve over its metadata."""
    return shard_documents_of(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
