"""Samples that follow stated shares; all documents are made up for the test."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.source_mix import mix_sources, token_count


def made_up_docs(spark, rows=40_000):
    """Two thirds from one source, languages and subjects unevenly spread over the sources."""
    return (spark.range(rows).withColumnRenamed("id", "doc_id").withColumn("source", F.expr("CASE WHEN doc_id % 3 < 2 THEN 'web' "
            "WHEN doc_id % 2 = 0 THEN 'books' END"))
            .withColumn("lang", F.expr("IF(doc_id % 7 < 5, 'en', 'fr')"))
            .withColumn("subject", F.expr("IF(doc_id % 11 < 8, 'law', 'art')"))
            .withColumn("text", F.expr("repeat('word ', cast(20 + doc_id % 60 as int))")))


def shares(docs, column):
    sums = docs.groupBy(column).agg(F.sum(token_count(F.col("text"))).alias("n")).collect()
    return {r[column]: r["n"] / sum(s["n"] for s in sums) for r in sums}


def test_sample_follows_stated_shares(spark):
    docs = made_up_docs(spark)
    table = "value string, target double"
    targets = {"source": spark.createDataFrame([("web", 2.0), ("books", 1.0), (None, 1.0), ("absent", 5.0)], table),
               "lang": spark.createDataFrame([("en", 0.5), ("fr", 0.5)], table),
               "topic": spark.createDataFrame([("law", 0.3), ("art", 0.7)], table)}
    drawn = mix_sources(docs, topic=F.col("subject"), targets=targets).cache()
    assert drawn.columns == docs.columns and drawn.exceptAll(docs).count() == 0
    assert 2_000 < drawn.count() < 40_000
    assert shares(drawn, "source") == pytest.approx({"web": 0.5, "books": 0.25, None: 0.25}, abs=0.03)
    assert shares(drawn, "lang") == pytest.approx({"en": 0.5, "fr": 0.5}, abs=0.03)
    assert shares(drawn, "subject") == pytest.approx({"law": 0.3, "art": 0.7}, abs=0.03)


def test_values_without_a_target_and_wrong_targets(spark):
    docs = made_up_docs(spark, 3_000)
    only = spark.createDataFrame([("books", 1.0), ("web", None)], "value string, target double")
    assert set(shares(mix_sources(docs, targets={"source": only}), "source")) == {"books"}
    with pytest.raises(ValueError, match="no document has a lang"):
        mix_sources(docs, targets={"lang": only})
    with pytest.raises(ValueError, match="unknown margins: country"):
        mix_sources(docs, targets={"country": only})
