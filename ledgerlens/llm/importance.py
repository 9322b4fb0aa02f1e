"""Importance resampling: draw the documents that read most like a target collection.

Every run of words is a feature and falls into a bucket by its CRC-32. A bucket
gains a document as much as it is more frequent in the target than in the whole
corpus (Xie, Santurkar, Ma and Liang, 2023). Documents are drawn without
replacement with probabilities that follow these weights: each weight gets Gumbel
noise made from the document's id, and the highest sums win, so the same
documents are drawn however the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.crc import crc32_of_spans
from ledgerlens.llm.terms import Piece, pieces
from ledgerlens.llm.words import texts_of
from ledgerlens.operators.ranking import global_rank
from ledgerlens.session import ship_package, staged
from ledgerlens.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"


def feature_buckets(piece: Piece, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every run of 1 to ``longest`` words of a piece, without those that an earlier piece had."""
    lengths = piece.words.end - piece.words.start
    end = np.cumsum(lengths + 1) - 1
    start = end - lengths
    # The words again, with exactly one space after each.
    joined = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, dtype=np.uint8)
    of_word = np.ones(len(joined), dtype=bool)
    of_word[end] = False
    joined[of_word] = piece.data[piece.data != 0x20]
    owner = piece.words.owner()
    texts, found = [], []
    for length in range(1, longest + 1):
        last = np.arange(max(length - 1, piece.seen), len(end))
        last = last[owner[last] == owner[last - length + 1]]
        crc = np.empty(len(last), dtype=np.uint32)
        for turn in range(length):
            # Every length-th run, so that runs don't overlap.
            own = last % length == turn
            crc[own] = crc32_of_spans(joined, start[last[own] - length + 1], end[last[own]])
        texts.append(owner[last])
        found.append(crc % np.uint32(buckets))
    return np.concatenate(texts), np.concatenate(found).astype(np.int64)


def _count_batches(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for piece in pieces(texts_of(batch.column("text")), longest - 1):
                total += np.bincount(feature_buckets(piece, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
    return run


def _weigh_batches(longest: int, gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, len(batch)), dtype=np.int64)
            for piece in pieces(texts_of(batch.column("text")), longest - 1):
                owner, bucket = feature_buckets(piece, longest, len(gains))
                rows = np.arange(len(piece.words.first) - 1) + piece.row
                n_words[rows] += np.diff(piece.words.first)
                n_words[piece.row] -= piece.seen
                np.add.at(n_features, owner + piece.row, 1)
                np.add.at(weight, owner + piece.row, gains[bucket])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (n_words, n_features, weight))],
                                             names=["id", "n_words", "n_features", "weight"])
    return run


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""
    counts = texts.mapInArrow(_count_batches(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for row in counts.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the corpus, each count raised by one."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    buckets = len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       target_text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(id, n_words, n_features, weight) of every row of ``docs``, by how much it reads like the texts of ``target``.

    Features are all runs of 1 to ``longest`` words. A null or empty text has no
    features and weight 0; rows that repeat an id stay separate rows; an empty
    target or corpus counts as one where every bucket is equally full. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = target.select(F.col(target_text).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(wanted, longest, buckets))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_weigh_batches(longest, gains), f"id {id_type}, n_words long, n_features long, weight long")


def draw_documents(weights: DataFrame, *, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: str = SEED) -> DataFrame:
    """``weights`` with ``score`` and ``rank``: the drawn rows count from 1, all others have no rank.

    Of the rows with at least ``least_words`` words, ``percent`` hundredths are
    drawn, rounded down: those with the highest scores, ties to the smaller id. A
    row without id is scored as if its id were an empty text.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = staged(weights.withColumn("score", (F.col("weight") + noise).cast("long")))
    eligible = F.col("n_words") >= least_words
    most = percent * scored.filter(eligible).count() // 100
    ranked = global_rank(scored, [eligible.desc(), F.desc("score"), F.asc_nulls_last("id")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))


def resample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of ``documents`` by likeness to the ``benchmark`` texts, one row per document."""
    weights = importance_weights(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return draw_documents(weights).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
