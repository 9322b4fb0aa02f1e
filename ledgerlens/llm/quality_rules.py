"""Quality rules: surface checks, then a hashed n-gram likelihood ratio.

Single words and word pairs of all documents are counted in hashed buckets,
once over the trusted documents and once over the whole corpus. A document's
score is the mean, over its n-grams, of the logarithm of the bucket's share in
the trusted text divided by its share in the corpus. Every document that passes
the surface checks is kept if its score reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import Texts, Words, chain, find_words, slices, span_hashes
from ledgerlens.session import ship_package, small_enough
from ledgerlens.tables import columns_of, read_table

BUCKETS = 1 << 16
#: Mean log ratio under which a document reads unlike the trusted text.
THRESHOLD = -0.15
MIN_WORDS = 50
PRIOR = 4
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner holds it at least twice, and whether it is not the first of them."""
    order = np.lexsort((values, owners))
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = (values[order][1:] == values[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    twice, later = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def surface_measures(texts: Texts, words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The surface measures of each text, as documented in ``rate_documents``."""
    n, size = len(texts), len(texts.data)
    owner = words.owner()
    points = np.zeros(size + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.end] - points[words.start]

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < size]
    ends = np.append(starts[1:], size)
    ends = ends - (texts.data[ends - 1] == 10) if size else ends
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_owner = np.searchsorted(texts.offsets, starts, "right") - 1
    _, later = _repeated(line_owner, span_hashes(texts.data, starts, ends))

    windows = chain(hashes, 3)
    inside = owner[:len(windows)] == owner[len(hashes) - len(windows):]
    twice = np.zeros(len(windows), dtype=bool)
    twice[inside] = _repeated(owner[:len(windows)][inside], windows[inside])[0]
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        covered[i:i + len(windows)] |= twice
    return {
        "n_words": np.diff(words.first),
        "word_chars": np.bincount(owner, chars, n).astype(np.int64),
        "n_symbols": _per_text(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n),
        "n_repeat_words": _per_text(covered, words.first),
    }


def _grams(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owning text, bucket) of every word and every pair of neighbouring words."""
    pairs = chain(hashes, 2)
    inside = owner[:len(pairs)] == owner[len(hashes) - len(pairs):]
    values = np.concatenate([chain(hashes, 1), pairs[inside]])
    return np.concatenate([owner, owner[:len(pairs)][inside]]), (values % np.uint64(BUCKETS)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for rows, texts in slices(batch):
            words = find_words(texts)
            owner, grams = _grams(span_hashes(texts.data, words.start, words.end, True), words.owner())
            trusted = _flags(rows)
            counts[0] += np.bincount(grams[trusted[owner]], minlength=BUCKETS)
            counts[1] += np.bincount(grams, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])],
                                     names=["bucket", "trusted", "corpus"])


def mark_trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row as ``document``, with its ``text`` and ``trusted``: whether ``labels`` (doc_id, quality) gives it quality 1."""
    good = labels.filter("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("good_id")).distinct()
    rows = docs.select(F.struct(*columns_of(docs)).alias("document"))
    return rows.join(small_enough(good), F.col("document.doc_id") == F.col("good_id"), "left").select(
        "document", F.col("good_id").isNotNull().alias("trusted"))


def count_grams(marked: DataFrame) -> np.ndarray:
    """Occurrences of each bucket's n-grams in trusted documents and in all documents.

    All documents are counted in full. Each task sends one sum per bucket, and the
    driver gets the ``BUCKETS`` totals.
    """
    ship_package(marked.sparkSession)
    sums = marked.select(F.col("document.text").cast("string").alias("text"), "trusted").mapInArrow(_count_grams, "bucket long, trusted long, corpus long") \
        .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus")).toPandas()
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    counts[:, sums["bucket"]] = sums[["trusted", "corpus"]].to_numpy().T
    return counts


def mean_log_ratios(grams: np.ndarray, owner: np.ndarray, trusted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Score of each text: the mean over its n-grams of log(share in trusted text / share in the corpus).

    A text's own n-grams are taken out of the counts first, so what only it says
    tells neither for nor against it, whether it is labelled or not. ``PRIOR``
    occurrences at the average ratio are added to each bucket.
    """
    total = counts.sum(axis=1)
    if not total[0]:
        return np.zeros(len(trusted))
    pairs, own = np.unique(owner * BUCKETS + grams, return_counts=True)
    owners, buckets = np.divmod(pairs, BUCKETS)
    rate = total[0] / total[1]
    inside = np.maximum(counts[0][buckets] - own * trusted[owners], 0)
    ratio = (inside + PRIOR * rate) / (counts[1][buckets] - own + PRIOR) / rate
    return np.bincount(owners, np.log(ratio) * own, len(trusted)) / np.maximum(np.bincount(owners, own, len(trusted)), 1)


def _verdicts(texts: Texts, trusted: np.ndarray, counts: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    words = find_words(texts)
    measures = surface_measures(texts, words, span_hashes(texts.data, words.start, words.end))
    owner, grams = _grams(span_hashes(texts.data, words.start, words.end, True), words.owner())
    score = mean_log_ratios(grams, owner, trusted, counts)
    failed = (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])
    return measures | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}


def _flags(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("trusted").to_numpy(zero_copy_only=False).astype(bool)


def rate_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measures and verdict of every document, one row each.

    A word is a run of characters other than ASCII white space. ``word_chars``
    counts characters in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines that hold a word and equal an earlier line, and
    ``n_repeat_words`` words within three-word windows that occur at least twice.
    ``base_failed`` marks texts under 50 words or with over half of their words
    repeated; ``kept`` needs a ``score`` of at least ``threshold`` besides. A null
    text reads as empty and fails. Rows that repeat are rated alike. Without any
    trusted document the surface rules decide alone.
    """
    marked = mark_trusted(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), labels)
    counts = count_grams(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                found = _verdicts(texts, _flags(rows), counts, threshold)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, found.values())],
                                                 names=["doc_id", *found])

    schema = ("doc_id long, " + ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, kept boolean, score double")
    return marked.select("document.doc_id", "document.text", "trusted").mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``rate_documents`` keeps, with all their columns."""
    marked = mark_trusted(docs, labels)
    counts = count_grams(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trusted, at = _flags(batch), 0
            for rows, texts in slices(pa.RecordBatch.from_struct_array(batch.column("document"))):
                yield rows.filter(pa.array(_verdicts(texts, trusted[at:at + len(texts)], counts, threshold)["kept"]))
                at += len(texts)

    return marked.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts of the whole ``documents`` table, trusting what ``labels`` calls good."""
    return rate_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
