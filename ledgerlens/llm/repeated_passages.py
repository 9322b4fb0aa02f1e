"""Passages that documents share, found by comparing windows of words.

Two documents share a passage exactly if they have a window of ``PASSAGE`` words
in common. To compare all windows of a corpus would take a row for every word,
so windows are first gathered by their seed: of all runs of ``SEED`` words inside
the window, the one with the lowest hash. Neighbouring windows mostly have the
same seed and travel as one row. Equal windows have equal seeds, so the rows are
sorted by seed across the cluster, and the task that has all rows of a seed finds
the equal windows among them by hash.

The windows of seeds that are spread over several tasks are counted across the
cluster instead. No pairs of documents are formed, so a phrase that stands in
very many documents costs no more than its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.words import chain, find_words, mix, slices, span_hashes
from ledgerlens.session import ship_package, small_enough, staged
from ledgerlens.tables import read_table

PASSAGE = 50
SEED = 16
SEEDS = PASSAGE - SEED + 1
GROUP_SCHEMA = "seed long, doc_id long, start long, windows array<long>"
SPAN_SCHEMA = "window long, doc_id long, start long, stop long, other_id long"
#: Rows of one seed that a task holds; the windows of a more frequent seed are counted across the cluster.
MOST_HELD = 50_000


def _lowest(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _window_hashes(seeds: np.ndarray) -> np.ndarray:
    """Hash of every window, from the hashes of runs of ``SEED`` words that cover it."""
    n = len(seeds) - SEEDS + 1
    out = seeds[:n]
    for at in (*range(SEED, SEEDS - 1, SEED), SEEDS - 1):
        out = mix(out) + seeds[at:at + n]
    return mix(out)


def _grouped_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of each text; neighbours with the same seed, at most ``SEEDS`` of them, make one row."""
    for batch in batches:
        for rows, texts in slices(batch):
            words = find_words(texts)
            seeds = chain(span_hashes(texts.data, words.start, words.end), SEED)
            if len(seeds) < SEEDS:
                continue
            lowest, windows, owner = _lowest(seeds, SEEDS), _window_hashes(seeds), words.owner()
            at = np.flatnonzero(owner[:len(windows)] == owner[PASSAGE - 1:])
            seed, owner = lowest[at], owner[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])
            place = np.arange(len(at))
            new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % SEEDS == 0
            one = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[one].view(np.int64)), rows.column("doc_id").take(pa.array(owner[one])),
                 pa.array(at[one] - words.first[owner[one]]),
                 pa.ListArray.from_arrays(pa.array(np.append(one, len(at)), pa.int32()), pa.array(windows[at].view(np.int64)))],
                names=["seed", "doc_id", "start", "windows"])


def _spans(window, doc: np.ndarray, start, stop, other) -> pa.RecordBatch:
    none = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays([none if window is None else pa.array(window), *map(pa.array, (doc, start, stop)),
                                       none if other is None else pa.array(other)],
                                      names=["window", "doc_id", "start", "stop", "other_id"])


def _shared(rows: pa.RecordBatch, spread: bool) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that two documents among the rows have.

    If the seeds are ``spread``, other rows may have the windows too. Those met in
    one document alone then come out singly, with their hash and without
    ``other_id``, and so do two documents of each window met in several, without place.
    """
    if not spread:
        seed = rows.column("seed").to_numpy()
        same = np.zeros(len(seed) + 1, dtype=bool)
        same[1:-1] = seed[1:] == seed[:-1]
        rows = rows.filter(pa.array(same[1:] | same[:-1]))
    many = rows.column("windows").value_lengths().to_numpy().astype(np.int64)
    window, doc = rows.column("windows").flatten().to_numpy(), np.repeat(rows.column("doc_id").to_numpy(), many)
    start = np.repeat(rows.column("start").to_numpy() - np.cumsum(many) + many, many) + np.arange(many.sum())
    order = np.lexsort((doc, window))
    new = np.ones(len(order), dtype=bool)
    new[1:] = window[order][1:] != window[order][:-1]
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(order)))
    lows, highs = doc[order[first]], doc[order[first + many - 1]]
    low, high = np.empty_like(doc), np.empty_like(doc)
    low[order], high[order] = np.repeat(lows, many), np.repeat(highs, many)
    met = low != high
    if spread:
        yield _spans(window[~met], doc[~met], start[~met], start[~met] + PASSAGE, None)
        several = lows != highs
        for docs in (lows[several], highs[several]):
            none = pa.nulls(len(docs), pa.int64())
            yield _spans(window[order[first]][several], docs, none, none, None)
    doc, start, other = doc[met], start[met], np.where(doc == low, high, low)[met]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (other[1:] != other[:-1])
    last = np.ones(len(doc), dtype=bool)
    last[:-1] = new[1:]
    yield _spans(None, doc[new], start[new], start[last] + PASSAGE, other[new])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared spans of this partition, and what is needed to find those that it shares with others alone.

    Rows come sorted by seed, so only the first and the last seed may be in other
    partitions too. A seed of more than ``MOST_HELD`` rows is treated like them.
    """
    held, spread = None, None
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        seed = batch.column("seed").to_numpy()
        spread = seed[0] if spread is None else spread
        begin, end = np.searchsorted(seed, spread, "right"), np.searchsorted(seed, seed[-1])
        yield from _shared(batch.slice(0, begin), True)
        held = None
        if begin < len(seed):
            yield from _shared(batch.slice(begin, end - begin), False)
            held = batch.slice(end)
            if len(held) > MOST_HELD:
                yield from _shared(held, True)
                held, spread = None, seed[-1]
    if held is not None:
        yield from _shared(held, True)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_word, n_words, other_id): passages of ``PASSAGE`` words or more that another document has too.

    Words are separated by ASCII white space and compared exactly. Overlapping
    passages of a document are joined to one row, and ``other_id`` is a document
    that shares ``PASSAGE`` words or more of it. Copies of a document
    appear as passages over their whole text. Texts that are null or shorter
    than a passage give no rows, and neither do rows without id; rows that
    repeat an id are one document.
    """
    ship_package(docs.sparkSession)
    groups = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(_grouped_windows, GROUP_SCHEMA)
    order = ["seed", "doc_id", "start"]
    compared = staged(groups.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, SPAN_SCHEMA))
    windows = compared.filter("window is not null").drop("other_id")
    shared = staged(windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low <> high"))
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other_id")
    columns = ["doc_id", "start", "stop"]
    spans = compared.filter("window is null").select(*columns, "other_id") \
        .union(windows.filter("start is not null").join(small_enough(shared), "window").select(*columns, other))
    by_doc = W.partitionBy("doc_id").orderBy("start")
    reached = F.max("stop").over(by_doc.rowsBetween(W.unboundedPreceding, -1))
    runs = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("new").over(by_doc))
    return runs.groupBy("doc_id", "run").agg(F.min("start").alias("first_word"),
                                             (F.max("stop") - F.min("start")).alias("n_words"),
                                             F.min("other_id").alias("other_id")).drop("run")


def passages_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages shared by documents of the whole ``documents`` table."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
