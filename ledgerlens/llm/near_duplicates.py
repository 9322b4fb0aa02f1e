"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is its set of distinct word shingles. Its sketch has a fixed number
of coordinates: in each hashing round every shingle falls into one bin and an
empty bin keeps the smallest hash that reaches it; rounds go on until all bins
are full, and the last rounds aim at one bin each, so every coordinate is
certain to fill (Dahlgaard, Knudsen and Thorup, 2017). Two sketches agree in a
coordinate with the probability of their sets' Jaccard similarity.

Bands of coordinates give candidates, and links are confirmed on full sets.
With the defaults a pair at the 0.8 limit shares no band with probability 6e-7.
A group of copies is never expanded to all its pairs. Equal sets are one node, and
each bucket first links its members to a few leaders. Where a bucket still holds
several components, its members are described by how they differ from one centre.
A member too far from the centre to be linked with it can only be linked with
members that have about half of their own differences in common with it, so it
meets those alone that share one of their rarest differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.components import connected_components
from ledgerlens.llm.words import SLICE_BYTES, chain, find_words, mix, slices, span_hashes
from ledgerlens.session import ship_package, small_enough, staged
from ledgerlens.tables import columns_of, read_table

COORDINATES = 256
BAND_ROWS = 5
BANDS = 36
SKETCH_SCHEMA = "id long, n_shingles long, set_a long, set_b long, keys array<long>"
SETS_SCHEMA = "id long, shingles array<long>"


def shingle_sets(texts, shingle: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(owning text, hash) of each text's distinct shingles, sorted by both.

    A text of fewer words than a shingle has its whole word sequence as one shingle.
    """
    words = find_words(texts)
    hashes = span_hashes(texts.data, words.start, words.end, lower)
    owner, count = words.owner(), np.diff(words.first)
    values = chain(hashes, shingle)
    inside = owner[:len(values)] == owner[len(hashes) - len(values):]
    values, owners = values[inside], owner[:len(values)][inside]
    for n in range(1, shingle):
        if len(short := np.flatnonzero(count == n)):
            values = np.concatenate([values, chain(hashes, n)[words.first[short]] + np.uint64(n)])
            owners = np.concatenate([owners, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], values[new]


def similarity_sketches(owners: np.ndarray, values: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Sketch of each of ``n`` sets, one row each; the row of an empty set stays at the largest value."""
    empty = np.uint64(2 ** 64 - 1)
    sketch = np.full(n * coordinates, empty, dtype=np.uint64)
    look = 0
    for turn in range(2 * coordinates):
        if not len(values):
            break
        drawn = mix(values + np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2 ** 64))
        if turn < coordinates:
            bins = ((drawn >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
            drawn = mix(drawn)
        else:
            bins = turn - coordinates
        at = owners * coordinates + bins
        open_bins = sketch[at] == empty
        np.minimum.at(sketch, at[open_bins], drawn[open_bins])
        # A full sketch no longer changes, so it is enough to look for them now and then.
        if turn >= look:
            unfilled = (sketch.reshape(n, coordinates) == empty).any(axis=1)[owners]
            owners, values = owners[unfilled], values[unfilled]
            look = turn + 1 + turn // 4
    return sketch.reshape(n, coordinates)


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()),
                                    pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sketch_batches(shingle: int, lower: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                n = len(texts)
                owners, values = shingle_sets(texts, shingle, lower)
                prints = np.zeros((2, n), dtype=np.uint64)
                for i in range(2):
                    np.add.at(prints[i], owners, mix(values + np.uint64(i)))
                sketch = similarity_sketches(owners, values, n)
                keys = np.zeros((n, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    keys = mix(keys + sketch[:, i:BANDS * BAND_ROWS:BAND_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.bincount(owners, minlength=n).astype(np.int64)),
                     *(pa.array(x.view(np.int64)) for x in prints), _lists(keys)],
                    names=["id", "n_shingles", "set_a", "set_b", "keys"])
    return run


def _set_batches(shingle: int, lower: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text", SLICE_BYTES // 4):
                owners, values = shingle_sets(texts, shingle, lower)
                ends = np.searchsorted(owners, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))],
                    names=["id", "shingles"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` hundredths of their union in common."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    both = staged(pairs).join(left, "a").join(right, "b").select(
        "a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
    return both.filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 5,
                    percent: int = 80, lower: bool = True) -> DataFrame:
    """(id_col, n_shingles, component_id) of every row: its set size and its group's smallest id.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` / 100 or more, and grouped by links. A text that is null or has
    no words has no shingles, is linked with nothing and is its own group. Ids
    should be unique bigints: rows that repeat an id count as one document with
    the links of all of them, and a row without id gets no component. Other
    columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are laid out for a similarity of 80 percent or more")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = staged(texts.mapInArrow(_sketch_batches(shingle, lower), SKETCH_SCHEMA))
    with_set = sketches.filter("n_shingles > 0 and id is not null")
    owners = staged(with_set.groupBy("set_a", "set_b").agg(F.min("id").alias("node")))

    # Sets of fewer than four shingles can only be linked when equal, and equal sets are one node already.
    nodes = with_set.filter("n_shingles >= 4").join(owners.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    members = nodes.select(F.col("id").alias("node"), F.explode("keys").alias("key"))
    shared = staged(members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("size"))
                    .filter("low <> high"))
    members = staged(members.join(shared, "key"))
    traits = staged(nodes.select(F.col("id").alias("node"), F.col("n_shingles").alias("n"), "keys")
                    .join(members.groupBy("node").agg(F.sum("size").alias("met")), "node"))
    near = small_enough(traits.select(F.col("node").alias("id")))
    sets = staged(texts.join(near, "id", "left_semi").mapInArrow(_set_batches(shingle, lower), SETS_SCHEMA).dropDuplicates(["id"]))

    links = staged(_confirmed(_stars(members, traits), sets, percent))
    groups = connected_components(links)
    to_centres, others = _still_apart(members, traits, sets, groups, percent)
    links = links.union(to_centres).union(staged(_confirmed(others, sets, percent)))
    groups = staged(connected_components(links))

    component = F.coalesce("component", "node").alias("component_id")
    named = staged(owners.join(groups, "node", "left").select("set_a", "set_b", component))
    placed = sketches.join(named, ["set_a", "set_b"], "left")
    return placed.select(F.col("id").alias(id_col), "n_shingles",
                         F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """``docs`` without the documents that a document of smaller id in their group stands for.

    All columns stay. Rows that repeat an id stay or go together, and rows without id stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle=shingle)
    gone = staged(groups.filter("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(small_enough(gone), "doc_id", "left_anti").select(*columns_of(docs))


def _stars(members: DataFrame, traits: DataFrame) -> DataFrame:
    """A few pairs for each member, with the most central members that it shares a bucket with.

    The text that others were copied from is closer to each copy than they are to
    each other, so it meets most members in its buckets.
    """
    ranked = members.join(traits.select("node", "met"), "node")
    centres = staged(ranked.groupBy("key").agg(F.max(F.struct("met", "node")).alias("centre")))
    best = members.join(centres, "key").filter("node <> centre.node").groupBy("node").agg(
        F.max("centre").alias("first"), F.min("centre").alias("last"), F.min("low").alias("low"))
    other = F.explode(F.array("first.node", "last.node", "low"))
    return best.select(F.col("node").alias("a"), other.alias("b")).filter("a <> b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _still_apart(members: DataFrame, traits: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) with the centres of mixed buckets, and pairs of other members that can be linked.

    Sets x and y are linked if they differ in at most r * (|x| + |y|) shingles, with
    r = (100 - percent) / (100 + percent). Let dx and dy be the differences from a
    centre c. If x is not linked with c, then |dx| > r * (|x| + |c|), and a link
    with y needs more than (|dy| + r * (|c| - |y|)) / 2 differences in dx and dy
    alike. At least one of them is then among the rarest of dy, as many as remain
    when all but one of the needed ones are left out.
    """
    known = staged(members.select("key", "node").join(staged(groups), "node", "left")
                   .select("key", "node", F.coalesce("component", "node").alias("component")).join(traits.select("node", "met"), "node"))
    mixed = known.groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("centre"), F.min("component").alias("low"),
                                     F.max("component").alias("high")).filter("low <> high").select("key", "centre")
    own = staged(known.join(mixed, "key").select("node", "centre", "component").distinct())
    of_centre = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("base"))
    both = own.join(sets.withColumnRenamed("id", "node"), "node").join(of_centre, "centre")
    apart = _moved_to_the_middle(staged(both.select("centre", "node", "component", F.size("shingles").alias("n"),
                                                    _differences("shingles", "base").alias("differences"))))
    apart = staged(apart.filter("node <> centre").withColumn("size", F.size("differences"))
                   .withColumn("linked", F.col("size") * (100 + percent) <= (F.col("n") + F.col("n_base")) * (100 - percent)))
    to_centres = apart.filter("linked").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))

    single = apart.select("centre", "node", F.explode("differences").alias("difference"))
    # Differences that only one member has lead to nobody, but count among its rarest.
    shared = staged(single.groupBy("centre", "difference").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
    found = staged(single.join(shared, ["centre", "difference"]).join(apart.drop("differences"), ["centre", "node"]))
    mine = Window.partitionBy("centre", "node")
    # The whole number above (size + r * (n_base - n)) / 2, which is never below 0.
    needed = F.expr(f"({100 + percent} * size + {100 - percent} * (n_base - n)) div {2 * (100 + percent)} + 1")
    place = F.col("size") - F.count(F.lit(1)).over(mine) + F.row_number().over(mine.orderBy("members", "difference"))
    rarest = found.withColumn("place", place).filter(F.col("place") <= F.col("size") - needed + 1)
    x, y = found.filter("not linked").alias("x"), rarest.alias("y")
    can_link = ((F.col("x.centre") == F.col("y.centre")) & (F.col("x.difference") == F.col("y.difference"))
                & (F.col("x.component") != F.col("y.component"))
                & (F.col("x.n") * 100 >= F.col("y.n") * percent) & (F.col("y.n") * 100 >= F.col("x.n") * percent))
    pairs = x.join(y, can_link).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    return to_centres, pairs.distinct()


def _differences(x: str, y: str) -> Column:
    return F.concat(F.array_except(x, y), F.array_except(y, x))


def _moved_to_the_middle(apart: DataFrame) -> DataFrame:
    """The same members, each described from the member in the middle of its group, with that one's size ``n_base``.

    What more than half of a group has different from the centre is peculiar to the
    centre. The member with most of it and little else lies in the middle.
    """
    single = apart.select("centre", "node", F.explode("differences").alias("difference"))
    groups = apart.groupBy("centre").agg(F.count(F.lit(1)).alias("all"))
    usual = staged(single.groupBy("centre", "difference").agg(F.count(F.lit(1)).alias("members")).join(groups, "centre")
                   .filter(F.col("members") * 2 > F.col("all")).select("centre", "difference"))
    alike = single.join(usual, ["centre", "difference"]).groupBy("centre", "node").agg(F.count(F.lit(1)).alias("alike"))
    away = F.size("differences") - 2 * F.coalesce("alike", F.lit(0))
    middle = apart.join(alike, ["centre", "node"], "left").groupBy("centre").agg(F.min(F.struct(away.alias("away"), "node"))["node"].alias("node"))
    middle = staged(apart.join(middle, ["centre", "node"]).select("centre", F.col("node").alias("middle"), F.col("n").alias("n_base"), F.col("differences").alias("base")))
    return apart.join(middle, "centre").select(F.col("middle").alias("centre"), "node", "component", "n", "n_base",
                                               _differences("differences", "base").alias("differences")).dropDuplicates(["centre", "node"])


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on two-word shingles, one row per document.

    ``kept`` marks the document with the smallest id of each group.
    """
    groups = near_duplicates(read_table(spark, base_dir, "documents"), shingle=2)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
