"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors become integers, so every score is an exact inner product. Anchors are
taken in batches of bounded size, and the anchors of a batch form a minimum
spanning tree. An anchor's score with a row differs from its parent's by at most
the length of the edge between them times the row's norm. So each anchor starts
with an interval for every row, computes only the scores whose interval reaches
into the range it looks for, and hands the narrowed intervals to its children.

Each batch reads all rows twice: for the positives, then for the negatives whose
range they fix. Tasks keep the best few of each anchor, never their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.ranking import global_rank
from ledgerlens.session import run_dir, ship_package, staged

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score is at least and at most so many hundredths of the positive's.
RANGE_PERCENT = (50, 95)
#: Anchors of a batch, and bytes of their vectors, at most.
BATCH_ANCHORS = 2048
BATCH_BYTES = 16 << 20
BLOCK_ROWS = 2048
_LOWEST = np.iinfo(np.int64).min
_EXACT_IN_DOUBLES = 2 ** 53
PAIRS = "anchor_id long, place int, other_id long, score long"


@dataclass
class AnchorTree:
    """Anchors in an order where parents come first; ``edge`` is the distance to the parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray

    @classmethod
    def spanning(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
        """The minimum spanning tree over the vectors' distances, grown from the first anchor."""
        n = len(ids)
        order, parent, edge = [0], [-1], [0.0]
        place = np.zeros(n, dtype=np.int64)
        norms = (vectors ** 2).sum(axis=1)
        nearest = np.full(n, np.inf)
        nearest_place = np.zeros(n, dtype=np.int64)
        nearest[0] = -1.0
        while len(order) < n:
            last = order[-1]
            apart = np.maximum(norms + norms[last] - 2 * (vectors @ vectors[last]), 0)
            closer = apart < nearest
            nearest[closer] = apart[closer]
            nearest_place[closer] = len(order) - 1
            new = int(np.argmin(np.where(nearest < 0, np.inf, nearest)))
            place[new] = len(order)
            order.append(new)
            parent.append(int(nearest_place[new]))
            edge.append(float(np.linalg.norm(vectors[new] - vectors[order[parent[-1]]])))
            nearest[new] = -1.0
        return cls(ids[order], labels[order], vectors[order], np.array(parent), np.array(edge))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products as integers."""
    if np.abs(anchor).sum() * np.abs(vectors).max(initial=0) < _EXACT_IN_DOUBLES:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` by descending score, then ascending id."""
    if len(scores) > 4 * n:
        limit = np.partition(scores, len(scores) - n)[len(scores) - n]
        near = np.flatnonzero(scores >= limit)
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


class _Search:
    """The best rows of each anchor so far, in one or more score ranges (low, high), both included."""

    def __init__(self, tree: AnchorTree, low: np.ndarray, high: np.ndarray, n: int, same_label: bool):
        self.tree, self.low, self.high, self.n, self.same_label = tree, low, high, n, same_label
        self.scores = [[np.zeros(0, np.int64)] * low.shape[1] for _ in tree.ids]
        self.others = [[np.zeros(0, np.int64)] * low.shape[1] for _ in tree.ids]
        # The least score that can still get into each range's best rows.
        self.floor = low.copy()

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree = self.tree
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        # One unit covers the rounding of norms and distances, relative to their size.
        slack = 1 + 1e-9 * norms * np.sqrt((tree.vectors ** 2).sum(axis=1)).max()
        least, most = np.empty((2, len(tree.ids), len(ids)))
        for i, anchor in enumerate(tree.ids):
            if tree.parent[i] < 0:
                wanted = np.ones(len(ids), dtype=bool)
            else:
                reach = tree.edge[i] * norms + slack
                np.subtract(least[tree.parent[i]], reach, out=least[i])
                np.add(most[tree.parent[i]], reach, out=most[i])
                # Not even the narrower of both bounds may leave out a score in range.
                limit = norms * np.linalg.norm(tree.vectors[i]) + slack
                np.maximum(least[i], -limit, out=least[i])
                np.minimum(most[i], limit, out=most[i])
                open_ranges = self.floor[i] <= self.high[i]
                if not open_ranges.any():
                    continue
                wanted = (most[i] >= self.floor[i][open_ranges].min()) & (least[i] <= self.high[i][open_ranges].max())
                wanted &= (labels == tree.labels[i]) == self.same_label
            rows = np.flatnonzero(wanted)
            if not len(rows):
                continue
            scores = _scores(vectors[rows], tree.vectors[i])
            least[i, rows] = most[i, rows] = scores
            fits = ((labels[rows] == tree.labels[i]) == self.same_label) & (ids[rows] != anchor)
            self._keep(i, scores[fits], ids[rows][fits])

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for j in range(self.low.shape[1]):
            fits = (scores >= self.floor[i, j]) & (scores <= self.high[i, j])
            if fits.any():
                all_scores = np.concatenate([self.scores[i][j], scores[fits]])
                all_ids = np.concatenate([self.others[i][j], ids[fits]])
                best = _best(all_scores, all_ids, self.n)
                self.scores[i][j], self.others[i][j] = all_scores[best], all_ids[best]
                if len(best) == self.n:
                    self.floor[i, j] = all_scores[best[-1]]

    def found(self) -> pa.RecordBatch:
        """One row for each anchor, range and row kept."""
        width = self.low.shape[1]
        counts = [len(s) for own in self.scores for s in own]
        anchors, places = np.repeat(self.tree.ids, width), np.tile(np.arange(width, dtype=np.int32), len(self.tree.ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(anchors, counts)), pa.array(np.repeat(places, counts)),
             pa.array(np.concatenate([s for own in self.others for s in own])),
             pa.array(np.concatenate([s for own in self.scores for s in own]))], names=["anchor_id", "place", "other_id", "score"])


def _search_rows(shared, n: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, low, high = shared.value
        search = _Search(tree, low, high, n, same_label)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                search.add(part.column("id").to_numpy(), part.column("label").to_numpy(),
                           _matrix(part.column("vector"), tree.vectors.shape[1]))
        yield search.found()
    return run


def _best_rows(rows: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, n: int, same_label: bool) -> DataFrame:
    """(anchor_id, place, other_id, score, rank) of each anchor's first ``n`` rows in each of its ranges."""
    shared = rows.sparkSession.sparkContext.broadcast((tree, low, high))
    found = rows.mapInArrow(_search_rows(shared, n, same_label), PAIRS)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def scaled_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with whole-number components, of the rows that are complete and finite."""
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector")))


def hard_negatives(table: DataFrame, is_anchor, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, percent: tuple[int, int] = RANGE_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    ``is_anchor`` is a condition on the column ``id``. An anchor's positives are
    its first ``positives`` other rows of the same label; each gets the first
    ``negatives`` rows of other labels whose score lies within ``percent`` of its
    own. Higher scores come first, ties by smaller id. Rows with a null id, label
    or vector, or with a component that is null or not finite, take no part;
    shorter vectors count as if they ended in zeros. Rows that repeat an id are
    separate candidates, but one anchor, with the smallest label and vector. Scores
    must fit into a long. An empty table gives an empty result.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = staged(scaled_vectors(table, id_col, vector_col, label_col))
    anchors = rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    # Anchors of one label are closer to each other, so they share batches.
    anchors = global_rank(anchors, [F.col("label"), F.col("id")])
    n_anchors, width = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 1
    size = max(1, min(BATCH_ANCHORS, BATCH_BYTES // (8 * width)))
    out = run_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for first in range(1, n_anchors + 1, size):
        batch = anchors.filter(F.col("rank").between(first, first + size - 1)).orderBy("rank").toArrow().combine_chunks()
        tree = AnchorTree.spanning(batch["id"].to_numpy(), batch["label"].to_numpy(),
                                   _matrix(batch["vector"].combine_chunks(), width))
        anywhere = np.full((len(tree.ids), 1), _LOWEST), np.full((len(tree.ids), 1), np.iinfo(np.int64).max)
        near = staged(_best_rows(rows, tree, *anywhere, positives, True))
        # At most ``positives`` rows for each anchor of the batch.
        place = {anchor: i for i, anchor in enumerate(tree.ids.tolist())}
        low, high = np.zeros((len(place), positives), np.int64), np.full((len(place), positives), -1)
        for row in near.select("anchor_id", "rank", "score").toLocalIterator():
            at = place[row["anchor_id"]], row["rank"] - 1
            low[at], high[at] = -(-percent[0] * row["score"] // 100), percent[1] * row["score"] // 100
        far = _best_rows(rows, tree, low, high, negatives, False)
        own = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
        far.join(own, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
