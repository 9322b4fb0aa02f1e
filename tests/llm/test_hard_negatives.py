"""Hard negatives against every score computed one by one."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, every):
    whole = [(i, label, [math.floor(256 * Decimal(x)) for x in v]) for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in (r for r in whole if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, other, v in whole if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    import numpy as np
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    vector = lambda: np.float32([x + draw.gauss(0, 0.1) for x in draw.choice(centres)]).tolist()
    rows = [(i, vector(), draw.randrange(3), "x") for i in range(400)]
    # Ties, opposite and zero vectors, and rows that take no part.
    rows += [(400 + i, rows[20][1], i % 3, "x") for i in range(30)] + [(430, [-x for x in rows[20][1]], 1, "x"), (440, [0.0] * 6, 1, "x")]
    return rows + [(450, None, 1, "x"), (460, [1.0] * 6, None, "x"), (461, [1.0, None] * 3, 1, "x"), (470, [float("nan")] * 6, 1, "x"),
                   (471, [float("inf")] * 6, 1, "x"), (472, [0.5, 0.25], 2, "x"), (480, [], 2, "x")]


@pytest.mark.parametrize("batch,block", [(2048, 2048), (7, 50)])
def test_negatives_equal_all_scores(spark, monkeypatch, rows, batch, block):
    monkeypatch.setattr(hn, "BATCH_ANCHORS", batch)
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 10)


def test_bounds_spare_scores(rows):
    """Most scores of clustered vectors are never computed."""
    import numpy as np
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(8, 16)) * 200
    vectors = np.floor(centres[np.arange(800) % 8] + draw.normal(size=(800, 16)) * 4)
    ids, labels = np.arange(800), np.arange(800) % 8
    tree = hn.AnchorTree.spanning(ids[:80], labels[:80], vectors[:80])
    limits = np.iinfo(np.int64)
    computed = []
    scores = hn._scores
    hn._scores = lambda v, a: computed.append(len(v)) or scores(v, a)
    try:
        hn._Search(tree, np.full((80, 1), limits.min), np.full((80, 1), limits.max), 5, True).add(ids, labels, vectors)
    finally:
        hn._scores = scores
    assert sum(computed) < 0.2 * 80 * 800


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
