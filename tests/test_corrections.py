"""Users' corrections, the review queue and measured categorizers, on values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import corrections as co

LABELS = "file_path string, sheet_idx int, row_idx int, category string, labeled_at timestamp_ntz"
KEY = ["source_file", "txn_id"]


def at(minute):
    return dt.datetime(2025, 1, 1, 0, minute)


@pytest.fixture(scope="module")
def ledger(spark):
    texts = ["Zoo Shop #11", "ZOO SHOP", "zoo shop", "Zoo Shop", "City Taxi", "Unknown", "1234", "9999", "city taxi 55555"]
    return spark.createDataFrame([("f", i, dt.datetime(2024, 1, 1), Decimal(-20), t) for i, t in enumerate(texts)],
                                 "source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4), description string")


LABEL_ROWS = [("f", 0, 0, "Pets", at(1)), ("f", 0, 0, " fun ", at(2)), ("f", 0, 1, "Pets ", at(1)), ("f", 0, 2, "PETS", at(5)), ("f", 0, 2, "toys", at(5)),
              ("f", 0, 6, "rent", at(1)), ("f", 0, 5, "  ", at(1)), ("f", 0, 99, "gone", at(1)), ("other", 0, 3, "gone", at(1))]


def test_own_label_then_merchant_then_rules(spark, ledger):
    found = co.apply_confirmed_categories(ledger, spark.createDataFrame(LABEL_ROWS, LABELS))
    result = {r["txn_id"]: (r["category"], round(r["confidence"], 3), r["source"]) for r in found.collect()}
    # All four spellings of the zoo shop are one merchant, and two of its three confirmed rows say pets.
    assert result == {0: ("fun", 1.0, "confirmed"), 1: ("pets", 1.0, "confirmed"), 2: ("pets", 1.0, "confirmed"), 3: ("pets", 0.667, "merchant"),
                      4: ("transportation", 0.95, "rule"), 5: ("uncategorized", 0.1, "rule"), 6: ("rent", 1.0, "confirmed"),
                      7: ("uncategorized", 0.1, "rule"), 8: ("transportation", 0.95, "rule")}


def test_repeating_labels_or_changing_case_changes_nothing(spark, ledger):
    labels = spark.createDataFrame(LABEL_ROWS, LABELS)
    noisy = labels.union(labels.withColumn("category", F.concat(F.upper("category"), F.lit(" "))))
    once, twice = co.apply_confirmed_categories(ledger, labels), co.apply_confirmed_categories(ledger, noisy)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def test_merchant_share_and_ties(spark, ledger):
    labels = [("f", 0, 1, "b", at(1)), ("f", 0, 2, "a", at(1))]
    found = co.apply_confirmed_categories(ledger, spark.createDataFrame(labels, LABELS))
    assert {(r["category"], r["confidence"]) for r in found.filter("source = 'merchant'").collect()} == {("a", 0.5)}


def test_review_queue_order_and_reasons(spark):
    rows = [("f", 1, "5", 0.1, False), ("f", 2, "-90", 0.1, True), ("f", 3, "7", 0.95, False), ("f", 4, "-6", 0.6, False), ("f", 5, "6", 0.7, False),
            ("f", 6, "1", 0.8, True), ("g", 1, "1", 0.9, False)]
    processed = spark.createDataFrame([(f, t, dt.datetime(2024, 1, 1), Decimal(a), "x", "c", c, d) for f, t, a, c, d in rows],
                                      "source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4), description string, category string, "
                                      "confidence double, is_duplicate boolean")
    labels = spark.createDataFrame([("f", 0, 1, "x", at(1)), ("f", 0, 1, "y", at(2))], LABELS)
    unusual = spark.createDataFrame([("f", 2), ("f", 1)], "source_file string, txn_id long")
    found = co.review_queue(processed, labels, unusual).orderBy("source_file", "rank").collect()
    assert [(r["rank"], r["txn_id"], r["reasons"]) for r in found] == [
        (1, 2, ["uncertain", "duplicate", "unusual"]), (2, 4, ["uncertain"]), (3, 5, ["uncertain"]), (4, 1, ["unusual"]), (5, 6, ["duplicate"])]


def test_precision_recall_and_accuracy(spark):
    table = lambda values: spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "source_file string, txn_id long, category string")
    found = co.compare_categorizers(table(["a", "a", "b", "c"]), {"m": table(["A ", "b", "b", "d", "extra"]), "n": table(["a", "a", "b", "c"])})
    result = {(r["method"], r["category"]): tuple(r)[2:] for r in found.collect()}
    assert {k: v for k, v in result.items() if k[0] == "m"} == {
        ("m", "a"): (2, 1, 1, 1.0, 0.5, 0.5), ("m", "b"): (1, 2, 1, 0.5, 1.0, 0.5), ("m", "c"): (1, 0, 0, None, 0.0, 0.5), ("m", "d"): (0, 1, 0, 0.0, None, 0.5)}
    assert all(v[3:] == (1.0, 1.0, 1.0) for k, v in result.items() if k[0] == "n")
