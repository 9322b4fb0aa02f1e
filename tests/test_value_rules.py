"""Values of single rules, worked out by hand or by a plain version."""

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest

from ledgerlens.operators import card_feed, duplicates, generate, rules
from ledgerlens.operators.categorize import fill_categories
from ledgerlens.sources.files import ingest_manifest

LEDGER = "source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4), description string, account string, source_sheet string"


@pytest.fixture(scope="module")
def ledger(spark):
    texts = ["The coffee house coffee", "coffee house", "bus to the zoo", "zoo", "", "a b c"]
    return spark.createDataFrame([("f" if i % 2 else "g", i, dt.datetime(2024, 1, 1 + i), Decimal(i - 2), t, "Main" if i else "Visa", "s")
                                  for i, t in enumerate(texts)], LEDGER)


def test_strict_and_weighted_pair_scores(spark):
    keys = ["coffee house", "coffee house", "coffee mouse", "", "", "ab cd", "ef gh"]
    rows = spark.createDataFrame([("f", i, k) for i, k in enumerate(keys)], "source_file string, id long, match_key string")
    pairs = spark.createDataFrame([("f", 0, 1), ("f", 0, 2), ("f", 3, 4), ("f", 0, 3), ("f", 5, 6)], "source_file string, left_id long, right_id long")
    found = {(r["left_id"], r["right_id"]): r["similarity"] for r in duplicates.score_pairs_strict(pairs, rows, ["source_file"]).collect()}
    assert found == pytest.approx({(0, 1): 1.0, (0, 2): 0.3 / 3 + 0.2 * 11 / 12, (3, 4): 1.0, (0, 3): 0.0, (5, 6): 0.3 + 0.2 * (1 - 4 / 5)})
    scored = spark.createDataFrame([("f", 0, 1, 0.5, 216000, Decimal("0.0025")), ("f", 0, 2, 1.0, 0, Decimal(0))],
                                   "source_file string, left_id long, right_id long, similarity double, gap_seconds long, amount_diff decimal(18,4)")
    found = {r["right_id"]: r["score"] for r in duplicates.score_pairs_weighted(scored, ["source_file"]).collect()}
    assert found == pytest.approx({1: 0.6 * 0.5 + 0.3 * 0.75 + 0.1 * 0.5, 2: 1.0})


def test_amount_rules_and_missing_categories(spark):
    amounts = ["1000.01", "1000", "5", "4.99", "0", "-3", "3.005"]
    rows = spark.createDataFrame([("f", i, Decimal(a)) for i, a in enumerate(amounts)], "source_file string, txn_id long, amount decimal(18,4)")
    found = {r["txn_id"]: (r["category"], r["confidence"], r["round_boost"]) for r in rules.amount_rules(rows).collect()}
    small = ("Small Purchase", 0.7)
    assert found == {0: ("Large Purchase", 0.6, 0.05), 1: (None, None, 0.05), 2: (None, None, 0.05), 3: (*small, 0.05), 4: (None, None, 0.05),
                     5: (None, None, 0.05), 6: (*small, 0.0)}
    filled = fill_categories(spark.createDataFrame([("A",), ("",), (None,)], "category string"))
    assert [r["category"] for r in filled.collect()] == ["A", "Uncategorized", "Uncategorized"]


def test_long_descriptions_are_capped_after_cleaning(spark):
    texts = ["x" * 500, "x" * 501, "é" * 10 + "y" * 500, "purchase " + "z " * 249 + "z"]
    found = {r["description"]: (r["capped"], r["truncated"]) for r in card_feed.cap_descriptions(spark.createDataFrame([(t,) for t in texts + texts], "description string")).collect()}
    assert found == {texts[0]: ("x" * 500, False), texts[1]: ("x" * 500, True), texts[2]: ("y" * 500, False), texts[3]: ("z " * 249 + "z", False)}


def test_manifest_tells_how_each_file_went(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    files = spark.createDataFrame([("in/a.xlsx", 1, 10, day(1), "sync"), ("in/b.xls", 1, 10, day(2), "sync"), ("in/c.pdf", 1, 10, day(3), "sync"),
                                   ("in/d.xlsx", 1, 6 << 20, day(4), "sync"), ("in/e.xlsx", 1, 10, day(4), "background"), ("in/f.xlsx", 1, 10, day(1), "sync")],
                                  "file_path string, tenant_id long, size_bytes long, modified_at timestamp_ntz, route string")
    sheets = spark.createDataFrame([("in/a.xlsx",), ("in/a.xlsx",), ("in/b.xls",), ("in/f.xlsx",)], "file_path string")
    processed = spark.createDataFrame([("in/a.xlsx", True), ("in/a.xlsx", False), ("in/b.xls", True)], "source_file string, is_duplicate boolean")
    found = [tuple(r) for r in ingest_manifest(files, sheets, processed).orderBy("rank").collect()]
    unreadable = "unsupported or unreadable"
    assert found == [("in/d.xlsx", "rejected", "too_large", 0, 0, 1), ("in/e.xlsx", "failed", unreadable, 0, 0, 2),
                     ("in/c.pdf", "rejected", "unsupported_type", 0, 0, 3), ("in/b.xls", "failed", unreadable, 0, 0, 4),
                     ("in/a.xlsx", "completed", None, 2, 1, 5), ("in/f.xlsx", "completed", None, 0, 0, 6)]


def test_planted_copies_stay_near_their_origin(spark):
    rows = [("f" if i % 3 else "g", i, dt.datetime(2024, 1, 1 + i % 28), Decimal(i), f"shop {i}", "Main", "s") for i in range(500)]
    found = generate.inject_duplicates(spark.createDataFrame(rows, LEDGER), 0.1, 7).collect()
    origin = {(r[0], r[1]): r for r in rows}
    copies = [r for r in found if r["origin_txn_id"] is not None]
    assert len(found) == 550 and len(copies) == 50 and len({(r["source_file"], r["txn_id"]) for r in found}) == 550
    for r in copies:
        own = origin[r["source_file"], r["origin_txn_id"]]
        assert 1 <= (r["date"] - own[2]).days <= 3 and abs(r["amount"] - own[3]) <= Decimal("0.02")
        assert r["description"] in {own[4] + suffix for suffix in ("", " PENDING", " POSTED", " TEMP")}
    assert len({r["description"].rpartition(" ")[2] for r in copies} & {"PENDING", "POSTED", "TEMP"}) > 1
