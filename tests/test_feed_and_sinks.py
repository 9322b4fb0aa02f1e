import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import card_feed as cf
from ledgerlens.operators import rules as rl
from ledgerlens.streaming.card_feed import stream_categorize_feed
from ledgerlens.streaming.card_ledger import CardLedgerStore
from ledgerlens.tables import read_table

FEED = ("delivery_id bigint, auth_id bigint, account_id bigint, account_name string, event_time timestamp_ntz, "
        "received_at timestamp_ntz, status string, amount decimal(18,4), currency string, description string")


def t(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def feed_rows():
    D = Decimal
    return [
        (1, 10, 7, "Credit", t(0), t(0), "PENDING", D("-5.00"), "USD", "COFFEE"),
        (2, 10, 7, "Credit", t(0), t(5), " posted", D("-6.00"), "USD", "COFFEE TIP"),
        (2, 10, 7, "Credit", t(0), t(5), " posted", D("-6.00"), "USD", "COFFEE TIP"),  # repeated delivery
        (3, 11, 7, "Credit", t(1), t(1), "POSTED", D("-9.00"), "usd", "ATM cash"),
        (4, 11, 7, "Credit", t(1), t(9), "REVERSED", D("-9.00"), "usd", "ATM cash"),
        (5, 12, 8, "Debit", None, t(2), None, None, None, "payroll"),
    ]


def test_current_state_is_idempotent_and_order_free(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    root = tempfile.mkdtemp(prefix="run-")
    store = CardLedgerStore(spark, os.path.join(root, "state"))
    store.merge(feed.filter(F.col("delivery_id") >= 3))
    store.merge(feed.filter(F.col("delivery_id") < 3))
    store.merge(feed)
    cur = {r["auth_id"]: r for r in store.current().collect()}
    assert set(cur) == {10, 12}
    assert cur[10]["status"] == "POSTED" and cur[10]["amount"] == Decimal("-6.0000")
    assert cur[10]["versions"] == 2 and cur[10]["first_seen"] == t(0)
    assert cur[12]["status"] is None


def test_validation_and_strict_mode(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    v = {r["delivery_id"]: r for r in cf.validate_ledger(feed).collect()}
    assert v[5]["violations"] == ["date", "amount"] and not v[5]["valid"]
    assert v[1]["valid"]
    with pytest.raises(Exception):
        cf.validate_ledger(feed, strict=True).collect()


def test_description_rules_order(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    rules = {r["description"]: (r["category"], r["confidence"]) for r in cf.description_rules(feed).collect()}
    assert rules["ATM cash"] == ("Cash Withdrawal", 0.9)
    assert rules["payroll"] == ("Income", 0.95)
    assert rules["COFFEE"] == (None, None)


def test_stream_equals_batch_and_survives_restart(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="run-")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    first = stream_categorize_feed(spark, tiny_dir, out, ck).count()
    again = stream_categorize_feed(spark, tiny_dir, out, ck)
    batch = cf.stream_categorize(read_table(spark, tiny_dir, "card_feed"))
    assert first == again.count() == batch.count()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def ledger_rows(spark):
    D = Decimal
    return spark.createDataFrame([
        ("f", 1, dt.datetime(2024, 1, 2, 12), D("12.50"), 'SAY "HI", OK', "Food & Dining", 0.95, True, 0, "A", "A"),
        ("f", 2, dt.datetime(2024, 1, 3), D("-3.00"), "", "Uncategorized", 0.1, False, None, "A", "A"),
        ("g", 3, dt.datetime(2024, 1, 4), D("1500"), "line, with comma", "Large Purchase", 0.6, False, None, "B", "B"),
    ], "source_file string, txn_id bigint, date timestamp_ntz, amount decimal(18,4), description string, "
       "category string, confidence double, is_duplicate boolean, duplicate_group bigint, account string, "
       "source_sheet string")


def test_custom_taxonomy_scores(spark):
    rules = spark.createDataFrame([
        (1, 2, "Pets", "keyword", " Kennel ", 0.3), (2, 2, "Pets", "pattern", r"\bgroom(ing|er)\b", 0.3),
        (3, 1, "Coffee", "keyword", "coffee", 0.3), (4, 1, "Coffee", "keyword", "COFFEE", 0.3),
        (5, 3, "Zeta", "keyword", "kennel", 0.99)],
        "rule_id bigint, priority int, category string, kind string, rule_value string, min_confidence double")
    ledger = spark.createDataFrame([("f", 1, "kennel and grooming"), ("f", 2, "Coffee bar"), ("f", 3, "none")],
                                   "source_file string, txn_id bigint, description string")
    got = {r["txn_id"]: (r["category"], r["confidence"], r["hits"])
           for r in rl.custom_taxonomy(ledger, rules).collect()}
    assert got[1] == ("Pets", pytest.approx(0.95), 2)
    assert got[2] == ("Coffee", pytest.approx(0.95), 2)
    assert got[3] == ("Uncategorized", 0.0, 0)
