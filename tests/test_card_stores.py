"""Stored tables that follow the card feed, against plain versions, for any order and cut of the batches."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import card_feed as cf
from ledgerlens.streaming.card_feed import follow_feed
from ledgerlens.streaming.card_ledger import CardHistoryStore, CardLedgerStore, CardSessionStore

FEED = ("delivery_id bigint, auth_id bigint, account_id bigint, account_name string, event_time timestamp_ntz, "
        "received_at timestamp_ntz, status string, amount decimal(18,4), currency string, description string")
START = dt.datetime(2024, 1, 1, 20)


@pytest.fixture(scope="module")
def feed():
    """Made-up deliveries: late, repeated, reversed and moved ones, and several received at the same moment."""
    rng = random.Random(3)
    out = []
    for delivery in range(400):
        auth = rng.randrange(150)
        time = START + dt.timedelta(minutes=30 * rng.randrange(100) + rng.choice([0, 0, 29]))
        out.append((delivery, auth, auth % 4, "Credit", time, START + dt.timedelta(minutes=10 * rng.randrange(60)),
                    rng.choice(["PENDING", "POSTED", " reversed", None]), rng.choice([None, Decimal("-5"), Decimal("7.5")]), "USD", f"shop {delivery}"))
    return out + rng.sample(out, 40)


def plain_sessions(feed):
    uses = {}
    for row in feed:
        known = uses.setdefault(row[1], {"at": row[4], "row": row})
        known["at"] = min(known["at"], row[4])
        known["row"] = max(known["row"], row, key=lambda r: (r[5], r[0]))
    sessions = []
    for use in sorted(uses.values(), key=lambda u: (u["row"][2], u["at"])):
        account, gone = use["row"][2], (use["row"][6] or "").strip().upper() == "REVERSED"
        if not sessions or sessions[-1][0] != account or use["at"] - sessions[-1][2] >= dt.timedelta(minutes=60):
            sessions.append([account, use["at"], use["at"], 0, 0, Decimal(0)])
        session = sessions[-1]
        session[2] = use["at"]
        session[3] += 1
        session[4] += gone
        session[5] += 0 if gone else use["row"][7] or 0
    return sorted(map(tuple, sessions))


def test_sessions_follow_the_stream_and_survive_a_stop(spark, feed):
    root = tempfile.mkdtemp(prefix="run-")
    inbox = f"{root}/inbox"

    def deliver(rows):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{inbox}/card_feed.parquet")

    store = CardSessionStore(spark, f"{root}/uses")
    store.compact_every = 3
    shown = []
    for cut in (0, 100, 200, 250):
        deliver(feed[cut:cut + 50])
        deliver(feed[cut + 50:cut + 100] or feed[:1])
        # Each call is a new query that goes on where the last one stopped.
        follow_feed(spark, inbox, store, f"{root}/checkpoint", files_per_batch=1)
        shown.append(sorted(map(tuple, store.sessions().collect())))
        assert shown[-1] == plain_sessions(feed[:cut + 100])
    deliver(feed[350:])
    follow_feed(spark, inbox, store, f"{root}/checkpoint")
    assert sorted(map(tuple, store.sessions().collect())) == plain_sessions(feed)
    assert any(name.startswith("full") for name in os.listdir(f"{root}/uses"))


def test_history_gives_the_ledger_of_every_moment(spark, feed):
    root = tempfile.mkdtemp(prefix="run-")
    store, turned = CardHistoryStore(spark, f"{root}/a"), CardHistoryStore(spark, f"{root}/b")
    rows = spark.createDataFrame(feed, FEED)
    store.merge(rows)
    for part in (rows.filter("delivery_id >= 200"), rows.filter("delivery_id < 250"), rows):
        turned.merge(part)
    history = store.history()
    assert sorted(map(str, history.collect())) == sorted(map(str, turned.history().collect()))
    for minutes in (0, 95, 300, 10_000):
        moment = F.lit(START + dt.timedelta(minutes=minutes)).cast("timestamp_ntz")
        held = history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        known = cf.current_view(cf.card_versions(rows.filter(F.col("received_at") <= moment)))
        columns = ["auth_id", "account_id", "event_time", "amount", "description"]
        states = sorted(map(str, held.select(*columns).collect()))
        assert states == sorted(map(str, known.select(*columns).collect())) and states


def test_merging_often_keeps_few_summaries(spark, feed):
    root = tempfile.mkdtemp(prefix="run-")
    store, once = CardLedgerStore(spark, f"{root}/often"), CardLedgerStore(spark, f"{root}/once")
    store.compact_every = 4
    rows = spark.createDataFrame(feed, FEED)
    for part in range(9):
        store.merge(rows.filter(F.col("delivery_id") % 9 == part))
    once.merge(rows)
    assert len(store._live()) <= 4
    assert store.current().exceptAll(once.current()).count() == once.current().exceptAll(store.current()).count() == 0
