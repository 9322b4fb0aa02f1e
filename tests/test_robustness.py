"""Large, damaged, late and oddly named inputs; all rows are made up for the tests."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import card_feed as cf
from ledgerlens.operators.generate import generate_ledger
from ledgerlens.operators.ranking import global_rank
from ledgerlens.operators.rules import config_categorize, custom_taxonomy
from ledgerlens.plans import ledger as lp
from ledgerlens.streaming.card_feed import stream_categorize_feed
from ledgerlens.streaming.card_ledger import CardLedgerStore
from ledgerlens.streaming.statements import stream_statements
from ledgerlens.tables import STATEMENT_TABLES, read_table


def test_strict_validation_fails_even_when_only_counted(spark):
    row = spark.createDataFrame([(1, 2, None, None)], "delivery_id long, auth_id long, event_time timestamp_ntz, amount decimal(18,4)")
    assert cf.validate_ledger(row).count() == 1
    with pytest.raises(Exception, match="invalid card record"):
        cf.validate_ledger(row, strict=True).count()


def test_transfer_rule_reads_the_uncleaned_description(spark):
    ledger = spark.createDataFrame([("f", 1, "ZELLE TO BOB", "ZELLE TRANSFER TO BOB", Decimal("-50.00"))],
                                   "source_file string, txn_id long, description string, raw_description string, amount decimal(18,4)") \
        .withColumn("date", F.expr("timestamp_ntz'2024-03-05 10:00:00'"))
    rules = spark.createDataFrame([(1, 1, "Pets", "keyword", "kennel", 0.5)],
                                  "rule_id long, priority int, category string, kind string, rule_value string, min_confidence double")
    got = config_categorize(ledger, rules, "raw_description").first()
    assert got.source == "description" and got.category != "Uncategorized"


def test_merge_after_a_write_that_was_cut_short(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="run-")
    feed = read_table(spark, tiny_dir, "card_feed")
    os.makedirs(f"{root}/part-000000")
    store = CardLedgerStore(spark, root)
    store.merge(feed)
    assert store.current().count() == cf.current_view(cf.card_versions(feed)).count()


def test_feed_stored_as_a_folder_streams_whole(spark, tiny_dir):
    inbox = tempfile.mkdtemp(prefix="run-")
    read_table(spark, tiny_dir, "card_feed").repartition(3).write.parquet(f"{inbox}/card_feed.parquet")
    got = stream_categorize_feed(spark, inbox, f"{inbox}/out", f"{inbox}/checkpoint")
    assert got.count() == read_table(spark, tiny_dir, "card_feed").count()


def test_rows_that_arrive_after_their_listing_are_processed(spark, tiny_dir):
    inbox = tempfile.mkdtemp(prefix="run-")
    tables = {name: read_table(spark, tiny_dir, name) for name in STATEMENT_TABLES}
    for name, table in tables.items():
        first = table if name != "statement_rows" else table.filter("row_idx % 2 = 0")
        first.write.parquet(f"{inbox}/{name}.parquet")
    stream_statements(spark, inbox, f"{inbox}/out", f"{inbox}/checkpoint")
    tables["statement_rows"].filter("row_idx % 2 = 1").write.mode("append").parquet(f"{inbox}/statement_rows.parquet")
    got = stream_statements(spark, inbox, f"{inbox}/out", f"{inbox}/checkpoint").select(*lp.PROCESSED_COLUMNS)
    want = lp.processed(spark, tiny_dir).select(*lp.PROCESSED_COLUMNS)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_elapsed_time_is_shared_out_by_rows(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="run-")
    rows = lp.run_process_ledger(spark, tiny_dir, out).count()
    files = spark.read.parquet(f"{out}/summary").collect()
    assert sum(f.elapsed_seconds for f in files) == pytest.approx(files[0].run_seconds)
    assert all(f.elapsed_seconds == pytest.approx(f.run_seconds * f.total_rows / rows) for f in files)


def test_generated_shares_follow_the_ledger(spark):
    rows = [("f", i, f"shop {i % 3}", "Card", "Food" if i % 4 else "Rent", Decimal(i % 50)) for i in range(400)]
    ledger = spark.createDataFrame(rows, "source_file string, txn_id long, description string, account string, category string, amount decimal(18,4)") \
        .withColumn("date", F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, cast(txn_id % 90 as int))"))
    made = generate_ledger(ledger, 4000, seed=3)
    shares = {r["category"]: r["count"] / 4000 for r in made.groupBy("category").count().collect()}
    assert shares["Rent"] == pytest.approx(0.25, abs=0.03) and shares["Food"] == pytest.approx(0.75, abs=0.03)
    again = generate_ledger(ledger.repartition(7), 4000, seed=3)
    assert made.exceptAll(again).count() == 0
    assert generate_ledger(ledger.limit(0)).count() == 0


def test_ranks_count_up_without_gaps(spark):
    ranked = global_rank(spark.range(1000).repartition(9), [F.col("id").desc()]).collect()
    assert {(r["id"], r["rank"]) for r in ranked} == {(i, 1000 - i) for i in range(1000)}


def test_rule_tables_of_any_size_and_both_kinds(spark):
    ledger = spark.createDataFrame([(1, "Kennel club 77"), (2, "the KENNEL"), (3, "shop 9999x"), (4, ""), (5, None), (6, "ab")],
                                   "txn_id long, description string")
    rules = [(5, "Pets", "keyword", " Kennel ", 0.5), (4, "Pets", "pattern", r"club \d+$", 0.5),
             (1, "Strict", "keyword", "ab", 0.99), (9, "Clubs", "keyword", "club", 0.5), (9, "Clubs", "keyword", " ", 0.5)]
    rules += [(7, "Shops", "keyword", f"shop {i}x", 0.1) for i in range(10_001)]
    rules += [(7, "Codes", "pattern", f"^code {i}$", 0.1) for i in range(450)]
    table = spark.createDataFrame(rules, "priority int, category string, kind string, rule_value string, min_confidence double")
    got = {r.txn_id: (r.category, round(r.confidence, 6), r.hits) for r in custom_taxonomy(ledger, table).collect()}
    none = ("Uncategorized", 0.0, 0)
    assert got == {1: ("Pets", 0.95, 2), 2: ("Pets", 0.7, 1), 3: ("Shops", 0.9, 1), 4: none, 5: none,
                   6: ("Uncategorized", 0.0, 1)}
