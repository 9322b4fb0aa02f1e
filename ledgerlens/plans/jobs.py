"""Named jobs over a statement inbox folder: each takes (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet``. Each job returns a
DataFrame; jobs that must write (ledger tables, exports, models, streams)
write under a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import activity
from ledgerlens.operators import analytics as an
from ledgerlens.operators import card_feed as cf
from ledgerlens.operators import categorize as cat
from ledgerlens.operators import duplicates as dup
from ledgerlens.operators import features as feat
from ledgerlens.operators import refunds
from ledgerlens.operators import reports as rep
from ledgerlens.operators import rules as rl
from ledgerlens.plans import ledger as lp
from ledgerlens.session import run_dir
from ledgerlens.sources import files as fl
from ledgerlens.sources import statements as st
from ledgerlens.tables import read_table, statement_tables

KEY = ["source_file", "txn_id"]


def _processed(spark, base_dir):
    return lp.processed(spark, base_dir)


# --- ingest ------------------------------------------------------------------

def map_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.map_columns(read_table(spark, base_dir, "statement_sheets"))


def ingest_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the inbox, writing the ledger and the quarantine beside it."""
    _, sheets, rows = statement_tables(spark, base_dir)
    out = run_dir(spark, "ingest")
    classified = lp.checkpointed(st.classify_rows(sheets, rows))
    st.to_ledger(classified).write.parquet(f"{out}/ledger")
    st.to_rejects(classified).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ledger").select(*st.LEDGER_COLUMNS)


def split_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    _, sheets, rows = statement_tables(spark, base_dir)
    out = run_dir(spark, "quarantine")
    st.split_rejects(sheets, rows).write.parquet(out)
    return spark.read.parquet(out)


def coerce_date_formats(spark, base_dir):
    _, sheets, rows = statement_tables(spark, base_dir)
    return st.coerce_date_formats(sheets, rows)


def coerce_amounts_prefix(spark, base_dir):
    _, sheets, rows = statement_tables(spark, base_dir)
    return st.coerce_amounts_prefix(sheets, rows)


def data_quality_report(spark, base_dir):
    _, sheets, rows = statement_tables(spark, base_dir)
    return st.data_quality_report(sheets, rows)


def admit_files(spark, base_dir):
    return fl.admit_files(read_table(spark, base_dir, "statement_files"))


def ingest_manifest(spark, base_dir):
    files, sheets, _ = statement_tables(spark, base_dir)
    return fl.ingest_manifest(files, sheets, _processed(spark, base_dir))


# --- the processed ledger ----------------------------------------------------

def process_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return lp.run_process_ledger(spark, base_dir, run_dir(spark, "process"))


def _ledger_report(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_processed(spark, base_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


summary_net = _ledger_report(rep.summary_net)
summary_gross = _ledger_report(rep.summary_gross)
confidence_stats = _ledger_report(rep.confidence_stats)
category_totals = _ledger_report(rep.category_totals)
category_shares = _ledger_report(rep.category_shares)
category_summary = _ledger_report(rep.category_summary)
monthly_net = _ledger_report(rep.monthly_net)
monthly_gross = _ledger_report(rep.monthly_gross)
amount_histogram = _ledger_report(rep.amount_histogram)
weekday_hour_counts = _ledger_report(rep.weekday_hour_counts)
duplicate_stats = _ledger_report(rep.duplicate_stats)
confidence_by_category = _ledger_report(rep.confidence_by_category)
confidence_quartiles = _ledger_report(rep.confidence_quartiles)
categorization_coverage = _ledger_report(rep.categorization_coverage)
top_categories = _ledger_report(rep.top_categories)
largest_transactions = _ledger_report(rep.largest_transactions)
latest_transactions = _ledger_report(rep.latest_transactions)
filter_duplicates = _ledger_report(rep.filter_duplicates)
sort_ledger = _ledger_report(rep.sort_ledger)
unusual_transactions = _ledger_report(an.unusual_transactions)
recurring_payments = _ledger_report(an.recurring_payments)
monthly_trend = _ledger_report(an.monthly_trend)
account_merchant_flows = _ledger_report(an.account_merchant_flows)
category_confidence_intervals = _ledger_report(an.category_confidence_intervals)
temporal_rules = _ledger_report(rl.temporal_rules)
category_boosts = _ledger_report(rl.category_boosts)


# --- duplicates ----------------------------------------------------------------

def _match_rows(spark, base_dir):
    return lp.match_rows(lp.ingest(spark, base_dir))


def candidate_pairs(spark, base_dir):
    pairs, _ = lp.pair_tables(_match_rows(spark, base_dir))
    return pairs.select("source_file", "left_id", "right_id", "gap_seconds", "amount_diff")


def score_pairs_fuzzy(spark, base_dir):
    _, scored = lp.pair_tables(_match_rows(spark, base_dir))
    return scored.select("source_file", "left_id", "right_id", "similarity")


def score_pairs_strict(spark, base_dir):
    rows = _match_rows(spark, base_dir)
    pairs, _ = lp.pair_tables(rows)
    return dup.score_pairs_strict(pairs, rows, lp.FILE_SCOPE)


def score_pairs_weighted(spark, base_dir):
    _, scored = lp.pair_tables(_match_rows(spark, base_dir))
    return dup.score_pairs_weighted(scored, lp.FILE_SCOPE).select("source_file", "left_id", "right_id", "score")


def match_pairs(spark, base_dir):
    _, scored = lp.pair_tables(_match_rows(spark, base_dir))
    return dup.match_pairs(scored).select("source_file", "left_id", "right_id", "similarity")


def duplicate_groups(spark, base_dir):
    g = lp.duplicate_groups(_match_rows(spark, base_dir))
    return g.select("source_file", F.col("id").alias("txn_id"), "duplicate_group", "role")


# --- categorization --------------------------------------------------------------

def _ingested(spark, base_dir):
    return lp.ingest(spark, base_dir)


def categorize_best_match(spark, base_dir):
    return cat.categorize_best_match(_ingested(spark, base_dir)).select(*KEY, "category", "confidence")


def heuristic_category(spark, base_dir):
    return cat.heuristic_category(_ingested(spark, base_dir)).select(*KEY, "label", "score", "best_category")


def cascade_heuristic(spark, base_dir):
    return cat.cascade_heuristic(_ingested(spark, base_dir)).select(*KEY, "category", "confidence", "source")


def heuristic_features(spark, base_dir):
    return feat.heuristic_features(_ingested(spark, base_dir)).select(
        *KEY, "word_count", "has_common_words", "amount_abs", "amount_band", "weekday", "day", "month", "is_weekend")


def feature_table(spark, base_dir):
    return feat.feature_table(_ingested(spark, base_dir))


def amount_rules(spark, base_dir):
    return rl.amount_rules(_ingested(spark, base_dir))


def custom_taxonomy(spark, base_dir):
    return rl.custom_taxonomy(_ingested(spark, base_dir), read_table(spark, base_dir, "custom_rules")) \
        .select(*KEY, "category", "confidence", "hits")


def config_categorize(spark, base_dir):
    """The whole rule engine; its description rules read the text as the statement gives it, before cleaning."""
    _, sheets, rows = statement_tables(spark, base_dir)
    ledger = lp.checkpointed(st.to_ledger(st.classify_rows(sheets, rows), F.col("description_cell").alias("raw_description")))
    return rl.config_categorize(ledger, read_table(spark, base_dir, "custom_rules"), "raw_description")


# --- card feed ---------------------------------------------------------------------

def _feed(spark, base_dir):
    return read_table(spark, base_dir, "card_feed")


def clean_descriptions(spark, base_dir):
    return cf.clean_descriptions(_feed(spark, base_dir))


def normalize_descriptions(spark, base_dir):
    return cf.normalize_descriptions(_feed(spark, base_dir))


def cap_descriptions(spark, base_dir):
    return cf.cap_descriptions(_feed(spark, base_dir))


def description_rules(spark, base_dir):
    return cf.description_rules(_feed(spark, base_dir))


def validate_ledger(spark, base_dir):
    return cf.validate_ledger(_feed(spark, base_dir))


def upsert_card_ledger(spark, base_dir):
    """Merge the feed into a stored current-state table, then replay it: the table is unchanged."""
    from ledgerlens.streaming.card_ledger import CardLedgerStore
    store = CardLedgerStore(spark, run_dir(spark, "card-ledger"))
    feed = _feed(spark, base_dir)
    store.merge(feed)
    store.merge(feed)
    return store.current()


def card_ledger_history(spark, base_dir):
    """Every state that each authorization has had, kept as a stored table."""
    from ledgerlens.streaming.card_ledger import CardHistoryStore
    store = CardHistoryStore(spark, run_dir(spark, "card-history"))
    store.merge(_feed(spark, base_dir))
    return store.history()


def stream_card_sessions(spark, base_dir):
    """Each account's bursts of card use, from the feed read as a stream."""
    from ledgerlens.streaming.card_feed import stream_card_sessions as run
    out = run_dir(spark, "card-sessions")
    return run(spark, base_dir, f"{out}/uses", f"{out}/checkpoint")


def match_refunds(spark, base_dir):
    """For each refund of a card account, the purchase that it pays back."""
    return refunds.match_refunds(lp.checkpointed(cf.current_view(cf.card_versions(_feed(spark, base_dir)))))


def rolling_activity(spark, base_dir):
    """Accounts, merchants and typical charges of the last 30 days for every day, from a stored table of daily summaries."""
    days = lp.checkpointed(activity.daily_summaries(cf.current_view(cf.card_versions(_feed(spark, base_dir)))))
    return activity.rolling_activity(days)


def feed_monthly_spend(spark, base_dir):
    """Posted card spending and refunds per account and month, from the feed's current state."""
    return cf.monthly_spend(cf.current_view(cf.card_versions(_feed(spark, base_dir))))


def feed_duplicate_charges(spark, base_dir):
    """Near-duplicate charges per card account over the feed's current state."""
    current = lp.checkpointed(cf.current_view(cf.card_versions(_feed(spark, base_dir)))
                              .filter(F.col("amount").isNotNull() & F.col("event_time").isNotNull()))
    from ledgerlens.functions.text import clean_description
    rows = lp.match_rows(current.withColumn("description", F.coalesce(clean_description(F.col("description")), F.lit(""))),
                         scope=["account_id"], id_col="auth_id", date_col="event_time")
    g = lp.duplicate_groups(rows, scope=["account_id"])
    return g.select("account_id", F.col("id").alias("auth_id"), "duplicate_group", "role")


def stream_categorize_feed(spark, base_dir):
    from ledgerlens.streaming.card_feed import stream_categorize_feed as run
    out = run_dir(spark, "feed-categorized")
    return run(spark, base_dir, f"{out}/table", f"{out}/checkpoint")
