"""Configured rule engine: custom taxonomies, amount, calendar and description rules.

User rules are matched against distinct descriptions, not rows, by one plan for
rule tables of every size. Keywords meet descriptions in an equi-join on the
keyword's first characters. Patterns cannot be looked up, so every description
tries them all, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.taxonomy import UNCATEGORIZED
from ledgerlens.session import small_enough

MIN_CONFIDENCE = 0.3
KEY_LENGTH = 4
PATTERNS_PER_BLOCK = 200


def _keyword_hits(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """(description, category, starts) of each keyword found in a description."""
    keyword = F.lower(F.trim(F.col("rule_value"), F.lit(" \t\r\n")))
    keywords = small_enough(rules.filter(F.col("kind") == "keyword").select("category", keyword.alias("keyword"))
                            .filter(F.col("keyword") != "")
                            .withColumn("piece", F.substring("keyword", 1, KEY_LENGTH)))
    places = F.filter(F.sequence(F.lit(1), F.length("text") + 1), lambda i: i <= F.length("text"))
    pieces = F.flatten(F.transform(places, lambda i: F.array(*[F.substring(F.col("text"), i, F.lit(n))
                                                               for n in range(1, KEY_LENGTH + 1)])))
    return (texts.withColumn("piece", F.explode(F.array_distinct(pieces))).join(keywords, "piece")
            .filter(F.col("text").contains(F.col("keyword")))
            .select("description", "category", F.col("text").startswith(F.col("keyword")).alias("starts")))


def _pattern_hits(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """(description, category, starts) of each regular expression found in a description."""
    patterns = rules.filter((F.col("kind") != "keyword") & F.col("rule_value").isNotNull())
    blocks = patterns.count() // PATTERNS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("category", "rule_value"), F.lit(blocks)).alias("block")
    grouped = small_enough(patterns.groupBy(block).agg(F.collect_list(F.struct("category", "rule_value")).alias("rules")))
    found = F.filter("rules", lambda r: F.regexp_like(F.col("text"), r["rule_value"]))
    return (texts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
            .join(grouped, "block").select("description", F.explode(found).alias("rule"))
            .select("description", "rule.category", F.lit(False).alias("starts")))


def taxonomy_verdicts(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """(description, category, confidence, hits) of each distinct description that a rule hits."""
    texts = ledger.select("description").dropna().distinct().withColumn("text", F.lower("description"))
    distinct = rules.select("category", "kind", "rule_value").distinct()
    categories = rules.groupBy("category").agg(F.min("priority").alias("priority"),
                                               F.max("min_confidence").alias("min_confidence"))
    hits = _keyword_hits(texts, distinct).unionByName(_pattern_hits(texts, distinct)) \
        .groupBy("description", "category").agg(F.count(F.lit(1)).cast("int").alias("hits"), F.max("starts").alias("starts"))
    bonus = F.when(F.col("starts"), F.lit(0.2)).otherwise(F.lit(0.0))
    score = F.least(F.lit(0.95), F.lit(0.6) + F.lit(0.1) * F.col("hits").cast("double") + bonus)
    # The smallest struct has the highest score, then the lowest priority, then the first name.
    best = (hits.join(categories, "category")
            .groupBy("description").agg(F.min(F.struct((-score).alias("minus_score"), "priority", "category",
                                                       "min_confidence", "hits")).alias("best")))
    sure = -F.col("best.minus_score") >= F.col("best.min_confidence")
    return best.select("description", F.when(sure, F.col("best.category")).otherwise(F.lit(UNCATEGORIZED)).alias("category"),
                       F.when(sure, -F.col("best.minus_score")).otherwise(F.lit(0.0)).alias("confidence"),
                       F.col("best.hits").alias("hits"))


def custom_taxonomy(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """The ledger with category, confidence and number of hits by the user's rules."""
    return ledger.join(taxonomy_verdicts(ledger, rules), "description", "left").select(
        *[ledger[c] for c in ledger.columns], F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"), F.coalesce("hits", F.lit(0)).alias("hits"))


def amount_rule(amount: Column) -> tuple[Column, Column, Column]:
    """(category, confidence, round_boost) of the amount rules."""
    cat = F.when(amount > 1000, F.lit("Large Purchase")).when((amount > 0) & (amount < 5), F.lit("Small Purchase"))
    conf = F.when(amount > 1000, F.lit(0.6)).when((amount > 0) & (amount < 5), F.lit(0.7))
    boost = F.when((amount * 100) == F.floor(amount * 100), F.lit(0.05)).otherwise(F.lit(0.0))
    return cat, conf, boost


def amount_rules(ledger: DataFrame) -> DataFrame:
    cat, conf, boost = amount_rule(F.col("amount"))
    return ledger.select("source_file", "txn_id", cat.alias("category"), conf.alias("confidence"),
                         boost.alias("round_boost"))


def temporal_boost(category: Column, date: Column) -> Column:
    """Calendar boosts: month edges for bills, lunch hours for dining, weekends for leisure."""
    day, hour = F.dayofmonth(date), F.hour(date)
    weekend = F.dayofweek(date).isin(1, 7)
    b1 = F.when(((day >= 25) | (day <= 5)) & category.isin("Utilities", "Rent", "Mortgage"), F.lit(0.1)).otherwise(F.lit(0.0))
    b2 = F.when(hour.between(11, 14) & (category == "Food & Dining"), F.lit(0.05)).otherwise(F.lit(0.0))
    b3 = F.when(weekend & category.isin("Entertainment", "Shopping", "Food & Dining"), F.lit(0.05)).otherwise(F.lit(0.0))
    return b1 + b2 + b3


def temporal_rules(processed: DataFrame) -> DataFrame:
    return processed.select("source_file", "txn_id", "category",
                            temporal_boost(F.col("category"), F.col("date")).alias("boost"))


def category_boost(category: Column, amount: Column, date: Column) -> Column:
    """Per-category boosts by amount range, hour, day of month and ISO weekday."""
    a = F.abs(amount)
    hour, day = F.hour(date), F.dayofmonth(date)
    iso_weekday = F.weekday(date) + 1
    food = (F.when(a.between(5, 100), F.lit(0.1)).otherwise(F.lit(0.0))
            + F.when(hour.between(11, 13) | hour.between(18, 20), F.lit(0.1)).otherwise(F.lit(0.0)))
    return (F.when(category == "Food & Dining", food)
            .when(category == "Transportation", F.when(a.between(10, 200), F.lit(0.05)).otherwise(F.lit(0.0)))
            .when(category == "Utilities", F.when((day >= 25) | (day <= 3), F.lit(0.2)).otherwise(F.lit(0.0)))
            .when(category == "Entertainment", F.when(iso_weekday.isin(6, 7), F.lit(0.1)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(0.0)))


def category_boosts(processed: DataFrame) -> DataFrame:
    boost = category_boost(F.col("category"), F.col("amount"), F.col("date"))
    return processed.select("source_file", "txn_id", "category", boost.alias("boost"),
                            F.least(F.lit(1.0), F.col("confidence") + boost).alias("boosted"))


def config_categorize(ledger: DataFrame, rules: DataFrame, raw_description: str = "description",
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The configured engine: description rules, then the user taxonomy, then amount rules;
    then category, calendar and round-amount boosts, capped at 1, and a minimum confidence."""
    from ledgerlens.operators.card_feed import description_rule
    d_cat, d_conf = description_rule(F.col(raw_description))
    verdicts = taxonomy_verdicts(ledger, rules).select("description", F.struct("category", "confidence").alias("taxonomy"))
    ledger = ledger.join(verdicts, "description", "left")
    tax = F.col("taxonomy")
    a_cat, a_conf, round_boost = amount_rule(F.col("amount"))
    use_tax = F.coalesce(tax["category"] != F.lit(UNCATEGORIZED), F.lit(False))
    category = F.coalesce(d_cat, F.when(use_tax, tax["category"]), a_cat, F.lit(UNCATEGORIZED))
    base = F.coalesce(d_conf, F.when(use_tax, tax["confidence"]), a_conf, F.lit(0.0))
    source = (F.when(d_cat.isNotNull(), F.lit("description")).when(use_tax, F.lit("taxonomy"))
              .when(a_cat.isNotNull(), F.lit("amount")).otherwise(F.lit("none")))
    out = ledger.select("*", category.alias("rule_category"), base.alias("base_confidence"), source.alias("rule_source"),
                        round_boost.alias("round_boost"))
    boost = (category_boost(F.col("rule_category"), F.col("amount"), F.col("date"))
             + temporal_boost(F.col("rule_category"), F.col("date")) + F.col("round_boost"))
    conf = F.least(F.lit(1.0), F.col("base_confidence") + boost)
    keep = (F.col("rule_category") != F.lit(UNCATEGORIZED)) & (conf >= F.lit(min_confidence))
    return out.select("source_file", "txn_id",
                      F.when(keep, F.col("rule_category")).otherwise(F.lit(UNCATEGORIZED)).alias("category"),
                      F.when(keep, conf).otherwise(F.lit(0.0)).alias("confidence"),
                      F.col("rule_source").alias("source"))
