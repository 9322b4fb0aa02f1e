"""Keyword taxonomies and the categorization expressions built on them.

Keywords match as substrings of the lower-cased description, with no word
boundaries, and category order matters: earlier categories win ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import computed_once, contains_any

# Base taxonomy: ten categories in priority order, with their keywords.
BASE_TAXONOMY = (
    ("Food & Dining", ("restaurant", "cafe", "coffee", "pizza", "burger", "taco", "doordash",
                       "uber eats", "grubhub", "dining", "food", "kitchen", "deli", "bakery")),
    ("Transportation", ("uber", "lyft", "taxi", "gas", "fuel", "parking", "metro", "bus",
                        "train", "airline", "flight", "rental car", "auto", "vehicle")),
    ("Shopping", ("amazon", "target", "walmart", "costco", "store", "retail", "shopping",
                  "clothing", "apparel", "electronics", "purchase")),
    ("Utilities", ("electric", "water", "gas", "internet", "phone", "cable", "utility",
                   "bill", "service", "provider", "connection")),
    ("Healthcare", ("medical", "doctor", "pharmacy", "hospital", "clinic", "health",
                    "dental", "vision", "prescription", "copay")),
    ("Entertainment", ("movie", "theater", "concert", "streaming", "netflix", "spotify",
                       "entertainment", "game", "recreation", "hobby")),
    ("Financial Services", ("bank", "atm", "fee", "interest", "loan", "credit", "investment",
                            "financial", "advisor", "brokerage")),
    ("Home & Garden", ("home depot", "lowes", "garden", "hardware", "improvement", "repair",
                       "maintenance", "contractor", "furniture")),
    ("Professional Services", ("legal", "accounting", "consulting", "professional", "service",
                               "attorney", "cpa", "advisor")),
    ("Education", ("school", "university", "college", "education", "tuition", "books",
                   "course", "training", "certification")),
)

# Keywords the extended taxonomy adds to each base category.
EXTENDED_ADDITIONS = {
    "Food & Dining": ("mcdonald", "starbucks", "subway", "chipotle", "panera"),
    "Transportation": ("shell", "exxon", "bp", "chevron", "speedway"),
    "Shopping": ("ebay", "etsy"),
    "Utilities": ("comcast", "verizon"),
    "Healthcare": ("cvs", "walgreens"),
    "Entertainment": ("disney", "hulu"),
    "Financial Services": ("wells fargo", "chase"),
    "Home & Garden": ("ikea", "ace hardware"),
    "Professional Services": ("tax", "audit"),
    "Education": ("coursera", "udemy"),
}

EXTENDED_TAXONOMY = tuple((cat, kws + EXTENDED_ADDITIONS.get(cat, ())) for cat, kws in BASE_TAXONOMY)

UNCATEGORIZED = "Uncategorized"
RULE_CONFIDENCE = 0.95


def feature_name(category: str) -> str:
    """Column-safe name of a category: 'Food & Dining' -> 'food_dining'."""
    return "_".join(w for w in "".join(c.lower() if c.isalnum() else " " for c in category).split())


def hit_count(text: Column, keywords: Column) -> Column:
    """Number of an array's keywords found in ``text``."""
    return F.when(text.isNotNull(), F.size(F.filter(keywords, lambda word: F.contains(text, word))))


def keyword_table(taxonomy) -> Column:
    """The taxonomy as one array of (rank, category, keywords); earlier categories have higher ranks."""
    return F.array(*[F.struct(F.lit(len(taxonomy) - i).alias("rank"), F.lit(category).alias("category"),
                              F.array(*[F.lit(w) for w in dict.fromkeys(keywords)]).alias("keywords"))
                     for i, (category, keywords) in enumerate(taxonomy)])


def amount_fallback(amount: Column) -> Column:
    """struct(category, confidence) for rows with no keyword hit."""
    return (F.when(F.abs(amount) > 1000, F.struct(F.lit("Large Purchase").alias("category"), F.lit(0.6).alias("confidence")))
            .when((amount > -10) & (amount < 0), F.struct(F.lit("Small Expense").alias("category"), F.lit(0.7).alias("confidence")))
            .otherwise(F.struct(F.lit(UNCATEGORIZED).alias("category"), F.lit(0.1).alias("confidence"))))


def first_match(description: Column, amount: Column, taxonomy=BASE_TAXONOMY) -> Column:
    """struct(category, confidence): first category with a keyword hit, else the amount fallback."""
    def chosen(text: Column) -> Column:
        result = F
        for category, keywords in taxonomy:
            result = result.when(contains_any(text, keywords),
                                 F.struct(F.lit(category).alias("category"), F.lit(RULE_CONFIDENCE).alias("confidence")))
        return result.otherwise(amount_fallback(amount))

    return computed_once(F.lower(description), chosen)


def best_match(description: Column, amount: Column, taxonomy=EXTENDED_TAXONOMY) -> Column:
    """struct(category, confidence) by best keyword score, ties to the earlier category.

    score = min(0.95, 0.6 + 0.1 * hits + bonus), in doubles, where bonus is 0.2
    when the text starts with one of the category's keywords.
    """
    def best(text: Column) -> Column:
        hits = F.filter(F.transform(keyword_table(taxonomy), lambda c: F.struct(
            hit_count(text, c["keywords"]).alias("hits"), c["rank"].alias("rank"), c["category"].alias("category"),
            c["keywords"].alias("keywords"))), lambda c: c["hits"] > 0)
        bonus = lambda c: F.when(F.exists(c["keywords"], lambda word: F.startswith(text, word)), F.lit(0.2)).otherwise(F.lit(0.0))
        return F.array_max(F.transform(hits, lambda c: F.struct(
            F.least(F.lit(0.95), F.lit(0.6) + F.lit(0.1) * c["hits"].cast("double") + bonus(c)).alias("score"),
            c["rank"].alias("rank"), c["category"].alias("category"))))

    return computed_once(computed_once(F.lower(description), best), lambda b: F.when(
        b.isNotNull(), F.struct(b["category"].alias("category"), b["score"].alias("confidence"))).otherwise(amount_fallback(amount)))


def amount_band(abs_amount: Column) -> Column:
    """Band 1-5 of an absolute amount; exclusive upper bounds 10, 50, 200, 1000."""
    return (F.when(abs_amount < 10, 1).when(abs_amount < 50, 2).when(abs_amount < 200, 3)
            .when(abs_amount < 1000, 4).otherwise(5))


def heuristic_best(description: Column, band: Column, day: Column, is_weekend: Column,
                   taxonomy=EXTENDED_TAXONOMY) -> Column:
    """struct(score, category) of the best heuristic score, ties to the later category.

    A category scores min(0.9, 0.1 + 0.3 * hits + boost), in doubles.
    """
    def boost(category: Column) -> Column:
        return (F.when((category == "Food & Dining") & (band <= 3), F.lit(0.2))
                .when((category == "Transportation") & (band <= 4), F.lit(0.15))
                .when((category == "Utilities") & (day > 25), F.lit(0.25))
                .when((category == "Entertainment") & (is_weekend == 1), F.lit(0.1))
                .otherwise(F.lit(0.0)))

    def best(text: Column) -> Column:
        return F.array_max(F.transform(keyword_table(taxonomy), lambda c: F.struct(
            F.least(F.lit(0.9), F.lit(0.1) + F.lit(0.3) * hit_count(text, c["keywords"]).cast("double") + boost(c["category"])).alias("score"),
            (-c["rank"]).alias("rank"), c["category"].alias("category"))))

    return computed_once(computed_once(F.lower(description), best), lambda b: F.struct(b["score"].alias("score"), b["category"].alias("category")))
