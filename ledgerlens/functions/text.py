"""Description cleaning and match keys, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole words the cleaner deletes from stored descriptions.
FILLER_WORDS = ("purchase", "payment", "transfer")

# Patterns deleted, in this order, when building the duplicate match key, each with texts
# of which a match holds one at least (none named: any text is searched). Looking at the next
# character first spares most positions the slow search for a word's border.
MATCH_KEY_DELETIONS = (
    (r"(?=\d)\b\d{4,}\b", ()),                      # long numbers: card, store and reference numbers
    (r"(?=\d)\b\d{1,2}/\d{1,2}/\d{2,4}\b", ("/",)), # embedded dates
    (r"(?=\d)\b\d{1,2}:\d{2}(:\d{2})?\b", (":",)),  # embedded times
    (r"#\d+", ("#",)),                              # store numbers
    (r"(?=[pa])\b(pos|atm)\b", ("pos", "atm")),       # card-terminal prefixes
)

MAX_DESCRIPTION_LENGTH = 500


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def contains_any(text: Column, words: tuple[str, ...]) -> Column:
    """Whether ``text`` holds one of ``words``; the code that Spark generates stays small for any number of them."""
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda word: F.contains(text, word))


def has_keyword(text: Column, words: tuple[str, ...]) -> Column:
    """Whether the lower-cased text holds one of ``words``."""
    return computed_once(F.lower(text), lambda low: contains_any(low, words))


def _replaced(text: Column, pattern: str, by: str, signs: tuple[str, ...]) -> Column:
    """``regexp_replace``, which is slow, only where the text holds one of ``signs``."""
    return computed_once(text, lambda t: F.when(contains_any(t, signs), F.regexp_replace(t, pattern, by)).otherwise(t))


def clean_description(col: Column) -> Column:
    """Stored form of a description.

    Runs of any Unicode white space become one space, characters outside
    printable ASCII are deleted, the filler words are deleted as whole words
    in any case, and spaces are trimmed at both ends last. Inner double spaces
    left by deleted words stay.
    """
    def printable(t: Column) -> Column:
        spaced = F.regexp_replace(t, r"(?U)\s+", " ")
        return F.when(t.rlike(r"[^\x20-\x7E]|  "), F.regexp_replace(spaced, r"[^\x20-\x7E]", "")).otherwise(t)

    def without_fillers(t: Column) -> Column:
        filler = r"(?i)\b(" + "|".join(FILLER_WORDS) + r")\b"
        return F.when(has_keyword(t, FILLER_WORDS), F.regexp_replace(t, filler, "")).otherwise(t)

    return F.trim(computed_once(computed_once(col, printable), without_fillers))


def match_key(cleaned: Column) -> Column:
    """Duplicate match key of an already cleaned description."""
    text = F.lower(cleaned)
    for pattern, signs in MATCH_KEY_DELETIONS:
        text = _replaced(text, pattern, "", signs) if signs else F.regexp_replace(text, pattern, "")
    return F.trim(_replaced(text, r"\s+", " ", ("  ", "\t", "\n", "\x0b", "\f", "\r")))


def normalize_description(col: Column) -> Column:
    """Match key of a raw description: clean it, then normalize it."""
    return match_key(clean_description(col))


def cap_description(cleaned: Column, limit: int = MAX_DESCRIPTION_LENGTH) -> tuple[Column, Column]:
    """The first ``limit`` characters and whether anything was cut."""
    return F.substring(cleaned, 1, limit), F.length(cleaned) > F.lit(limit)
