"""Personal data in texts: fixed forms, then contexts learned from them.

Mail and IP addresses, card and phone numbers are found by their form. These
are the seeds: the words before each seed are a lexical pattern, and the same
words may stand before identifiers of unusual form as well. Patterns and the
instances they introduce make a graph. Scores pass along it in turns: a pattern is
as sure as its instances are on average, and an instance as sure as its best
trusted pattern. Instances found so count as seeds of further patterns, until no
new pattern is trusted. Trusted patterns mark every identifier-like word that
follows them.

Everything runs as SQL functions within the JVM, over whole texts. Matches are
rows, not lists, wherever their number matters, so a text may hold any number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import small_enough, staged
from ledgerlens.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A match can start only where a run of its first characters starts or where the last match ended,
#: so a long run is read once and not from each of its characters.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TOKEN = r"A-Za-z0-9@._%+()\-"
#: A word with six digits or an at sign may be an identifier.
IDENTIFIER = rf"(?<![{_TOKEN}])(?=(?:[A-Za-z@._%+()\-]*+[0-9]){{6}}|[A-Za-z0-9._%+()\-]*+@)[{_TOKEN}]++"
#: The last two words before an identifier, or a single one with a colon.
CONTEXT = r"(\p{L}+[:,]?\s+\p{L}+[:,]?|\p{L}+:)\s*$"
CONTEXT_CHARS = 120
#: What the scores of a trusted pattern's distinct instances add up to, and are on average, at least.
LEAST_INSTANCES = 5
LEAST_SCORE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit: every second digit from the right counts double."""
    def part(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.coalesce(part(i), F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        byte = F.lit("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, byte))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(kind: str, form: str) -> Column:
    """Each match with the length of the text between the match before and it, and the words before it."""
    found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
    if kind == "card":
        # Most digit runs are no card numbers; texts without one need no positions.
        found = F.when(F.exists(found, lambda v: F.length(_digits(v)).between(16, 19)), found)
    gaps = F.slice(F.split("text", form, -1), 1, F.size(found))
    context = lambda gap: F.lower(F.nullif(F.regexp_extract(F.right(gap, F.lit(CONTEXT_CHARS)), CONTEXT, 1), F.lit("")))
    return F.zip_with(found, gaps, lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), value.alias("value"), F.length(gap).cast("long").alias("gap"),
        (context(gap) if kind == "word" else F.lit(None).cast("string")).alias("context")))


def find_by_form(texts: DataFrame) -> DataFrame:
    """(row, kind, start, stop, value, context) of the valid spans of each kind, and of identifier-like words as kind ``word``.

    ``texts`` has ``row`` and ``text``.
    """
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    parts = [F.when(needs.get(kind, F.lit(True)), _matches(kind, form)) for kind, form in {**FORMS, "word": IDENTIFIER}.items()]
    matches = None
    for part in parts:
        own = texts.select("row", F.posexplode(part).alias("place", "match"))
        matches = own if matches is None else matches.union(own)
    matches = matches.select("row", "place", "match.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("value")).over(so_far)
    valid = F.lit(True)
    for kind in KINDS:
        valid = F.when(F.col("kind") == kind, _valid(kind, F.col("value"))).otherwise(valid)
    return matches.withColumn("stop", stop).filter(valid).select(
        "row", "kind", (F.col("stop") - F.length("value")).alias("start"), "stop", "value", "context")


def mark_seeds(spans: DataFrame) -> DataFrame:
    """The identifier-like words of ``find_by_form``; ``kind`` is that of a span by form that overlaps the word, or null."""
    is_word = F.col("kind") == "word"
    base = F.when(~is_word, F.struct("stop", "kind"))
    before = Window.partitionBy("row").orderBy("start", is_word).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), is_word.desc()).rowsBetween(Window.unboundedPreceding, -1)
    marked = spans.withColumn("before", F.max(base).over(before)) \
        .withColumn("after", F.min(F.when(~is_word, F.struct("start", "kind"))).over(after))
    kind = F.when(F.col("before.stop") > F.col("start"), F.col("before.kind")).when(F.col("after.start") < F.col("stop"), F.col("after.kind"))
    return marked.filter(is_word).select("row", "start", "stop", "value", "context", kind.alias("kind"))


def learn_patterns(words: DataFrame) -> DataFrame:
    """(context, pattern_kind) of the patterns to trust, from identifier-like words (context, value, kind or null).

    Seeds keep the score 1. A trusted pattern passes its score and kind on to its
    instances, which then speak for the other patterns that they stand in. Scores
    never fall, so the turns end when no further pattern is trusted. All tables
    have one row per pattern, instance, or pair of them.
    """
    links = staged(words.filter("context is not null").groupBy("context", "value").agg(F.max("kind").alias("kind")))
    scores, trusted = links.withColumn("score", F.col("kind").isNotNull().cast("double")), 0
    while True:
        patterns = scores.groupBy("context").agg(F.avg("score").alias("trust"), F.sum("score").alias("support"),
                                                 F.mode("kind", True).alias("pattern_kind"))
        patterns = staged(patterns.filter((F.col("support") >= LEAST_INSTANCES) & (F.col("trust") >= LEAST_SCORE)))
        n = patterns.count()
        if n == trusted:
            return patterns.select("context", "pattern_kind")
        trusted = n
        best = links.join(patterns, "context").groupBy("value").agg(F.max(F.struct("trust", "pattern_kind")).alias("best"))
        scores = staged(links.join(best, "value", "left").select(
            "context", "value", F.coalesce("kind", "best.pattern_kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.trust", F.lit(0.0))).alias("score")))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every row.

    ``spans`` lists ``kind:start:stop`` by kind and start, in characters; it holds
    the spans found by form and those that learned patterns add, which never
    overlap the former. The counts and ``base_sha256``, the hash of their list,
    cover spans found by form alone. A null text reads as empty; repeated rows
    are treated alike, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    # Row numbers hold only within one reading of the table, so all that needs them comes from this one.
    may_hold = F.when(F.regexp_like("text", F.lit("[0-9@]")), F.col("text"))
    texts = staged(texts.select("doc_id", "row", may_hold.alias("text")))
    spans = staged(find_by_form(texts.filter("text is not null")))
    words = staged(mark_seeds(spans))
    patterns = small_enough(learn_patterns(words))
    added = words.filter("kind is null").join(patterns, "context").select("row", F.col("pattern_kind").alias("kind"), "start", "stop", F.lit(True).alias("learned"))
    listed = spans.filter("kind <> 'word'").select("row", "kind", "start", "stop", F.lit(False).alias("learned")).union(added)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = staged(listed.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "stop", "kind", "learned"))).alias("all")))
    base = F.filter(F.coalesce("all", F.array().cast(found.schema["all"].dataType)), lambda s: ~s["learned"])
    every = F.coalesce("all", F.array().cast(found.schema["all"].dataType))
    return texts.select("doc_id", "row").join(small_enough(found), "row", "left").select(
        "doc_id", *[_number(base, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(every).alias("spans"))


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return personal_data(read_table(spark, base_dir, "documents"))
