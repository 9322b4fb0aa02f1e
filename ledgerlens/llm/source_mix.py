"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by cell: source, language and topic. Raking scales the cells'
token weights in turn to the target share of each source, each language and
each topic until all three hold at once. A document is then drawn with the
probability that its cell's weight calls for. Callers may state the shares of any
margin; the others keep the corpus's own shares, evened out a little.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.session import small_enough, staged
from ledgerlens.tables import columns_of, read_table

MARGINS = ("source", "lang", "topic")
#: Targets are token shares raised to this power: 1 keeps the corpus as it is, 0 makes all values of a margin equal.
FLATTENING = 0.9
TOLERANCE = 1e-3
PASSES_PER_JOB = 4
SEED = 17


def text_topic(text: Column) -> Column:
    """A coarse topic by the kind of writing: ``reference`` (licences, tables, figures) or ``prose``."""
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    marks = [F.contains(text, F.lit(mark)) for mark in ("Licen", "Copyright", " | ")]
    return F.when(marks[0] | marks[1] | marks[2] | (digits * 50 > F.length(text)), "reference").otherwise("prose")


def token_count(text: Column) -> Column:
    """Tokens estimated as one for each four characters, one at least."""
    return F.greatest(F.ceil(F.coalesce(F.length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def flattened_targets(cells: DataFrame, power: float = FLATTENING) -> dict[str, DataFrame]:
    """(value, target) for each margin: token shares of the corpus raised to ``power`` and scaled to sum to 1."""
    targets = {}
    for margin in MARGINS:
        sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
        total = sums.agg(F.sum("part")).first()[0] or 1.0
        targets[margin] = sums.select("value", (F.col("part") / total).alias("target"))
    return targets


def wanted_targets(cells: DataFrame, margin: str, wanted: DataFrame) -> DataFrame:
    """(value, target) of a margin from a table of ``value`` and ``target``, any positive numbers.

    They are scaled to sum to 1 over the values that the corpus has. Targets of
    repeated values are added up; null and negative ones count as 0.
    """
    present = cells.select(F.col(margin).alias("present")).distinct()
    shares = staged(wanted.groupBy("value").agg(F.sum(F.greatest("target", F.lit(0.0))).cast("double").alias("part"))
                    .join(present, F.col("value").eqNullSafe(F.col("present")), "left_semi"))
    total = shares.agg(F.sum("part")).first()[0]
    if not total:
        raise ValueError(f"no document has a {margin} with a target above 0")
    return shares.select("value", (F.coalesce("part", F.lit(0.0)) / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, most_passes: int = 100) -> DataFrame:
    """``cells`` with ``weight``: their share of tokens after fitting to the targets of all margins.

    ``cells`` has one row per combination of the margins with its ``tokens``. A
    value without a target keeps no weight. The fit ends when every margin is
    within ``tolerance`` of its target, relative to it, or after ``most_passes``
    where targets contradict each other. Cells stay in Spark throughout.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        known = small_enough(staged(target.select(F.col("value").alias("_value"), F.col("target").alias(f"_{margin}"))))
        fitted = fitted.join(known, fitted[margin].eqNullSafe(known["_value"]), "left").drop("_value") \
            .fillna(0.0, [f"_{margin}"])
    fitted = staged(fitted)

    def reached(margin: str) -> Column:
        return F.sum("weight").over(W.partitionBy(margin))

    for _ in range(0, most_passes, PASSES_PER_JOB):
        for _ in range(PASSES_PER_JOB):
            for margin in targets:
                scaled = F.col("weight") * F.col(f"_{margin}") / reached(margin)
                fitted = fitted.withColumn("weight", F.coalesce(F.when(reached(margin) > 0, scaled), F.lit(0.0)))
        fitted = staged(fitted)
        off = [F.max(F.when(F.col(f"_{m}") > 0, F.abs(F.col(f"sum_{m}") / F.col(f"_{m}") - 1))) for m in targets]
        sums = fitted.select("*", *[reached(m).alias(f"sum_{m}") for m in targets])
        if max((x or 0.0 for x in sums.agg(*off).first()), default=0.0) <= tolerance:
            break
    return fitted.select(*cells.columns, "weight")


def sampling_rates(docs: DataFrame, topic: Column | None = None, power: float = FLATTENING,
                   targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """(source, lang, topic, tokens, weight, probability) of every cell of the corpus.

    The probability is proportional to weight over tokens. It is 1 for the cell
    that needs its text most, so no document is repeated.
    """
    topic = text_topic(F.col("text")) if topic is None else topic
    cells = staged(docs.select("source", "lang", topic.alias("topic"), token_count(F.col("text")).alias("tokens"))
                   .groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    stated = {margin: wanted_targets(cells, margin, wanted) for margin, wanted in (targets or {}).items()}
    weights = staged(rake(cells, flattened_targets(cells, power) | stated))
    ratio = F.col("weight") / F.col("tokens")
    highest = weights.agg(F.max(ratio)).first()[0] or 1.0
    return staged(weights.withColumn("probability", ratio / highest))


def _drawn(seed: int) -> Column:
    """True with the row's probability; the same id and text always draw the same number."""
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id", F.substring("document.text", 1, 64)), 11) / F.lit(float(1 << 53))
    return number < F.col("probability")


def _with_rates(docs: DataFrame, power: float, topic: Column | None = None,
                targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Each row as ``document``, with its ``topic`` and its cell's ``probability``."""
    topic = text_topic(F.col("text")) if topic is None else topic
    rates = small_enough(sampling_rates(docs, topic, power, targets).select(F.struct(*MARGINS).alias("cell"), "probability"))
    cell = F.struct("source", "lang", topic.alias("topic"))
    marked = docs.select(F.struct(*columns_of(docs)).alias("document"), cell.alias("own"))
    same = F.lit(True)
    for margin in MARGINS:
        same = same & F.col(f"own.{margin}").eqNullSafe(F.col(f"cell.{margin}"))
    return marked.join(rates, same).select("document", F.col("own.topic").alias("topic"), "probability")


def mix_sources(docs: DataFrame, power: float = FLATTENING, seed: int = SEED, topic: Column | None = None,
                targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """A sample of ``docs``, with the same columns, whose tokens follow the targets of all three margins.

    ``targets`` names tables of ``value`` and ``target`` by margin: ``source``,
    ``lang`` or ``topic``. Documents of a value without a target are not drawn.
    A margin that it leaves out keeps its shares in the corpus, flattened by
    ``power``. ``topic`` is an expression over the columns of ``docs``, such as
    the column of a classifier; without it, ``text_topic`` decides.

    Null counts as a value of its own in each margin, and a null text as one
    token. Repeated rows are drawn alike.
    """
    if unknown := sorted(set(targets or {}) - set(MARGINS)):
        raise ValueError(f"unknown margins: {', '.join(unknown)}; known are {', '.join(MARGINS)}")
    return _with_rates(docs, power, topic, targets).filter(_drawn(seed)).select("document.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability and draw of every row of the ``documents`` table."""
    rated = _with_rates(read_table(spark, base_dir, "documents"), FLATTENING)
    return rated.select("document.doc_id", "document.source", "document.lang", "topic", token_count(F.col("document.text")).alias("n_tokens"),
                        "probability", _drawn(SEED).alias("kept"))
