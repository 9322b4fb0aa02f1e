"""String similarity for header matching and duplicate detection.

The fuzzy ratios rest on the longest common subsequence (LCS), which Spark has
no built-in for. They run in Arrow-batched pandas UDFs over *distinct* text
pairs only, using the bit-parallel LCS of Allison and Dix (1986) on Python
integers, so each pair costs O(len(a) * len(b) / 64) word operations. The
strict score uses only built-in functions.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NON_WORD = re.compile(r"\W", re.ASCII)


def _char_masks(a: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks = _char_masks(b)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def _prefix_lcs(s: str, t: str) -> list[int]:
    """LCS(s, t[:j]) for every j in 0..len(t)."""
    out = [0]
    if not s:
        return [0] * (len(t) + 1)
    masks = _char_masks(s)
    full = (1 << len(s)) - 1
    v = full
    for ch in t:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
        out.append(len(s) - v.bit_count())
    return out


def _round_ratio(common: int, total: int) -> int:
    """round-half-even(200 * common / total), computed exactly in integers."""
    q, r = divmod(200 * common, total)
    if 2 * r > total or (2 * r == total and q % 2 == 1):
        q += 1
    return q


def ratio(a: str, b: str) -> int:
    """0-100 similarity: 200 * LCS / (len a + len b); 100 if equal, 0 if one is empty."""
    if a == b:
        return 100
    if not a or not b:
        return 0
    return _round_ratio(lcs_length(a, b), len(a) + len(b))


def token_sort_ratio(a: str, b: str) -> int:
    """ratio of the texts with non-word characters as spaces and words sorted."""
    return ratio(" ".join(sorted(_NON_WORD.sub(" ", a).split())),
                 " ".join(sorted(_NON_WORD.sub(" ", b).split())))


def partial_ratio(a: str, b: str) -> int:
    """Best ratio of the shorter text against every window of the longer one.

    The shorter text ``s`` (the left one on equal lengths) is compared with
    ``t[o:o + len(s)]`` for every offset ``o`` of the longer text ``t``, windows
    being cut at its end. Windows are visited in order of an exact upper bound,
    min(LCS(s, t[:o + len s]), LCS(s, t[o:])), and the scan stops once no
    remaining window can beat the best ratio found.
    """
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    ls, lt = len(s), len(t)
    if lt == 0:
        return 100
    if ls == 0:
        return 100
    if s in t:
        return 100
    prefix = _prefix_lcs(s, t)
    suffix_rev = _prefix_lcs(s[::-1], t[::-1])
    bounds = []
    for o in range(lt):
        end = min(o + ls, lt)
        bound = min(prefix[end], suffix_rev[lt - o], end - o)
        bounds.append((_round_ratio(bound, ls + end - o), o))
    bounds.sort(key=lambda x: (-x[0], x[1]))
    best = 0
    for upper, o in bounds:
        if upper <= best:
            break
        best = max(best, ratio(s, t[o:o + ls]))
        if best == 100:
            break
    return best


def fuzzy_parts(a: str, b: str) -> tuple[int, int, int]:
    """(token_sort, partial, ratio) of two match keys."""
    return token_sort_ratio(a, b), partial_ratio(a, b), ratio(a, b)


@F.pandas_udf(T.StructType([T.StructField("token_sort", T.IntegerType()),
                             T.StructField("partial", T.IntegerType()),
                             T.StructField("plain", T.IntegerType())]))
def fuzzy_parts_udf(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    rows = [fuzzy_parts(x or "", y or "") for x, y in zip(left, right)]
    return pd.DataFrame(rows, columns=["token_sort", "partial", "plain"], dtype="int32")


def similar(a: str, b: str, threshold: float) -> bool:
    """Whether the fuzzy similarity of two match keys reaches ``threshold``.

    The partial ratio costs most, so it is left out where even 100 would not do.
    """
    whole = ratio(a, b)
    if (0.4 * 100 + 0.4 * 100 + 0.2 * whole) / 100 < threshold:
        return False
    tokens = token_sort_ratio(a, b)
    if (0.4 * tokens + 0.4 * 100 + 0.2 * whole) / 100 < threshold:
        return False
    return (0.4 * tokens + 0.4 * partial_ratio(a, b) + 0.2 * whole) / 100 >= threshold


def similar_udf(threshold: float):
    """``similar`` as a boolean column function."""
    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similar(x, y, threshold) for x, y in zip(left, right)], dtype="bool")
    return check


def is_word_character(char: str) -> bool:
    return not _NON_WORD.match(char)


def fuzzy_points(a: str, b: str, least: int = 0) -> int | None:
    """The fuzzy similarity times 500, a whole number, or None if that is below ``least``.

    The partial ratio costs most and comes last. Where a part is not known yet,
    its upper bound decides whether the rest is worth computing.
    """
    if a == b:
        return 500
    if not a or not b:
        return fuzzy_total(*fuzzy_parts(a, b), least)
    common, shorter = lcs_length(a, b), min(len(a), len(b))
    whole = _round_ratio(common, len(a) + len(b))
    # A window that matches ``common`` characters has at least as many.
    partial = _round_ratio(common, shorter + common) if common else 0
    if 200 + 2 * partial + whole < least:
        return None
    tokens = token_sort_ratio(a, b)
    if 2 * tokens + 2 * partial + whole < least:
        return None
    return fuzzy_total(tokens, partial_ratio(a, b), whole, least)


def fuzzy_total(tokens: int, partial: int, whole: int, least: int) -> int | None:
    points = 2 * tokens + 2 * partial + whole
    return points if points >= least else None


def fuzzy_points_udf(least: int):
    """``fuzzy_points`` as an integer column function, null below ``least``."""
    @F.pandas_udf("int")
    def points(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([fuzzy_points(x, y, least) for x, y in zip(left, right)], dtype="Int32")
    return points


def fuzzy_similarity(parts: Column) -> Column:
    """(0.4 * token_sort + 0.4 * partial + 0.2 * ratio) / 100, in doubles."""
    return (F.lit(0.4) * parts["token_sort"].cast("double") + F.lit(0.4) * parts["partial"].cast("double")
            + F.lit(0.2) * parts["plain"].cast("double")) / F.lit(100.0)


def strict_similarity(x: Column, y: Column) -> Column:
    """0.5 * equal + 0.3 * word jaccard + 0.2 * (1 - levenshtein / max length).

    Words are the space-separated pieces longer than two characters; two empty
    word sets give jaccard 1, one empty set 0. Two empty texts score 1.
    """
    def words(c):
        return F.array_distinct(F.filter(F.split(c, " "), lambda w: F.length(w) > 2))
    wx, wy = words(x), words(y)
    union = F.size(F.array_union(wx, wy))
    jaccard = (F.when((F.size(wx) == 0) & (F.size(wy) == 0), F.lit(1.0))
               .when((F.size(wx) == 0) | (F.size(wy) == 0), F.lit(0.0))
               .otherwise(F.size(F.array_intersect(wx, wy)).cast("double") / union.cast("double")))
    longest = F.greatest(F.length(x), F.length(y))
    edit = F.lit(1.0) - F.levenshtein(x, y).cast("double") / longest.cast("double")
    score = (F.lit(0.5) * (x == y).cast("double") + F.lit(0.3) * jaccard + F.lit(0.2) * edit)
    return F.when(longest == 0, F.lit(1.0)).otherwise(score)


def lcs_length_expr(a: Column, b: Column) -> Column:
    """LCS length of two short texts as a JVM-side expression (dynamic programming by rows).

    Meant for short texts such as column headers: cost is len(a) * len(b).
    """
    la, lb = F.length(a), F.length(b)

    def row(prev, ca):
        return F.aggregate(
            F.sequence(F.lit(1), lb), F.array(F.lit(0)),
            lambda cur, j: F.concat(cur, F.array(
                F.when(ca == F.substring(b, j, 1), F.element_at(prev, j) + 1)
                .otherwise(F.greatest(F.element_at(cur, j), F.element_at(prev, j + 1))))))

    table = F.aggregate(F.split(a, ""), F.array_repeat(F.lit(0), lb + 1), row)
    return F.when((la == 0) | (lb == 0), F.lit(0)).otherwise(F.element_at(table, lb + 1))


def ratio_from_lcs(lcs: Column, a: Column, b: Column) -> Column:
    """ratio() from a known LCS length of ``a`` and ``b``, with exact round-half-even."""
    total = F.length(a) + F.length(b)
    num = F.lit(200) * lcs
    q = ((num - F.pmod(num, total)) / total).cast("int")
    r = num - q * total
    rounded = q + F.when((F.lit(2) * r > total) | ((F.lit(2) * r == total) & (F.pmod(q, F.lit(2)) == 1)),
                         F.lit(1)).otherwise(F.lit(0))
    return (F.when(a == b, F.lit(100))
            .when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0))
            .otherwise(rounded)).cast("int")


def ratio_expr(a: Column, b: Column) -> Column:
    """ratio() as one JVM-side expression.

    The LCS appears several times in it; where many rows are scored, use
    ``with_ratio`` instead, which computes the LCS once per row.
    """
    return ratio_from_lcs(lcs_length_expr(a, b), a, b)


def with_ratio(df: DataFrame, a: str, b: str, out: str = "ratio") -> DataFrame:
    """``df`` with column ``out`` = ratio(a, b), the LCS computed once in its own projection."""
    lcs = f"__lcs_{out}"
    return (df.withColumn(lcs, lcs_length_expr(F.col(a), F.col(b)))
            .withColumn(out, ratio_from_lcs(F.col(lcs), F.col(a), F.col(b)))
            .drop(lcs))
