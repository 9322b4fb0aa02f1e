"""Benchmark decontamination by pigeonhole edit matching.

A test item may differ from a passage by a number of single-character edits set
by its length. It is cut into one more piece than that number, so at least one
piece stands unchanged in any such passage. One automaton finds the pieces of
all items in a document at once, and Myers' bit-parallel edit distance checks
the passage around each find.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_package, small_enough, staged
from ledgerlens.tables import columns_of, read_table

EDITS_PER_CHAR = 0.06
#: A shorter item proves nothing about a document that holds it. Bytes count, since a word of some scripts is one character.
LEAST_BYTES = 25
BLOCK_CHARS = 20_000_000
MATCH_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, edits long"


def normalize(text: str | None) -> str:
    """Lower case, with one space for each run of white space and none at the ends."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(offset, text) of ``edits`` + 1 pieces of nearly equal length that make up the item."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def character_masks(item: str) -> dict[str, int]:
    """For each character, the bits of its places in the item."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


def best_match(item: str, masks: dict[str, int], text: str, most: int) -> tuple[int, int] | None:
    """(edits, end) of the substring of ``text`` nearest to the item, if within ``most`` edits.

    ``masks`` are the item's ``character_masks``. Myers'
    algorithm keeps one column of the edit matrix as bits of two integers.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits, best = full, 0, len(item), None
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(horizontal | plus)), plus & horizontal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if edits <= most and (best is None or edits < best[0]):
            best = edits, end
    return best


def match_length(item: str, text: str, most: int) -> int:
    """Length of the passage at the end of ``text`` that the item matches: the same search, read backwards."""
    back = item[::-1]
    found = best_match(back, character_masks(back), text[::-1], most)
    return found[1] if found else len(text)


class ItemIndex:
    """The pieces of a block of test items, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], edits_per_char: float):
        self.items = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            most = int(len(text) * edits_per_char)
            masks = character_masks(text)
            for offset, piece in pieces(text, most):
                places.setdefault(piece, []).append((len(self.items), offset))
            self.items.append((item_id, text, masks, most))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of the nearest passage of each item found in a normalized text."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (length, found) in self.automaton.iter(text):
            for at, offset in found:
                item_id, item, masks, most = self.items[at]
                start = last + 1 - length - offset
                if at in best and best[at][0] == 0 or (at, start) in tried:
                    continue
                tried.add((at, start))
                if start >= 0 and text.startswith(item, start):
                    best[at] = 0, start, start + len(item)
                    continue
                lo = max(0, start - most)
                if near := best_match(item, masks, text[lo:start + len(item) + most], most):
                    edits, end = near[0], lo + near[1]
                    if at not in best or edits < best[at][0]:
                        best[at] = edits, end - match_length(item, text[lo:end], most), end
        for at, (edits, start, end) in best.items():
            yield self.items[at][0], start, end, edits


def _search(items: list[tuple[int, str]], edits_per_char: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, edits_per_char)
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = normalize(value.as_py())
                for item_id, start, end, edits in index.matches(text):
                    rows.append((doc_id, item_id, text.count(" ", 0, start), text.count(" ", start, end) + 1, edits))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)],
                                             names=["doc_id", "item_id", "first_word", "n_words", "edits"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits_per_char: float = EDITS_PER_CHAR) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits): the best passage for each test item found in a document.

    Case and white space are ignored. ``first_word`` counts the white-space
    separated words before the passage. Items go to the tasks in blocks of about
    ``BLOCK_CHARS`` characters, one pass over the documents each, and each pass is
    written before the next begins. A null or blank text matches nothing. Repeated
    documents match alike; of repeated items the smallest id is reported.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = staged(benchmark.filter(F.col("text").rlike(r"\S"))
                   .groupBy("text").agg(F.min("item_id").cast("long").alias("item_id")))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        known = {normalize(text): item_id for item_id, text in sorted(rows, key=lambda r: -(r[0] or 0)) if normalize(text)}
        found = found.union(staged(texts.mapInArrow(_search([(i, t) for t, i in known.items()], edits_per_char), MATCH_SCHEMA)))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits_per_char: float = EDITS_PER_CHAR) -> DataFrame:
    """``docs`` without the documents in which a test item of ``LEAST_BYTES`` or more was found; rows without id stay."""
    telling = benchmark.filter(F.octet_length(F.trim("text")) >= LEAST_BYTES)
    found = staged(benchmark_matches(docs, telling, edits_per_char).select("doc_id").filter("doc_id is not null").distinct())
    return docs.join(small_enough(found), "doc_id", "left_anti").select(*columns_of(docs))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table found in the whole ``documents`` table."""
    return benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
