"""Licence scans: which licence notices a text holds, whole or with changes.

All notices and phrases go into one suffix automaton of their words. Each text
streams through it, which gives the longest run of notice words that ends at each
place. Long runs that follow each other in the same order as in one notice are
chained, so a notice is still found when names, years or some words in it differ.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.licence_texts import PHRASES, TEMPLATES
from ledgerlens.llm.suffix_automaton import SuffixAutomaton
from ledgerlens.llm.terms import Piece, pieces
from ledgerlens.llm.words import Texts, span_hashes, texts_of
from ledgerlens.session import ship_package
from ledgerlens.tables import read_table

#: Runs of fewer words are too common to count towards a notice.
LEAST_RUN = 3
#: Words between two runs of one notice at most.
WIDEST_GAP = 30
#: Share of a notice's words that must be there.
LEAST_SHARE = 0.7

_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("share", pa.float64())]))
SCHEMA = ("n_words long, phrases array<struct<label: string, start: long, stop: long>>, "
          "notices array<struct<label: string, start: long, stop: long, share: double>>, score double")


def word_hashes(piece: Piece) -> np.ndarray:
    return span_hashes(piece.data, piece.words.start, piece.words.end)


class NoticeIndex:
    """The automaton of some phrases and notices, and the numbers of their words."""

    def __init__(self, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]]):
        texts = [text for text, _ in phrases] + [text for _, text in templates]
        self.labels = [label for _, label in phrases] + [label for label, _ in templates]
        self.n_phrases = len(phrases)
        raw = [text.encode() for text in texts]
        whole = Texts(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        hashes = [h for piece in pieces(whole) for h in np.split(word_hashes(piece), piece.words.first[1:-1])]
        self.known = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        sequences = [np.searchsorted(self.known, h).tolist() for h in hashes]
        self.lengths = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)
        self.named = [[(n, size) for n, size in whole if n < self.n_phrases] for whole in self.automaton.whole]

    def numbers(self, piece: Piece) -> np.ndarray:
        """The number of each word of a piece, or -1 for a word that no notice has."""
        hashes = word_hashes(piece)
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)


class TextScan:
    """Phrases and notices of one text, found while its words stream by."""

    def __init__(self, index: NoticeIndex):
        self.index = index
        self.state = self.matched = 0
        self.next_word = 0
        # Number and first word of each phrase, one after the other.
        self.phrases = array("q")
        self.notices: list[tuple[str, int, int, float]] = []
        self.score = 0.0
        # For each notice, chains as [text start, text stop, stop in the notice, words covered, followed by another run].
        self.chains: dict[int, list[list[int]]] = defaultdict(list)

    def read(self, places: list[int], words: list[int]) -> None:
        """Go on with known ``words`` at ascending ``places``; other words lie between places that aren't neighbours."""
        step, named = self.index.automaton.step, self.index.named
        state, matched, expected = self.state, self.matched, self.next_word
        for place, word in zip(places, words):
            if place != expected:
                self._run_ended(state, matched, expected)
                state = matched = 0
            after, length = step(state, matched, word)
            if length <= matched:
                self._run_ended(state, matched, place)
            state, matched, expected = after, length, place + 1
            for number, size in named[state]:
                if size <= matched:
                    self.phrases.extend((number, expected - size))
        self.state, self.matched, self.next_word = state, matched, expected

    def _run_ended(self, state: int, matched: int, stop: int) -> None:
        """Chain a run of ``matched`` words, which ends before word ``stop``, in every notice that has it."""
        if matched < LEAST_RUN:
            return
        for number, notice_stop in self.index.automaton.ends[state]:
            if number < self.index.n_phrases:
                continue
            chains = self.chains[number]
            if chains and stop - matched - chains[-1][1] > WIDEST_GAP:
                self._report(number)
                chains = self.chains[number]
            best, covered = None, matched
            for chain in chains:
                added = min(matched, stop - chain[1], notice_stop - chain[2])
                if added > 0 and stop - matched - chain[1] <= WIDEST_GAP and chain[3] + added > covered:
                    best, covered = chain, chain[3] + added
            if best:
                best[4] = 1
            chains.append([best[0] if best else stop - matched, stop, notice_stop, covered, 0])
            if len(chains) > 4 * WIDEST_GAP:
                self._report(number, stop - matched - WIDEST_GAP)

    def _report(self, number: int, before: int | None = None) -> None:
        """Settle the chains of a notice, or only those that stop before a word: the best of overlapping ones stay."""
        chains = self.chains.pop(number)
        if before is not None:
            self.chains[number] = [chain for chain in chains if chain[1] >= before]
            chains = [chain for chain in chains if chain[1] < before]
        label, size = self.index.labels[number], self.index.lengths[number]
        for start, stop, _, covered, followed in chains:
            share = covered / size
            self.score = max(self.score, share)
            if followed or share < LEAST_SHARE:
                continue
            last = self.notices[-1] if self.notices else None
            if last and last[0] == label and start < last[2]:
                if share > last[3]:
                    self.notices[-1] = (label, start, stop, share)
            else:
                self.notices.append((label, start, stop, share))

    def end(self) -> None:
        self._run_ended(self.state, self.matched, self.next_word)
        for number in list(self.chains):
            self._report(number)
        self.notices.sort(key=lambda notice: (notice[1], notice[2], notice[0]))
        if self.phrases:
            self.score = 1.0


def _phrase_lists(scans: list[TextScan], index: NoticeIndex) -> pa.Array:
    found = np.concatenate([np.frombuffer(scan.phrases, np.int64).reshape(-1, 2) for scan in scans])
    offsets = np.cumsum([0, *(len(scan.phrases) // 2 for scan in scans)])
    number, start = found[:, 0], found[:, 1]
    labels = pa.array(index.labels, pa.string()).take(pa.array(number))
    places = pa.StructArray.from_arrays([labels, pa.array(start), pa.array(start + np.array(index.lengths, np.int64)[number])],
                                        names=["label", "start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), places)


def _scan_batches(index: NoticeIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(len(batch), dtype=np.int64)
            scans: dict[int, TextScan] = {}
            for piece in pieces(texts_of(batch.column("text"))):
                numbers = index.numbers(piece)
                at = np.flatnonzero(numbers >= 0)
                ends = np.searchsorted(at, piece.words.first)
                first = piece.words.first
                for i in np.flatnonzero(np.diff(ends)):
                    row = piece.row + int(i)
                    own = at[ends[i]:ends[i + 1]]
                    scan = scans.setdefault(row, TextScan(index))
                    scan.read((own - first[i] + n_words[row]).tolist(), numbers[own].tolist())
                n_words[piece.row:piece.row + len(first) - 1] += np.diff(first)
            for scan in scans.values():
                scan.end()
            none = TextScan(index)
            found = [scans.get(row, none) for row in range(len(batch))]
            if not found:
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words), _phrase_lists(found, index),
                 pa.array([[dict(zip(("label", "start", "stop", "share"), n)) for n in scan.notices] for scan in found], _SPANS),
                 pa.array([min(scan.score, 1.0) for scan in found])], names=["id", "n_words", "phrases", "notices", "score"])
    return run


def licence_notices(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES,
                    templates=TEMPLATES) -> DataFrame:
    """(id, n_words, phrases, notices, score) of every row of ``docs``.

    ``phrases`` lists every place of a phrase, ``notices`` the places of notices
    of which ``LEAST_SHARE`` or more is there; places count words from 0, the stop
    excluded. ``score`` is the largest share found of any notice, 1 where a phrase
    stands. A null or empty text has no words, no places and score 0. Rows are
    independent, so repeated ones get equal results; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan_batches(NoticeIndex(phrases, templates)), f"id {id_type}, {SCHEMA}")


def licences_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of the ``documents`` table, one row per document with its labels."""
    found = licence_notices(read_table(spark, base_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    by_phrase = F.transform("phrases", lambda p: p["label"])
    by_notice = F.transform("notices", lambda n: n["label"])

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(by_phrase).alias("base_labels"), listed(F.concat(by_phrase, by_notice)).alias("labels"),
                        "score", "notices")
