"""Importance resampling against a plain version, and CRC-32 against zlib."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from ledgerlens.llm import importance, terms
from ledgerlens.llm.crc import BLOCK, crc32_of_spans
from ledgerlens.llm.words import Texts

DOCS = [(1, "The cat sat on the mat. " * 9), (2, None), (3, ""), (4, "the exam asks: which planet is largest? " * 6),
        (5, "Üben macht den Meister, 24 Übungen am Tag" + " und noch eine" * 10), (6, "x" * 3000 + " which planet " + "planet " * 30),
        (7, "the exam asks: which planet is largest? " * 6), (8, "--- ... !!!"), (9, "nineteen words " * 9 + "here")]
TARGET = [("Which planet is largest?",), ("Which metal is liquid?",), (None,)]


def test_crc32_of_spans_equals_zlib():
    data = np.frombuffer(np.random.default_rng(1).bytes(5000), np.uint8)
    cuts = [0, 1, 5, 5 + BLOCK, 6 + 2 * BLOCK, 7 + 5 * BLOCK, 4000, 4001]
    start, end = np.array(cuts[:-1]), np.array(cuts[1:])
    assert crc32_of_spans(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
    assert len(crc32_of_spans(data, start[:0], end[:0])) == 0


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, longest, buckets, percent, least_words):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [d[1] for d in docs]), (t, [x[0] for x in target])):
        for text in texts:
            for f in _features(text, longest)[1]:
                counts[bucket(f)] += 1
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets))))
    rows = {}
    for doc_id, text in docs:
        n, features = _features(text, longest)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((-r[3], d) for d, r in rows.items() if r[0] >= least_words)
    for rank, (_, d) in enumerate(able[:percent * len(able) // 100], 1):
        rows[d][4] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, monkeypatch, longest):
    docs = spark.createDataFrame([(*d, "n", 1) for d in DOCS], "doc_id long, text string, n_words string, rank int")
    target = spark.createDataFrame(TARGET, "text string")
    weights = importance.importance_weights(docs, target, longest=longest, buckets=500)
    drawn = importance.draw_documents(weights, percent=60, least_words=19)
    assert {r["id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in drawn.collect()} \
        == _expected(DOCS, TARGET, longest, 500, 60, 19)


def test_empty_tables_draw_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_documents(importance.importance_weights(none, none)).count() == 0


@pytest.mark.parametrize("overlap", [0, 2])
def test_pieces_of_a_long_text_hold_every_term_once(overlap):
    text = b"Ab, c " + b"d" * 100 + b" e-f g7 h i " * 20
    texts = Texts(np.frombuffer(b"one two" + text + b"last", np.uint8), np.array([0, 7, 7 + len(text), 11 + len(text)]))
    found = {0: [], 1: [], 2: []}
    for piece in terms.pieces(texts, overlap, size=16):
        for i in range(len(piece.words.first) - 1):
            own = range(piece.words.first[i] + (piece.seen if i == 0 else 0), piece.words.first[i + 1])
            found[piece.row + i] += [piece.data[piece.words.start[w]:piece.words.end[w]].tobytes() for w in own]
    assert found == {0: [b"one", b"two"], 1: re.findall(rb"[a-z0-9]+", text.lower()), 2: [b"last"]}
