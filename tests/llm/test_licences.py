"""Licence scans: phrases against a plain search, notices with changes, and the automaton against all runs."""

import random
import re

import pytest

from ledgerlens.llm.licence_texts import PHRASES, TEMPLATES
from ledgerlens.llm.licences import licence_notices
from ledgerlens.llm.suffix_automaton import SuffixAutomaton

MIT = next(text for label, text in TEMPLATES if label == "mit" and len(text) > 200)


def test_automaton_gives_matching_statistics():
    draw = random.Random(3)
    for _ in range(40):
        sequences = [[draw.randrange(3) for _ in range(draw.randrange(9))] for _ in range(4)]
        automaton = SuffixAutomaton(sequences)
        stream, state, matched = [draw.randrange(4) for _ in range(40)], 0, 0
        for i, word in enumerate(stream):
            state, matched = automaton.step(state, matched, word)
            runs = [stream[j:i + 1] for j in range(i + 1)] + [[]]
            places = lambda run: {(n, e) for n, s in enumerate(sequences) for e in range(len(run), len(s) + 1) if s[e - len(run):e] == run}
            longest = next(run for run in runs if not run or places(run))
            assert matched == len(longest)
            if longest:
                assert sorted(automaton.ends[state]) == sorted(places(longest))
            assert {n for n, size in automaton.whole[state] if size <= matched} \
                == {n for n, s in enumerate(sequences) if s and stream[max(0, i + 1 - len(s)):i + 1] == s}


def _plain_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, i + len(p.split()), label) for p, label in PHRASES
                              for i in range(len(words)) if words[i:i + len(p.split())] == p.split())


@pytest.fixture(scope="module")
def scanned(spark):
    changed = MIT.replace("free of charge", "gratis").replace("sublicense", "relicense")
    texts = [None, "", "All Rights\nReserved. CC-BY cc by cc by", "general public general public license", changed,
             "word " * 50 + "Licensed under CC BY-NC 4.0.", "released under the Apache license", "x " * 9 + MIT + " y" * 99 + " " + MIT,
             "all rights are reserved", ("cc by " * 400_000) + "all rights reserved"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    return texts, {r["id"]: r for r in licence_notices(docs).collect()}


def test_phrases_equal_a_plain_search(scanned):
    texts, found = scanned
    for i, text in enumerate(texts):
        places = sorted((p["start"], p["stop"], p["label"]) for p in found[i]["phrases"])
        assert (found[i]["n_words"], places) == _plain_phrases(text)


def test_notices_are_found_whole_and_with_changes(scanned):
    _, found = scanned
    labels = lambda i: [n["label"] for n in found[i]["notices"]]
    assert labels(4) == ["mit"] and 0.8 < found[4]["score"] < 1
    assert "cc-by-nc" in labels(5) and found[5]["notices"][0]["start"] == 50
    assert labels(6) == [] and 0 < found[6]["score"] < 0.7
    size = len(re.findall(r"\w+", MIT))
    assert [(n["start"], n["stop"], n["share"]) for n in found[7]["notices"]] == [(9, 9 + size, 1.0), (108 + size, 108 + 2 * size, 1.0)]
    assert labels(8) == labels(0) == [] and found[0]["score"] == 0


def test_empty_table(spark):
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
