"""Merchant groups against a comparison of all pairs of names."""

import itertools
import random

import pytest

from ledgerlens.functions.similarity import fuzzy_parts, fuzzy_points

WORDS = ["northwind", "marketplace", "blue", "heron", "coffee", "city", "parking", "garage", "la", "palma", "taco", "easton", "#", "sq *", "ach",
         "store", "co", "z", "10/19", "#2", "..", "market", "place"]


def made_up_names(rng, n):
    """Names made up for the test: word salads and variants of them, odd characters and a few long texts."""
    out = {"#", "##", "a", "aa", "aab", "a b", "b a", "-a--b-----c", "abc", "x" * 90, "x" * 100, "ab " * 60, "ab " * 50 + "c"}
    bases = [[rng.choice(WORDS) for _ in range(size)] for size in [1, 2, 3, 4, 5, 3, 4, 2, 3, 25]]
    while len(out) < n:
        words = list(rng.choice(bases)) + [rng.choice(WORDS)] * rng.randrange(3)
        if rng.random() < 0.3:
            rng.shuffle(words)
        name = list(rng.choice([" ", " ", "  ", "-"]).join(words))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            name[rng.randrange(len(name))] = rng.choice("abcxyz #*")
        out.add("".join(name).strip() or "q")
    return sorted(out)


def all_links(names, least):
    return [(a, b) for a, b in itertools.combinations(names, 2)
            if sum(w * p for w, p in zip((2, 2, 1), fuzzy_parts(a, b))) >= least]


def test_points_are_null_only_below_the_least():
    names = made_up_names(random.Random(1), 120)
    linked = set(all_links(names, 400))
    assert {(a, b) for a, b in itertools.combinations(names, 2) if fuzzy_points(a, b, 400) is not None} == linked
