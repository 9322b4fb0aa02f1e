from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.similarity import lcs_length, partial_ratio, ratio, token_sort_ratio

ALPHABET = "ab #1c "


def dp_lcs(a: str, b: str) -> int:
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            m[i + 1][j + 1] = m[i][j] + 1 if a[i] == b[j] else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def brute_partial(a: str, b: str) -> int:
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    if not t:
        return 100
    return max(ratio(s, t[o:o + len(s)]) for o in range(len(t)))


@settings(max_examples=400, deadline=None)
@given(st.text(ALPHABET, max_size=14), st.text(ALPHABET, max_size=14))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == dp_lcs(a, b)


@settings(max_examples=400, deadline=None)
@given(st.text(ALPHABET, max_size=12), st.text(ALPHABET, max_size=12))
def test_partial_ratio_matches_every_window(a, b):
    assert partial_ratio(a, b) == brute_partial(a, b)


def test_ratio_rules():
    assert ratio("abc", "abc") == 100
    assert ratio("", "abc") == 0
    assert ratio("", "") == 100
    # 200 * 3 / 8 = 75 exactly; 200 * 1 / 8 = 25
    assert ratio("abcd", "abce") == 75
    # round half to even: 200 * 1 / 16 = 12.5 -> 12
    assert ratio("a" + "x" * 7, "a" + "y" * 7) == 12


def test_token_sort_ignores_word_order_and_punctuation():
    assert token_sort_ratio("store grocery", "grocery-store") == 100


def test_fuzzy_similarity_ranges():
    def sim(a, b):
        from ledgerlens.functions.similarity import fuzzy_parts
        ts, p, r = fuzzy_parts(a, b)
        return (0.4 * ts + 0.4 * p + 0.2 * r) / 100
    assert sim("grocery store purchase", "grocery store purchase") > 0.9
    assert 0.5 < sim("grocery store purchase", "grocery store buy") < 0.9
    assert sim("grocery store", "gas station") < 0.5
