"""The exact LCS-based scores: known values, and a naive dynamic program
as a second implementation."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pubsentry.functions import fuzzy, nearest

T = "universitas islam negeri tirta kencana"


def naive_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def naive_ratio(a: str, b: str) -> float:
    if not a and not b:
        return 100.0
    return 200.0 * naive_lcs(a, b) / (len(a) + len(b))


def naive_partial(a: str, b: str) -> float:
    if not a and not b:
        return 100.0
    if not a or not b:
        return 0.0
    best = 0.0
    pairs = [(a, b)] if len(a) < len(b) else [(b, a)] if len(b) < len(a) else [(a, b), (b, a)]
    for s, l in pairs:
        m, n = len(s), len(l)
        windows = [l[i : i + m] for i in range(n - m + 1)]
        windows += [l[:k] for k in range(1, m)] + [l[n - k :] for k in range(1, m)]
        for w in windows:
            best = max(best, naive_ratio(s, w))
    return best


@pytest.mark.parametrize(
    "scorer,a,b,value",
    [
        ("token_sort", T, "tirta kencana universitas islam negeri", 100.0),
        ("token_sort", T, T + " yogyakarta", 87.36),
        ("token_sort", T, "universitas islam negeri laut selatan", 77.33),
        ("token_sort", "abc", "abcde", 75.0),
        ("token_sort", T, "dosen fakultas sains dan teknologi " + T, 68.47),
        ("token_sort", T, "uin tirta kencana", 58.18),
        ("token_sort", T, "", 0.0),
        ("token_set", "andi budi", "budi andi", 100.0),
        ("token_set", "andi budi", "budi", 100.0),
        ("token_set", "andi budi", "dr. andi budi", 100.0),
        ("token_set", "andi budi", "andi rudi", 88.89),
        ("token_set", "andi budi", "a budi", 80.0),
        ("token_set", "andi budi", "a. budi", 75.0),
        ("token_set", "andi budi", "john smith", 31.58),
        ("token_set", "", "", 0.0),
        ("partial", T, "jurnal " + T, 100.0),
        ("partial", T, "islam", 100.0),
        ("partial", T, "jurnal tirta kencana", 83.33),
        ("partial", T, "tita", 75.0),
        ("partial", T, "nature", 50.0),
        ("partial", T, "", 0.0),
    ],
)
def test_known_values(scorer, a, b, value):
    assert getattr(fuzzy, scorer)(a, b) == pytest.approx(value, abs=0.005)


def test_threshold_values_are_exact():
    # Values on a threshold must compare exactly, not after rounding.
    assert fuzzy.token_set("andi budi", "a budi") >= 80
    assert fuzzy.token_sort("abc", "abcde") >= 75
    assert not fuzzy.partial(T, "tita") > 75


text = st.text(alphabet=st.sampled_from("ab c.é "), max_size=14)


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_ratio_matches_naive(a, b):
    assert fuzzy.ratio(a, b) == pytest.approx(naive_ratio(a, b))
    assert fuzzy.ratio(a, b) == pytest.approx(fuzzy.ratio(b, a))
    assert 0.0 <= fuzzy.ratio(a, b) <= 100.0


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_partial_matches_naive(a, b):
    assert fuzzy.partial(a, b) == pytest.approx(naive_partial(a, b))


@settings(max_examples=200, deadline=None)
@given(text, text)
def test_token_scores_bounds(a, b):
    for f in (fuzzy.token_sort, fuzzy.token_set):
        v = f(a, b)
        assert 0.0 <= v <= 100.0
        assert v == pytest.approx(f(b, a))


def test_long_strings_beyond_machine_words():
    a = "x" * 150 + "y"
    b = "x" * 140 + "y"
    assert fuzzy.lcs_length(a, b) == naive_lcs(a, b) == 141


names = st.text(alphabet=st.sampled_from("abcé  "), max_size=9)


@settings(max_examples=300, deadline=None)
@given(st.lists(names, max_size=40), names, st.sampled_from(["token_sort", "partial"]), st.sampled_from([-1.0, 75.0]))
def test_search_finds_what_scoring_all_targets_finds(targets, value, scorer, above):
    scores = sorted((-getattr(fuzzy, scorer)(t, value), t) for t in set(targets))
    expected = (-scores[0][0], scores[0][1]) if scores and -scores[0][0] > above else (0.0, None)
    assert nearest.Targets([(t, t) for t in targets], scorer).best(value, above) == expected
