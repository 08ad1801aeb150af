"""Scorers on hand-checked pairs and their laws."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.functions import similarity as s


def test_ratio_rules():
    assert s.ratio("abc", "abc") == 100
    assert s.ratio("", "") == 100
    assert s.ratio("", "abc") == 0
    assert s.ratio("abcd", "abce") == 75
    # Not symmetric: the first argument is the query.
    assert s.ratio("tide", "diet") == 25 and s.ratio("diet", "tide") == 50


def test_half_even_rounding():
    # 2*M/(la+lb) = 2*1/8 = 0.25 -> 25; 0.125 * 100 = 12.5 rounds to 12 (half to even).
    assert s.ratio("abcdefgh", "axxxxxxx") == 12


def test_partial_ratio_contained():
    assert s.partial_ratio("labs", "kestrel vantage labs") == 100
    assert s.partial_ratio("abcd", "xxxbcdeee") == 75


def test_token_forms_ignore_order_and_repeats():
    assert s.token_sort_ratio("b a", "a b") == 100
    assert s.token_set_ratio("acme acme tools", "tools acme") == 100
    assert s.SCORERS["token_sort_ratio"]("Zeta, Alpha", "alpha zeta") == 100


def test_preprocess_drops_latin1_and_non_word():
    assert s.preprocess("Café-Bar, Inc.") == "caf bar  inc"


def test_weighted_ratio_branches():
    assert s.weighted_ratio("acme tools", "acme tools") == 100
    # Long against short: partial scaled by 0.9 (ratio of lengths between 1.5 and 8).
    assert s.weighted_ratio("acme", "acme tools inc") == 90
    assert s.weighted_ratio("", "x") == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc d", max_size=12), st.text(alphabet="abc d", max_size=12))
def test_bag_bound_never_below_ratio(a, b):
    common = sum(min(a.count(c), b.count(c)) for c in set(a))
    if a and b and a != b:
        assert 200 * common / (len(a) + len(b)) >= 100 * s.ratio_raw(a, b) - 1e-9


def test_scorer_queries_equal_the_python_scorers(spark, odd_dir):
    from tenderlake.plans import matching
    from tenderlake.sources.tables import load

    pairs = {r["entry_id"]: (r["firm"], r["company"])
             for r in load(spark, odd_dir, "name_overrides").collect() if r["company"] is not None}
    for job, name in [(matching.similarity_partial, "partial_ratio"), (matching.similarity_token_sort, "token_sort_ratio"),
                      (matching.similarity_token_set, "token_set_ratio"), (matching.similarity_weighted, "weighted_ratio")]:
        got = {r["entry_id"]: r["score"] for r in job(spark, odd_dir).collect()}
        assert got == {i: s.SCORERS[name](a, b) for i, (a, b) in pairs.items()}, name
