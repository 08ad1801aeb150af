"""Name similarity scorers (0..100) and their Arrow-batched UDFs.

ratio(a, b): 100 if a == b, 0 if either is empty, else round-half-even(100 * 2M / (len a + len b)),
M = characters matched by repeatedly taking the longest common block (earliest in a, then in b)
and recursing left and right of it. It is not symmetric: a is the query. The other scorers build
on it: partial (best window of the longer name aligned at each matching block), token_sort (words
sorted), token_set (shared and differing word sets), and the weighted best-of scorer that ranks
review candidates. ``ratio_if_reachable`` skips the full score when difflib's cheap upper bounds
already rule a pair out.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LATIN1 = re.compile("[\u0080-\u00ff]")


def _matcher(a: str, b: str) -> SequenceMatcher:
    return SequenceMatcher(None, a, b, autojunk=False)


def ratio_raw(a: str, b: str) -> float:
    return _matcher(a, b).ratio()


def ratio(a: str | None, b: str | None) -> int:
    if a is None or b is None:
        return 0
    if a == b:
        return 100
    if not a or not b:
        return 0
    return int(round(100 * ratio_raw(a, b)))


def partial_ratio(a: str | None, b: str | None) -> int:
    if a is None or b is None:
        return 0
    if a == b:
        return 100
    if not a or not b:
        return 0
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    best = 0.0
    for i, j, _ in _matcher(shorter, longer).get_matching_blocks():
        start = max(0, j - i)
        r = ratio_raw(shorter, longer[start:start + len(shorter)])
        if r > 0.995:
            return 100
        best = max(best, r)
    return int(round(100 * best))


def preprocess(s: str | None) -> str:
    """Scorer preprocessing: drop U+0080..U+00FF, non-word characters to blanks, lower, trim."""
    if s is None:
        return ""
    s = _LATIN1.sub("", s)
    s = "".join(ch if (ch.isalnum() or ch == "_") else " " for ch in s)
    return s.lower().strip()


def _sorted_tokens(s: str) -> str:
    return " ".join(sorted(s.split())).strip()


def token_sort_ratio(a: str, b: str, partial: bool = False) -> int:
    scorer = partial_ratio if partial else ratio
    return scorer(_sorted_tokens(a), _sorted_tokens(b))


def token_set_ratio(a: str, b: str, partial: bool = False) -> int:
    if not a or not b:
        return 0
    ta, tb = set(a.split()), set(b.split())
    common = " ".join(sorted(ta & tb))
    x = (common + " " + " ".join(sorted(ta - tb))).strip()
    y = (common + " " + " ".join(sorted(tb - ta))).strip()
    common = common.strip()
    scorer = partial_ratio if partial else ratio
    return max(scorer(common, x), scorer(common, y), scorer(x, y))


def weighted_ratio(a: str, b: str) -> int:
    """Best-of scorer over already preprocessed names."""
    if not a or not b:
        return 0
    base = ratio(a, b)
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        return int(round(max(base, token_sort_ratio(a, b) * 0.95, token_set_ratio(a, b) * 0.95)))
    scale = 0.6 if length_ratio > 8 else 0.9
    return int(round(max(base, partial_ratio(a, b) * scale,
                         token_sort_ratio(a, b, partial=True) * 0.95 * scale,
                         token_set_ratio(a, b, partial=True) * 0.95 * scale)))


SCORERS = {
    "ratio": ratio,
    "partial_ratio": lambda a, b: partial_ratio(preprocess(a), preprocess(b)),
    "token_sort_ratio": lambda a, b: token_sort_ratio(preprocess(a), preprocess(b)),
    "token_set_ratio": lambda a, b: token_set_ratio(preprocess(a), preprocess(b)),
    "weighted_ratio": lambda a, b: weighted_ratio(preprocess(a), preprocess(b)),
}


def _udf(fn):
    @F.pandas_udf(T.IntegerType())
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fn(x, y) for x, y in zip(a, b)], dtype="int32")
    # Non-deterministic only to the optimizer: a filter on the score then never copies the scorer
    # into a second evaluation.
    return score.asNondeterministic()


# All but the plain ratio expect names that are already preprocessed.
ratio_udf = _udf(ratio)
partial_ratio_udf = _udf(partial_ratio)
token_sort_ratio_udf = _udf(token_sort_ratio)
token_set_ratio_udf = _udf(token_set_ratio)
weighted_ratio_udf = _udf(weighted_ratio)
