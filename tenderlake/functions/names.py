"""Name normalisation for matching, as native column expressions.

normalize_name: lower case, '.' and ',' deleted.
match_key: every character that is not a Unicode letter, digit or '_' becomes one blank (runs are
kept), lower case, blanks trimmed at both ends. The similarity scorers compare these keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0080..U+00FF, deleted from names before the weighted scorers run.
LATIN1_RANGE = "[\\x{80}-\\x{FF}]"
NON_WORD = "[^\\p{L}\\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str) -> Column:
    return F.translate(F.lower(_col(c)), ".,", "")


def drop_latin1(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), LATIN1_RANGE, "")


def match_key(c: Column | str) -> Column:
    return F.trim(F.lower(F.regexp_replace(_col(c), NON_WORD, " ")))


def match_key_ascii(c: Column | str) -> Column:
    """match_key after deleting U+0080..U+00FF first (the weighted scorers' preprocessing)."""
    return match_key(drop_latin1(c))
