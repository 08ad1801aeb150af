"""Missing-value tokens of landed text, turned into SQL nulls.

Inside the engine a missing value is NULL; the tokens below are what tabular exports use for it.
Comparison is exact: no trimming, so ' ' stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing.
MISSING_TOKENS = ["", "N/A", "NA", "n/a", "NULL", "null", "nan", "NaN", "None", "<NA>", "#N/A"]


def missing_to_null(c: Column | str) -> Column:
    """The value of ``c``, or NULL where it is a missing token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(MISSING_TOKENS), F.lit(None)).otherwise(c)


def null_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn missing tokens into NULL in ``cols`` (default: every text column) in one projection."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = set(text_cols if cols is None else cols) & text_cols
    return df.select(*[missing_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])
