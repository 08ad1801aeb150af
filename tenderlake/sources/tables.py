"""Readers of the landed tables, always with a declared schema, and the writers of all outputs.

Parquet is the landed format; CSV exports are read the same way with the schema forced, so that
identifiers such as '0001' never turn into numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from tenderlake.schemas import TABLES


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one landed table at ``path`` with ``schema`` (parquet or csv with a header)."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", True).option("multiLine", True).option("escape", '"')
                .option("mode", "PERMISSIVE")
                .option("nullValue", "\0")  # fields without anything are null, quoted empty ones are empty text
                .csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", counts: dict[str, Column] | None = None, split: str | None = None) -> dict[str, int]:
    """Write ``df`` to the new folder ``path`` as parquet, or as csv with a header row; return ``counts``.

    ``counts`` (aggregates by name) are taken from the rows as they are written, so a table is never
    computed only to be counted. With ``split``, each value of that column gets a folder of its own
    (``valid=true``), from the same write. The csv writer keeps leading and trailing blanks (Spark trims
    them by default), because some exported fields, such as the award type, are padded text.
    """
    seen = Observation()
    if counts:
        df = df.observe(seen, *[c.alias(name) for name, c in counts.items()])
    writer = df.write.partitionBy(split) if split else df.write
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return dict(seen.get) if counts else {}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from the folder ``base_dir`` with its declared schema."""
    return read_table(spark, table_path(base_dir, name), TABLES[name])
