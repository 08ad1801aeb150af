"""Shared pieces of the text operators: table access, Arrow batches, word hashes, intervals."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tenderlake.session import ship_package, spread_for_python, work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, for results that several steps read."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffled_once(spark: SparkSession) -> Iterator[None]:
    """Results taken inside leave no shuffle files behind; for large steps that nothing reads again."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


_kept: dict[str, object] = {}


def free_kept(job: str) -> None:
    """Let go of what this worker keeps for another job; workers outlive the stages that they serve."""
    if _kept.get("job") != job:
        _kept.clear()
        _kept["job"] = job


def kept(make: Callable[[], object]) -> object:
    """``make()``, made once in each worker and kept while the worker serves the same job."""
    if "value" not in _kept:
        _kept["value"] = make()
    return _kept["value"]


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of ``df``; it yields one tuple per output row and may use ``kept``."""
    ship_package(df.sparkSession)
    job = uuid.uuid4().hex
    kinds: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept(job)
        for batch in batches:
            columns = list(zip(*rows(batch), strict=True))
            if columns:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, kinds)


def hold_and_stream(held: DataFrame, passing: DataFrame, keys: list[str], answer: Callable[[pa.Table, pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Answer rows of ``passing`` from the rows of ``held`` that have the same ``keys``.

    A task holds the rows of one key at a time while those of ``passing`` stream by in batches, so callers
    keep the held rows of a key few and split keys that many rows pass. Keys are whole numbers, never null;
    the other columns of the two sides differ in name. Keys that nothing is held for give nothing.
    """
    ship_package(held.sparkSession)
    both = held.withColumn("_passing", F.lit(False)).unionByName(passing.withColumn("_passing", F.lit(True)), allowMissingColumns=True)
    inside, outside = ([c for c in df.columns if c not in keys] for df in (held, passing))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pieces, table = None, [], None
        for batch in batches:
            order = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (*keys, "_passing")])
            edges = [0, *(np.flatnonzero((order[:, 1:] != order[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                *at, passes = order[:, start].tolist()
                if at != key:
                    key, pieces, table = at, [], None
                part = batch.slice(start, end - start)
                if not passes:
                    pieces.append(part.select(inside))
                elif pieces:
                    table = table or pa.Table.from_batches(pieces)
                    yield from answer(table, part.select(outside))

    return spread_for_python(both, *keys).sortWithinPartitions(*keys, "_passing").mapInArrow(run, schema)


class WordHashes(dict):
    """64-bit hash per word, remembered while it fits ``most`` entries."""

    def __init__(self, most: int = 200_000) -> None:
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that every bit of the result depends on every bit of ``h``."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive hashes; order matters."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return mixed(out)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint intervals covering the same places; touching ones become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            if end > out[-1][1]:
                out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out
