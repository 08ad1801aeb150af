"""Lines that many documents share are dropped from all of them: menus, licence notes, signatures.

A line is known by the hash of its key: the line in lower case (A-Z) without blanks at its ends. The distinct
hashes of the corpus are dealt to shards of a bounded number of lines. In each shard a minimal perfect hash
gives every line a slot of its own in two compact arrays, one of fingerprints and one of document counts. The
perfect hash is a cascade of bit vectors: a line takes a bit that no other line of the level wants, and the
rest go on to the next level; the rank of its bit is its slot.

Documents probe the arrays with the lines they have. Both come to a shard's task, the arrays first, and a shard
that very many probes go to has several copies, so a line that a third of all documents hold keeps no task
busy alone. Only hits return to the documents.

Hashes have 64 bits, of which a shard adds none: among 10^9 distinct lines two share one with a chance of 3 %.

Rows: each row is a document of its own, also where rows share a doc_id or have none; a null or empty text is
one empty line; columns beyond doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import hold_and_stream, map_batches, mixed, read, stored
from tenderlake.session import ship_package

BLANKS = b" \t\n\v\f\r"
DOCUMENTS, KEY_CHARS = 10, 1
SHARD_LINES = 1 << 18
#: Probes that one copy of a shard answers; more copies are made beyond it.
COPY_PROBES = 1 << 19

SHARD = "shard int, sizes array<long>, bits binary, marks binary, counts binary, width int"


def line_hashes(text: bytes | None, least: int) -> list[int | None]:
    """Per line, the signed hash of its key; None for keys under ``least`` characters."""
    keys = [line.strip(BLANKS) for line in (text or b"").lower().split(b"\n")]
    return [xxhash.xxh3_64_intdigest(k) - (1 << 63) if len(k) >= least and (len(k) >= 4 * least or len(k.decode(errors="replace")) >= least) else None for k in keys]


def distinct_lines(docs: DataFrame, least: int) -> DataFrame:
    """(doc, line) for each distinct line of each row of ``docs`` (doc, text)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({*line_hashes(text, least)} - {None}) for text in batch.column("text").to_pylist()]
            owners = np.repeat(batch.column("doc").to_numpy(), list(map(len, found)))
            yield pa.record_batch([pa.array(owners), pa.array(np.fromiter((h for hs in found for h in hs), np.int64, len(owners)))], names=["doc", "line"])

    return docs.mapInArrow(run, "doc long, line long")


def slots_wanted(lines: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(lines + seed) % np.uint64(size)).astype(np.int64)


class LineIndex:
    """Document counts of distinct lines behind a minimal perfect hash."""

    def __init__(self, sizes: list[int], bits: bytes, marks: bytes, counts: bytes, width: int) -> None:
        self.sizes, self.words = sizes, np.frombuffer(bits, "<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.marks, self.counts = np.frombuffer(marks, "<u4"), np.frombuffer(counts, f"<u{width}")

    @classmethod
    def build(cls, lines: np.ndarray, counts: np.ndarray) -> LineIndex:
        left, sizes, vectors = lines, [], []
        while len(left):
            size = -(-len(left) // 64) * 64
            wanted = slots_wanted(left, len(sizes), size)
            alone = np.bincount(wanted, minlength=size) == 1
            vectors.append(np.packbits(alone, bitorder="little"))
            sizes.append(size)
            left = left[~alone[wanted]]
        width = np.min_scalar_type(int(counts.max(initial=0))).itemsize
        made = cls(sizes, b"".join(v.tobytes() for v in vectors), b"", b"", width)
        order = np.argsort(made.slots(lines))
        made.marks, made.counts = cls.fingerprints(lines[order]), counts[order].astype(f"<u{width}")
        return made

    @staticmethod
    def fingerprints(lines: np.ndarray) -> np.ndarray:
        return (lines >> np.uint64(32)).astype("<u4")

    def slots(self, lines: np.ndarray) -> np.ndarray:
        """The slot of each line; any slot, or -1, for lines that are not in the index."""
        found, todo, first = np.full(len(lines), -1, np.int64), np.arange(len(lines)), 0
        for level, size in enumerate(self.sizes):
            at = first + slots_wanted(lines[todo], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[todo[hit]] = (self.before[at >> 6] + lower)[hit]
            todo, first = todo[~hit], first + size
        return found

    def documents(self, lines: np.ndarray) -> np.ndarray:
        """In how many documents each line was counted; 0 for lines that are not in the index."""
        if not len(self.marks):
            return np.zeros(len(lines), np.int64)
        at = self.slots(lines)
        return np.where((at >= 0) & (self.marks[at] == self.fingerprints(lines)), self.counts[at].astype(np.int64), 0)


def unsigned(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64).view(np.uint64)


def index_lines(lines: DataFrame, shard_lines: int = SHARD_LINES) -> tuple[DataFrame, int]:
    """The shards of the index over ``lines`` (doc, line), with the probes each will get, and their number."""
    counts = stored(lines.groupBy("line").agg(F.count("*").alias("n")), "line-counts")
    n_shards = max(1, -(-counts.count() // shard_lines))

    def build(table: pa.Table) -> pa.Table:
        counted = table.column("n").to_numpy()
        made = LineIndex.build(unsigned(table.column("line")), counted)
        row = {"shard": table.column("shard")[0].as_py(), "sizes": made.sizes, "bits": made.words.tobytes(), "marks": made.marks.tobytes(),
               "counts": made.counts.tobytes(), "width": made.counts.itemsize, "probes": int(counted.sum())}
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int32()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("marks", pa.binary()),
                                                      ("counts", pa.binary()), ("width", pa.int32()), ("probes", pa.int64())]))

    sharded = counts.withColumn("shard", F.pmod("line", F.lit(n_shards)).cast("int"))
    return stored(sharded.groupBy("shard").applyInArrow(build, f"{SHARD}, probes long"), "line-index"), n_shards


def frequent_lines(lines: DataFrame, documents: int, shard_lines: int = SHARD_LINES, copy_probes: int = COPY_PROBES) -> DataFrame:
    """Those of ``lines`` (doc, line) that stand in at least so many documents."""
    index, n_shards = index_lines(lines, shard_lines)
    copies = index.select("shard", F.ceil(F.col("probes") / copy_probes).cast("int").alias("copies"))
    held = index.drop("probes").join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    probes = lines.withColumn("shard", F.pmod("line", F.lit(n_shards)).cast("int")).join(F.broadcast(copies), "shard")
    probes = probes.withColumn("copy", F.pmod(F.xxhash64("doc"), "copies").cast("int")).drop("copies")

    def answer(shard: pa.Table, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (row,) = shard.to_pylist()
        found = LineIndex(row["sizes"], row["bits"], row["marks"], row["counts"], row["width"]).documents(unsigned(batch.column("line")))
        yield batch.filter(pa.array(found >= documents)).select(["doc", "line"])

    return hold_and_stream(held, probes, ["shard", "copy"], answer, "doc long, line long")


def drop_frequent_lines(docs: DataFrame, documents: int = DOCUMENTS, key_chars: int = KEY_CHARS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_lines, n_dropped, and the ``kept`` text as bytes."""
    text = F.col("text").cast("binary")
    # Rows that share ``doc`` may get each other's frequent lines, which they would lose anyway.
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("doc"))
    lines = stored(distinct_lines(docs, key_chars), "lines")
    hits = frequent_lines(lines, documents).groupBy("doc").agg(F.collect_set("line").alias("frequent"))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, frequent in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "frequent")), strict=True):
            lines = (text or b"").split(b"\n")
            gone = set(frequent or ())
            kept = [line for line, h in zip(lines, line_hashes(text, key_chars), strict=True) if h not in gone] if gone else lines
            yield doc_id, len(lines), len(lines) - len(kept), b"\n".join(kept)

    return map_batches(docs.join(hits, "doc", "left").drop("doc"), rows, "doc_id long, n_lines long, n_dropped long, kept binary")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have."""
    return drop_frequent_lines(read(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
