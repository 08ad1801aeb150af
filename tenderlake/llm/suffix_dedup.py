"""Removal of long passages that an earlier document already has, by sorted suffixes.

A byte goes when a string of 50 bytes that covers it also starts in a document with a smaller doc_id.

1. Of the hashes of 24 bytes inside a window of 50, the least one names the window; equal windows have
   equal names, and neighbouring windows mostly share theirs. Names that only one document has are
   dropped, with a bitmap of fixed size: when it fills up, more text than needed goes on, none less.
2. The remaining stretches of text are dealt out by name and read in its order from Spark's external
   sort, equal ones next to each other: all but those of the first document are lost whole. Where different
   stretches are left of a name, prefix doubling ranks their suffixes up to 50 bytes; windows of one rank are
   equal, and the smallest doc_id among them decides which documents lose them. A name with too many different
   stretches (a common phrase in ever new surroundings) is dealt out again by its whole windows.
3. The removed places of each document are merged and cut from its text.

Rows: null and empty texts lose nothing; rows that share a doc_id count as copies of one document; rows
without doc_id are neither cut nor compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import map_batches, merged, mixed, read, shuffled_once
from tenderlake.session import cut_lineage, ship_package

LENGTH, GRAM = 50, 24
MARK_BITS = 28
#: Windows in one stretch at most, and stretches ranked together.
STRETCH, HELD = 64, 50_000

BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
FACTOR = 0x9E3779B97F4A7C15


def names(text: bytes) -> np.ndarray:
    """For each window of ``LENGTH`` bytes: the least hash of ``GRAM`` bytes inside."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64)
    h, by_size = BYTES[np.frombuffer(text, np.uint8)], {}
    for size in (1, 2, 4, 8):
        h = h[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + h[size:]
        by_size[2 * size] = h
    h = by_size[16][:-8] * np.uint64(pow(FACTOR, 8, 1 << 64)) + by_size[8][16:]
    for size in (1, 2, 4, 8):
        h = np.minimum(h[:-size], h[size:])
    return np.minimum(h[:-11], h[11:])  # 27 hashes fit into a window


def stretches(name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First windows, and numbers of windows, of runs that share a name."""
    if not len(name):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    size = np.diff(np.append(starts, len(name)))
    if size.max() > STRETCH:
        pieces = -(-size // STRETCH)
        k = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + k * STRETCH
        size = np.diff(np.append(starts, len(name)))
    return starts, size


def shared_names(docs: DataFrame) -> np.ndarray:
    """A bitmap of the names that several documents have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                own = [np.unique((n := names(t or b""))[stretches(n)[0]] >> np.uint64(24)) for t in part.column("text").to_pylist()]
                ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), list(map(len, own)))
                yield pa.record_batch({"name": pa.array(np.concatenate(own).astype(np.int64)), "doc_id": pa.array(ids, pa.int64())})

    found = docs.mapInArrow(run, "name long, doc_id long").groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    slot = F.shiftright("name", 40 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    with shuffled_once(docs.sparkSession):
        words = found.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks


def shared_text(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """The stretches of text whose names are marked."""
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                out: list[tuple] = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    name = names(text or b"")
                    start, size = stretches(name)
                    slot = (name[start] >> np.uint64(64 - MARK_BITS)).astype(np.int64)
                    marked = ((sent.value[slot >> 6] >> (slot & 63)) & 1).astype(bool)
                    start, size = start[marked], size[marked]
                    out.append((np.full(len(start), doc_id), (name[start] >> np.uint64(32)).astype(np.uint32).view(np.int32), start, [text[a:b] for a, b in zip(start.tolist(), (start + size + LENGTH - 1).tolist(), strict=True)]))
                ids, name, start, texts = zip(*out, strict=True)
                yield pa.record_batch({"name": pa.array(np.concatenate(name), pa.int32()), "doc_id": pa.array(np.concatenate(ids), pa.int64()),
                                       "start": pa.array(np.concatenate(start), pa.int64()), "text": pa.array([t for ts in texts for t in ts], pa.binary())})

    return docs.mapInArrow(run, "name int, doc_id long, start long, text binary")


def ranks(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Equal numbers for equal strings of ``LENGTH`` bytes at ``starts``, found by prefix doubling."""
    packed = np.concatenate([text, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        packed = packed[:-size] | (packed[size:] << np.uint64(8 * size))
    rank = np.unique(packed, return_inverse=True)[1]
    for size in (8, 16):
        rank = np.unique((rank[:-size] << 32) | rank[size:], return_inverse=True)[1]
    return np.unique((rank[starts] << 32) | rank[starts + LENGTH - 32], return_inverse=True)[1]


def batch_of(doc_id: np.ndarray, a: np.ndarray, b: np.ndarray, window: pa.Array | None = None) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": pa.array(doc_id, pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                            "window": pa.nulls(len(a), pa.binary()) if window is None else window})


def first_stretches(table: pa.Table) -> tuple[pa.Table, pa.RecordBatch]:
    """Of equal stretches next to each other those of the first document; the others lose all their bytes."""
    table = table.combine_chunks()
    text, ids, start = table["text"].combine_chunks(), table["doc_id"].to_numpy(), table["start"].to_numpy()
    new = np.ones(len(ids), bool)
    new[1:] = ~pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
    later = ids > np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
    return table.filter(pa.array(~later)), batch_of(ids[later], start[later], (start + pc.binary_length(text).to_numpy())[later])


def placed_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the stretches, and for each window its place in them, its stretch and its place in the document."""
    text = table["text"].combine_chunks()
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    n = np.diff(offsets) - LENGTH + 1
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[owner] - offsets[0] + place, owner, table["start"].to_numpy()[owner] + place


def ranked_places(table: pa.Table) -> pa.RecordBatch:
    """Places that documents lose, from all first stretches of some names."""
    name, ids = table["name"].to_numpy(), table["doc_id"].to_numpy()
    if len(name):  # stretches of one document take nothing from each other
        new = np.concatenate([[True], name[1:] != name[:-1]])
        edge = np.flatnonzero(new)
        several = (np.minimum.reduceat(ids, edge) < np.maximum.reduceat(ids, edge))[np.cumsum(new) - 1]
        table, ids = table.filter(pa.array(several)), ids[several]
    if not len(ids):
        return batch_of(ids, ids, ids)
    data, at, owner, place = placed_windows(table)
    rank = ranks(data, at)
    earliest = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, rank, ids[owner])
    lost = earliest[rank] < ids[owner]
    edge = np.flatnonzero(lost & np.concatenate([[True], ~lost[:-1] | (owner[1:] != owner[:-1])]))
    end = np.flatnonzero(lost & np.concatenate([~lost[1:] | (owner[1:] != owner[:-1]), [True]]))
    return batch_of(ids[owner[edge]], place[edge], place[end] + LENGTH)


def open_windows(table: pa.Table) -> pa.RecordBatch:
    """Every window of the stretches with its bytes, for names that are too many to rank in one task."""
    data, at, owner, place = placed_windows(table)
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at])
    window = pa.Array.from_buffers(pa.binary(LENGTH), len(at), [None, pa.py_buffer(windows)]).cast(pa.binary())
    return batch_of(table["doc_id"].to_numpy()[owner], place, place + LENGTH, window)


def lost_places(shared: DataFrame, most: int) -> DataFrame:
    """Places (a, b) that documents lose; where ``window`` is given, they lose it if an earlier document has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None

        def settled(table: pa.Table) -> Iterator[pa.RecordBatch]:
            cut = 0 if large is None else int(np.searchsorted(table["name"].to_numpy(), large, side="right"))
            if cut:
                yield open_windows(table.slice(0, cut))
            yield ranked_places(table.slice(cut))

        for batch in batches:
            for at in range(0, len(batch), most):
                part = pa.Table.from_batches([batch.slice(at, most)])
                held = part if held is None else pa.concat_tables([held, part])
                if len(held) < most:
                    continue
                held, later = first_stretches(held)
                yield later
                name = held["name"].to_numpy()
                cut = int(np.searchsorted(name, name[-1]))  # the last name may go on
                yield from settled(held.slice(0, cut))
                held = held.slice(cut)
                if len(held) >= most or name[-1] == large:
                    large = name[-1]
                    yield open_windows(held)
                    held = None
        if held is not None:
            held, later = first_stretches(held)
            yield later
            yield from settled(held)

    # One number to sort by: equal stretches of a name come next to each other.
    order = F.shiftleft(F.col("name").cast("long"), 32) + F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF))
    return shared.repartition("name").sortWithinPartitions(order).mapInArrow(run, "doc_id long, a long, b long, window binary")


def remove_repeats(docs: DataFrame, most: int = HELD) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): the places it loses and what is left.

    A task holds about ``most`` different stretches; names that have more are settled window by window.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    named = docs.filter("doc_id is not null")
    marks = shared_names(named)
    with shuffled_once(docs.sparkSession):  # the stretches outweigh the texts; they are gone before the texts are joined
        lost = cut_lineage(lost_places(shared_text(named, marks), most))
    windows = lost.filter("window is not null")
    earlier = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    lost = lost.filter("window is null").drop("window").union(windows.join(earlier, "window").filter("first < doc_id").select("doc_id", "a", "b"))
    places = lost.groupBy("doc_id").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "a", "b")), strict=True):
            text, spans = text or b"", merged(zip(a or (), b or (), strict=True))
            kept = b"".join(text[x:y] for x, y in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)], strict=True))
            yield doc_id, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), [{"start": x, "end": y} for x, y in spans], kept

    return map_batches(docs.join(places, "doc_id", "left"), rows,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>, kept binary")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones have."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")
