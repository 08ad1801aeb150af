"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of five words. 128 minima of hashes stand for the set: bands of four
find candidates, and of each minimum four bits are kept, packed into eight numbers, from whose equal parts
the similarity of a pair is estimated, corrected for parts equal by chance. Pairs whose estimate is out of
reach are let go, all others are confirmed on the full sets.

Groups of copies may be huge, so pairs are never listed in full:

1. Documents with equal sets are one node.
2. Every bucket of a band has a centre: the document that shares its buckets with most others, as the
   original of many copies does. A document is confirmed against the centre most like it, and confirmed
   links join documents into components.
3. Documents whose buckets still hold several components are candidates for each other only if they share
   one of their rarest shingles. Copies edited too far to be similar differ in just those, so a large group
   of them makes few pairs. These are estimated and confirmed.

So all similar pairs that share a band are either in one component or have been judged. At a similarity of
0.75 two documents share none of the 32 bands once in 200,000 pairs.

Sets are made again from the texts of documents that share a bucket. A bitmap of fixed size picks
them; when it fills up, more sets than needed are made, and the joins drop them.

Rows: null, empty and wordless texts have no set and stand alone; rows that share a doc_id are one
document; rows without doc_id are kept and linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import WordHashes, map_batches, mixed, read, stored, windows
from tenderlake.operators.components import components
from tenderlake.session import cut_lineage

WORDS, SIMILARITY = 5, 75  # per cent
MINIMA, ROWS, BITS = 128, 4, 4
BANDS = MINIMA // ROWS
PARTS = MINIMA * BITS // 64
#: Estimates err by some 0.04; pairs are let go only this far below the wanted similarity.
MARGIN = 0.2
MARKS = 1 << 26

FACTORS = mixed(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
OFFSETS = mixed(np.arange(MINIMA + 1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)


def shingles(text: bytes | None, hashes: WordHashes, size: int = WORDS) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes; of a shorter text, all its words as one."""
    words = (text or b"").lower().split()
    return np.unique(windows(hashes.of(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def minima(found: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(found), 2048):
        np.minimum(least, (found[at:at + 2048, None].astype(np.uint32) * FACTORS + OFFSETS).min(0), out=least)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """A few bits of each minimum, packed."""
    few = ((least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.uint64).reshape(PARTS, -1)
    return np.bitwise_or.reduce(few << (np.arange(few.shape[1], dtype=np.uint64) * np.uint64(BITS)), 1)


def signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a key of the whole set, packed minima, and a hash per band."""
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        hashes = WordHashes()
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = shingles(text, hashes, size)
            if not len(found):
                yield doc_id, 0, None, None, None, None
                continue
            least = minima(found)
            bands = windows(np.concatenate([np.arange(BANDS, dtype=np.uint64)[:, None], least.reshape(BANDS, ROWS).astype(np.uint64)], 1).reshape(-1), ROWS + 1)[::ROWS + 1]
            yield (doc_id, len(found), int(signed(found.sum(keepdims=True))[0]), int(signed(np.bitwise_xor.reduce(mixed(found), keepdims=True))[0]),
                   signed(signature(least)), signed(bands))

    return map_batches(docs, rows, "doc_id long, n_shingles long, sum_key long, xor_key long, parts array<long>, bands array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity from the packed minima of two documents."""
    ones = F.lit(int("1" * 16, 16)).cast("long")
    unlike = F.lit(0)
    for k in range(PARTS):
        x = a[k].bitwiseXOR(b[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        unlike = unlike + F.bit_count(x.bitwiseAND(ones))
    chance = 2.0 ** -BITS
    return (1 - unlike / MINIMA - chance) / (1 - chance)


def estimated(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """``pairs`` (a, b) that may be similar enough, with their estimate."""
    parts = [nodes.select(F.col("doc_id").alias(k), F.col("parts").alias(f"parts_{k}")) for k in "ab"]
    found = pairs.distinct().join(parts[0], "a").join(parts[1], "b").select("a", "b", estimate(F.col("parts_a"), F.col("parts_b")).alias("like"))
    return found.filter(F.col("like") >= similarity / 100 - MARGIN)


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The full sets of the documents among ``ids``, and of few others."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("slot", F.lit(64)).cast("int"))
    marked = np.zeros(MARKS // 64, np.int64)
    for word, mask in ids.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("word")).agg(F.bit_or(bit)).coalesce(8).toLocalIterator():
        marked[word] = mask
    marks = docs.sparkSession.sparkContext.broadcast(marked)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        hashes, slots = WordHashes(), batch.column("slot").to_numpy(zero_copy_only=False)
        for k in np.flatnonzero((marks.value[slots // 64] >> (slots % 64)) & 1).tolist():
            yield batch.column("doc_id")[k].as_py(), signed(shingles(batch.column("text")[k].as_py(), hashes, size))

    return stored(map_batches(docs.filter("doc_id is not null").select("doc_id", "text", slot.alias("slot")), rows, "doc_id long, shingles array<long>"), "shingles")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``pairs`` (a, b) whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b").join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return cut_lineage(both.filter(100 * shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def sharing_rare(docs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of ``docs`` (doc_id, component) from different components that may be similar enough.

    With the shingles of each document in one order, rare ones first, what follows the first shingle that two
    documents share bounds all they share. So similar documents share one of their first few, and the edits
    that keep a copy from being similar to the others come before all that it shares with them.
    """
    each = docs.join(sets, "doc_id").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = each.groupBy("shingle").agg(F.count("*").alias("known")).filter("known > 1")
    ordered = each.join(known, "shingle").groupBy("doc_id", "component", "n").agg(F.sort_array(F.collect_list(F.struct("known", "shingle"))).alias("common"))
    # A shingle of one document alone comes before those in ``common``; ``rest`` counts a shingle and all after it.
    placed = ordered.select("doc_id", "component", "n", F.size("common").alias("shared"), F.posexplode("common")).select(
        "doc_id", "component", "n", "col.shingle", (F.col("shared") - F.col("pos")).alias("rest")).filter(100 * F.col("rest") >= similarity * F.col("n"))
    placed = cut_lineage(placed)
    # The largest component with a shingle meets the others there, never itself.
    home = placed.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("home"))
    placed = cut_lineage(placed.join(home, "shingle").withColumn("at_home", F.col("component") == F.col("home")))
    x, y = placed.alias("x"), placed.filter("not at_home").alias("y")
    fits = (100 + similarity) * F.least("x.rest", "y.rest") >= similarity * (F.col("x.n") + F.col("y.n"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.at_home") | (F.col("x.doc_id") < F.col("y.doc_id"))) & (F.col("x.component") != F.col("y.component")) & fits).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def link_documents(docs: DataFrame, similarity: int = SIMILARITY, size: int = WORDS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): size of its set, and the smallest doc_id it is linked with, directly or not."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    described = stored(describe(docs, size), "minhash")
    named = described.filter("doc_id is not null and n_shingles > 0")
    key = ["sum_key", "xor_key", "n_shingles"]
    equal = named.join(named.groupBy(key).agg(F.min("doc_id").alias("node")), key).select("doc_id", "node")
    nodes = named.join(equal.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")

    every = nodes.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = cut_lineage(every.join(every.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"))
    members = cut_lineage(shared.join(shared.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id").select("band", "doc_id", "weight"))
    sets = shingle_sets(docs, members.select("doc_id"), size)

    centres = members.groupBy("band").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("a"))
    to_centre = members.join(centres, "band").filter("doc_id != a").select("a", F.col("doc_id").alias("b"))
    closest = cut_lineage(estimated(to_centre, nodes, similarity).groupBy("b").agg(F.max_by("a", F.struct("like", "a")).alias("a")))
    links = confirmed(closest, sets, similarity)

    state = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed_buckets = state.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most").select("band")
    apart = cut_lineage(state.join(mixed_buckets, "band").select("doc_id", "component").distinct())
    more = confirmed(cut_lineage(estimated(sharing_rare(apart, sets, similarity), nodes, similarity).select("a", "b")), sets, similarity)

    found = components(links.union(more).union(equal.filter("doc_id != node"))).withColumnRenamed("node", "doc_id")
    return described.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates; the first of each group is kept."""
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return link_documents(read(spark, folder, "documents")).withColumn("kept", kept)
