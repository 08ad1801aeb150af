"""Dropping of shared lines against a plain count, and the perfect hash by itself, on small made-up texts."""

from collections import Counter

import numpy as np
import pytest

from tenderlake.llm import line_dedup

BLANKS = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def texts():
    shared = ["All rights reserved.", "  ALL rights Reserved.\t", "menu", "é", "ÀB"]
    made = [f"own line {k}\n{shared[k % 5]}\n\n{'menu' if k % 3 else 'own ' * k}\nlast {k % 4}" for k in range(30)]
    return [*made, None, "", "\n", "menu\nmenu\nMENU", "x\n" * 2000 + "menu", made[0], made[0]]


def plain(texts, documents, key_chars):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < key_chars or counts[key(line)] < documents]
        yield len(lines), len(lines) - len(kept), "\n".join(kept).encode()


@pytest.mark.parametrize(("fewest", "key_chars"), [(10, 1), (3, 1), (2, 2)])
def test_shared_lines_go(documents, texts, fewest, key_chars):
    docs = documents(texts, line="x", shard="y")
    got = {r.doc_id: (r.n_lines, r.n_dropped, bytes(r.kept)) for r in line_dedup.drop_frequent_lines(docs, fewest, key_chars).collect()}
    assert [got[k] for k in range(len(texts))] == list(plain(texts, fewest, key_chars))


def test_many_shards_and_copies_find_the_same_lines(documents, texts):
    lines = line_dedup.distinct_lines(documents(texts).selectExpr("doc_id doc", "cast(text as binary) text"), 1)
    one, many = (line_dedup.frequent_lines(lines, 10, *sizes) for sizes in ((1 << 18, 1 << 19), (7, 5)))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect())) != []


def test_every_line_has_a_slot_of_its_own():
    rng = np.random.default_rng(5)
    lines = np.unique(rng.integers(0, 1 << 63, 20_000).astype(np.uint64))
    counts = rng.integers(1, 70_000, len(lines))
    index = line_dedup.LineIndex.build(lines, counts)
    assert sorted(index.slots(lines).tolist()) == list(range(len(lines)))
    assert (index.documents(lines) == counts).all()
    assert not index.documents(lines + np.uint64(1 << 40)).any()


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nc"), (1, "a"), (1, "a\nd")], "doc_id long, text string")
    got = sorted(bytes(r.kept) for r in line_dedup.drop_frequent_lines(docs, documents=4).collect())
    assert got == [b"", b"b", b"c", b"d"]
    assert line_dedup.drop_frequent_lines(docs.limit(0)).count() == 0
