"""Exact top-k candidates per query under the weighted best-of scorer, with few pairs scored.

W(a, b) is the weighted scorer of ``tenderlake.functions.similarity`` over preprocessed names. Candidates
come from two sides:

* Names that share a word, one at least 1.5 times as long as the other, score a floor: 86, or 57 where one is
  over 8 times as long. Of those, the k with the smallest ids are taken for each query (``word_matches``);
  another one that scores just its floor ranks below them. The k-th best of them is what others must beat.
* Blocks of queries meet blocks of candidates in a task each (``fuzzy.meet``), so no pair is shuffled or stored.
  There each form that the scorer compares is bounded, first by the characters that two names share in
  whatever order, which a product of matrices gives for all pairs, then by shared words and common
  subsequences. Only pairs that can still enter the query's top k are scored, likeliest first.

A form of lengths x and y with M characters matched scores 200*M/(x+y), and at most 200*M/(x+M) when it may be
fitted to a part of the longer name. Forms are rounded before they are weighted, so bounds add half a point.

Pairs found by neither side score 0. A query with fewer than k others gets them from the smallest ids.
Ties rank by candidate id ascending.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.similarity import weighted_ratio, weighted_ratio_udf
from tenderlake.operators.fuzzy import TIMES, Names, common_subsequences, hot_token_splits, meet, skew_join
from tenderlake.session import cut_lineage, ship_package, spread_for_python

# Queries of a block that are compared at once, and pairs that are bounded at once.
ROWS, PAIRS = 64, 65536
# Words of a name that are told apart.
WORDS = 8


def _words(text: str) -> Column:
    return F.array_distinct(F.filter(F.split(F.col(text), " +"), lambda w: w != ""))


def word_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(qid, cid): per query the ``k`` candidates with the highest floor, smallest ids first.

    For each word and length of a query the candidates are looked up once, however many queries have both.
    """
    asked = queries.select("qid", F.length("q").alias("nq"), F.explode(_words("q")).alias("word"))
    held = candidates.select("cid", F.length("k").alias("n"), F.explode(_words("k")).alias("word"))
    first = F.row_number().over(Window.partitionBy("word", "n").orderBy("cid"))
    held = held.withColumn("_r", first).filter(F.col("_r") <= k).drop("_r")
    hi, lo = F.greatest("nq", "n"), F.least("nq", "n")

    def smallest(found: Column) -> Column:
        return F.slice(F.array_sort(F.array_distinct(found)), 1, k)

    lists = (asked.select("word", "nq").distinct().join(held, "word").filter(2 * hi >= 3 * lo)
             .groupBy("word", "nq").agg(smallest(F.collect_list(F.struct((hi > 8 * lo).alias("far"), "cid"))).alias("found")))
    token = F.concat_ws(" ", "word", "nq")
    left, right = asked.select("qid", token.alias("token")), lists.select(token.alias("token"), F.lit(0).alias("list"), "found")
    joined = skew_join(left, right, "qid", "list", hot_token_splits(left, right))
    return joined.groupBy("qid").agg(smallest(F.flatten(F.collect_list("found"))).alias("found")).select("qid", F.explode("found.cid").alias("cid"))


class Forms(Names):
    """Names with their word sets: sorted words as names of their own, and numbers and lengths of single words."""

    def __init__(self, names: list[str], numbers: dict[str, int]) -> None:
        super().__init__(names)
        self.words = [sorted(set(name.split())) for name in names]
        joined = [" ".join(w) for w in self.words]
        self.sets = Names(joined)
        # With a word twice, the sorted words are longer than the word set.
        self.repeats = np.array([len(name.split()) > len(w) for name, w in zip(names, self.words, strict=True)], bool)
        self.many = np.array([len(w) > WORDS for w in self.words], bool)
        self.ids, self.lengths = np.zeros((2, WORDS, len(names)), np.int32)
        for i, own in enumerate(self.words):
            for j, word in enumerate(own[:WORDS]):
                self.ids[j, i], self.lengths[j, i] = numbers.setdefault(word, len(numbers) + 1), len(word) + 1


def shared_words(q: Forms, k: Forms, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the words that the pairs (a, b) share, joined by blanks; of names with many words, at least that."""
    out = np.zeros(len(a), np.int64)
    theirs = [ids[b] for ids in k.ids if ids.any()]
    for ids, lengths in zip(q.ids, q.lengths, strict=True):
        if ids.any():
            own = ids[a]
            out += lengths[a] * ((own > 0) & np.logical_or.reduce([own == other for other in theirs] or [own < 0]))
    return np.where(q.many[a] | k.many[b], np.minimum(q.sets.size[a], k.sets.size[b]), np.maximum(out - 1, 0))


def bounds(q: Forms, k: Forms, a: np.ndarray, b: np.ndarray, names: np.ndarray, sets: np.ndarray, repeated: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At least the score of each pair (a, b), floors aside: by all forms but the word sets of names that share words, and by these.

    Characters that match are at most ``names`` in the names, ``sets`` in their word sets, ``repeated`` in forms that
    ``sets`` says nothing of; ``common`` is the length of their shared words.
    """
    n_a, n_b, z_a, z_b = q.size[a], k.size[b], q.sets.size[a], k.sets.size[b]
    short, long_, least = np.minimum(n_a, n_b), np.maximum(n_a, n_b), np.maximum(np.minimum(z_a, z_b), 1)
    ordered = np.where(q.repeats[a] | k.repeats[b], repeated, sets)
    plain = 200 * names / np.maximum(n_a + n_b, 1)
    near = 2 * long_ < 3 * short
    scale = np.where(long_ <= 8 * short, 0.9, 0.6)
    whole = 0.95 * np.maximum(200 * ordered / np.maximum(z_a + z_b, 1), 200 * common / (common + least)) + 0.475
    parts = np.maximum(scale * (200 * names / (short + names + 1e-9) + 0.5), 0.95 * scale * np.minimum(100, 200 * ordered / (least + ordered) + 0.5))
    united = np.where(near & (common > 0), 0.95 * (200 * repeated / np.maximum(z_a + z_b, 1) + 0.5), 0)
    return np.maximum(plain, np.where(near, whole, parts)), united


def united_bound(a: list[str], b: list[str]) -> float:
    """At least the weighted score of two word sets that share words, these written first in both."""
    common = set(a) & set(b)
    x, y = (" ".join(w for w in own if w not in common) for own in (a, b))
    places: dict[str, int] = {}
    for i, c in enumerate(x):
        places[c] = places.get(c, 0) | 1 << i
    full = left = (1 << len(x)) - 1
    for c in y:
        met = left & places.get(c, 0)
        left = (left + met | left - met) & full
    matched = sum(map(len, common)) + len(common) + len(x) - left.bit_count()
    return 0.95 * (200 * matched / (sum(map(len, a)) + len(a) + sum(map(len, b)) + len(b) - 2) + 0.5)


def block_top(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For ``meet``: the pairs of two blocks that may belong to a query's best ``n``, floors aside.

    ``left``: (qid, q, score, last), the n-th best pair known of each query, or score 0 without one; ``right``: (cid, k).
    """
    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("cid")
        texts, keys, cids = left["q"].to_pylist(), right["k"].to_pylist(), right["cid"].to_pylist()
        found: list[tuple[int, int, int]] = []
        if texts and keys:
            numbers: dict[str, int] = {}
            q, k = Forms(texts, numbers), Forms(keys, numbers)
            # What a pair must beat: a higher score, or the same one and an earlier place among the candidates.
            score = left["score"].to_numpy().astype(np.float64)
            place = np.array([0 if last is None else bisect_left(cids, last) for last in left["last"].to_pylist()])
            q_counts, k_counts = q.counts(), k.counts()
            kinds, times = np.nonzero(np.arange(TIMES) < np.minimum(q_counts.max(0), k_counts.max(0))[:, None])
            q_has, k_has = ((counts[:, kinds] > times).astype(np.float32) for counts in (q_counts, k_counts))
            k_has, more = k_has.T.copy(), np.maximum(q_counts - TIMES, 0).sum(1).astype(np.float32)
            forms = [(x.positions(), y.leading(), x.size, y.size) for x, y in ((q, k), (q.sets, k.sets))]
            n_k, z_k = (np.maximum(x, 1).astype(np.float32) for x in (k.size, k.sets.size))

            def open_(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
                return most >= score[a] + np.where(b < place[a], -0.5, 0.5) - 1e-3

            for at in range(0, len(texts), ROWS):
                o = q_has[at:at + ROWS] @ k_has + more[at:at + ROWS, None]
                n_q, z_q = (x[at:at + ROWS, None].astype(np.float32) for x in (q.size, q.sets.size))
                best: list[list[tuple[int, int]]] = [[] for _ in n_q]
                seen: list[set[int]] = [set() for _ in n_q]

                def judge(i: int, j: int) -> None:
                    seen[i - at].add(j)
                    s = weighted_ratio(texts[i], keys[j])
                    if s > score[i] or s == score[i] and j < place[i]:
                        own = best[i - at]
                        insort(own, (-s, j))
                        if len(own) >= n:
                            del own[n:]
                            score[i], place[i] = -own[-1][0], own[-1][1]

                plain = o / (n_q + n_k)
                for i in np.flatnonzero(score[at:at + ROWS] == 0).tolist():
                    for j in np.argpartition(-plain[i], min(2 * n, len(keys)) - 1)[:2 * n].tolist():
                        judge(at + i, j)
                # The loosest of all bounds first: 200*O/(x+O), x = the shortest length of any form. Whole names have
                # no weight, but their own bound 200*O/(x+y) then allows more.
                least = np.minimum(np.minimum(z_q, z_k), np.minimum(n_q, n_k))
                share = np.maximum(score[at:at + ROWS, None] - 0.501, 0) / 100
                need = np.maximum(np.minimum(share / 0.95 - 0.005, 2 * share / (1 + share)), 0).astype(np.float32)
                a, b = np.divmod(np.flatnonzero((o > 0) & (o * (2 - need) >= need * least - 1e-3)), len(keys))
                o = o[a, b].astype(np.float64)
                a += at
                left_over = []
                for x in range(0, len(a), PAIRS):
                    i, j, chars = a[x:x + PAIRS], b[x:x + PAIRS], o[x:x + PAIRS]
                    common = shared_words(q, k, i, j)
                    ok = open_(i, j, np.maximum(*bounds(q, k, i, j, chars, chars, chars, common)))
                    i, j, chars, common = i[ok], j[ok], chars[ok], common[ok]
                    names, sets = (np.minimum(common_subsequences(p, l, i, j, s, t), chars) for p, l, s, t in forms)
                    most, united = bounds(q, k, i, j, names, sets, chars, common)
                    ok = open_(i, j, np.maximum(most, united))
                    left_over.append((i[ok], j[ok], most[ok], united[ok]))
                a, b, most, united = (np.concatenate(x) for x in zip(*left_over, strict=True)) if left_over else [np.empty(0, np.int64)] * 4
                order = np.argsort(-np.maximum(most, united), kind="stable")
                for i, j, m, u in zip(*(x[order].tolist() for x in (a, b, most, united)), strict=True):
                    beat = score[i] + (-0.5 if j < place[i] else 0.5) - 1e-3
                    if j not in seen[i - at] and (m >= beat or u >= beat and united_bound(q.words[i], k.words[j]) >= beat):
                        judge(i, j)
                found += [(at + i, j, -s) for i, own in enumerate(best) for s, j in own]
        i, j, s = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"qid": left["qid"].take(pa.array(i, pa.int64())), "cid": right["cid"].take(pa.array(j, pa.int64())), "score": pa.array(s, pa.int32())})

    return answer


def _keep_top(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Per query, the k candidates with the highest weighted score, ties to the smallest ``cid``.

    ``queries``: (qid, q) with distinct qid; ``candidates``: (cid, k) with distinct string cid; both
    texts already preprocessed. Returns (qid, cid, score, rank), rank 1..k, fewer rows only when
    there are fewer than k candidates.
    """
    ship_package(queries.sparkSession)
    queries, candidates = cut_lineage(queries.select("qid", "q")), cut_lineage(candidates.select("cid", "k"))
    texts = cut_lineage(queries.select(F.col("q").alias("qid"), "q").distinct())
    pairs = word_matches(texts, candidates, k).join(candidates, "cid").withColumn("q", F.col("qid"))
    known = cut_lineage(spread_for_python(pairs, "qid", "cid").select("qid", "cid", weighted_ratio_udf("q", "k").alias("score")))
    last = _keep_top(known, k).filter(F.col("rank") == k).select("qid", "score", F.col("cid").alias("last"))
    aimed = cut_lineage(texts.join(last, "qid", "left").select("qid", "q", F.coalesce("score", F.lit(0)).alias("score"), "last"))
    met = meet(aimed, candidates, block_top(k), "qid string, cid string, score int")
    # Pairs found by neither side score 0: the smallest ids stand for them.
    smallest = [r["cid"] for r in candidates.select("cid").orderBy("cid").limit(2 * k).collect()]
    positive = cut_lineage(_keep_top(known.unionByName(met).filter("score > 0").dropDuplicates(["qid", "cid"]), k))
    few = texts.join(positive.filter(F.col("rank") == k), "qid", "left_anti")
    zeros = few.select("qid", F.explode(F.array(*[F.lit(x) for x in smallest]).cast("array<string>")).alias("cid"), F.lit(0).alias("score"))
    filled = positive.select("qid", "cid", "score").unionByName(zeros).groupBy("qid", "cid").agg(F.max("score").alias("score"))
    return queries.join(_keep_top(filled, k).withColumnRenamed("qid", "q"), "q").select("qid", "cid", "score", "rank")
