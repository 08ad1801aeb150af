"""Exact best-match and threshold joins under the sequence-matching ratio.

What the ratio of a and b matches is a common subsequence of theirs, so it is at most 2*L/(|a|+|b|), L = length
of the longest one, and L is at most O, the number of characters they share in whatever order.

Names are dealt into blocks, and each block of queries meets each block of candidates in a task of its own
(``meet``). There O comes for all pairs at once from a product of matrices, L only for pairs that O leaves, and
the ratio only for those that L leaves, likeliest first. So no pair is ever shuffled or stored, and a task
holds two blocks, however many names there are.

Best match gives every query a threshold of its own: the score of the candidate with the most alike letter
pairs; whatever beats or ties with it must reach that. Names that a candidate equals need no comparison. The
result equals a brute-force argmax with earliest-order ties.

The token join below serves the weighted scorer's search: tokens that are common on either side are salted so
that no single join task holds them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.similarity import ratio, ratio_udf
from tenderlake.session import cut_lineage, ship_package, spread_for_python

# A pair scores at least 1 from here on; scores are rounded.
LEAST = 0.5
# Names in a block at most, and queries of a block that are compared at once.
BLOCK, ROWS = 32768, 128
# Below this length only equal names score 100.
SURE = 100
# Kinds of characters told apart, occurrences of each that are counted, and leading characters put in order.
KINDS, TIMES, LEADING = 64, 8, 64
# Numbers that stand for a name's letter pairs.
PAIRS = 256
# Rows per token above which the token's rows are spread over several join tasks.
SALT_ROWS = 2000


def _salts(rows: DataFrame, name: str) -> DataFrame:
    """(token, ``name``): the number of splits for tokens held by more than SALT_ROWS of ``rows``."""
    counts = rows.groupBy("token").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") > SALT_ROWS)
    return counts.select("token", F.ceil(F.col("freq") / SALT_ROWS).cast("int").alias(name))


def hot_token_splits(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """(token, n_l, n_r) for tokens many rows of either side hold, or None when there are none."""
    hot = cut_lineage(_salts(left, "n_l").join(_salts(right, "n_r"), "token", "full").fillna(1, ["n_l", "n_r"]))
    return None if hot.isEmpty() else hot


def skew_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
              hot: DataFrame | None) -> DataFrame:
    """Equi-join of ``left`` and ``right`` on ``token``, safe when either side holds a token many times.

    ``hot`` (from ``hot_token_splits``) lists the tokens to split: a token held by many rows of one
    side is split over several salts on that side (by a hash of the row's id), and the other side's
    rows of that token are copied to every salt; a token hot on both sides is split both ways, so no
    single task meets all its rows. Without hot tokens it is a plain join.
    """
    if hot is None:
        return left.join(right, "token").drop("token")
    n_l, n_r = F.coalesce(F.col("n_l"), F.lit(1)), F.coalesce(F.col("n_r"), F.lit(1))
    left_s = (left.join(hot, "token", "left")
              .withColumn("s_l", F.pmod(F.xxhash64(left_id), n_l).cast("int"))
              .withColumn("s_r", F.explode(F.sequence(F.lit(0), n_r - 1))).drop("n_l", "n_r"))
    right_s = (right.join(hot, "token", "left")
               .withColumn("s_r", F.pmod(F.xxhash64(right_id), n_r).cast("int"))
               .withColumn("s_l", F.explode(F.sequence(F.lit(0), n_l - 1))).drop("n_l", "n_r"))
    return left_s.join(right_s, ["token", "s_l", "s_r"]).drop("token", "s_l", "s_r")


class Names:
    """Names as arrays: their lengths, and all their characters as kinds, with the owner and place of each."""

    def __init__(self, names: list[str]) -> None:
        self.size = np.fromiter(map(len, names), np.int64, len(names))
        self.code = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.owner = np.repeat(np.arange(len(names)), self.size)
        self.place = np.arange(len(self.code)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        # Rare characters of large alphabets may share a kind: names then seem to share more, never less.
        digit = (self.code >= 48) & (self.code < 58)
        self.kind = np.where(digit, self.code - 16, np.where(self.code < 128, self.code & 31, 42 + self.code % (KINDS - 42))).astype(np.int64)

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner * KINDS + self.kind, minlength=len(self.size) * KINDS).reshape(-1, KINDS)

    def letter_pairs(self) -> np.ndarray:
        """A vector of length 1 for each name, from its pairs of neighbouring characters."""
        inside = np.flatnonzero(self.owner[1:] == self.owner[:-1])
        pair = (self.code[inside].astype(np.int64) * 31 + self.code[inside + 1] * 7) % PAIRS
        out = np.bincount(self.owner[inside] * PAIRS + pair, minlength=len(self.size) * PAIRS).reshape(-1, PAIRS).astype(np.float32)
        return out / np.maximum(np.sqrt((out ** 2).sum(1, keepdims=True)), 1e-9)

    def positions(self) -> np.ndarray:
        """Per name and kind, the leading places that hold it, as bits."""
        out = np.zeros((len(self.size), KINDS), np.uint64)
        lead = self.place < LEADING
        np.bitwise_or.at(out, (self.owner[lead], self.kind[lead]), np.uint64(1) << self.place[lead].astype(np.uint64))
        return out

    def leading(self) -> np.ndarray:
        """The kinds at each leading place (rows) of each name (columns)."""
        out = np.zeros((LEADING, len(self.size)), np.int64)
        lead = self.place < LEADING
        out[self.place[lead], self.owner[lead]] = self.kind[lead]
        return out


def common_subsequences(positions: np.ndarray, leading: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """At least the length of the longest common subsequence of each pair of names (a, b); exact up to LEADING characters."""
    out = np.maximum(size_a[a] - LEADING, 0) + np.maximum(size_b[b] - LEADING, 0)
    steps = np.minimum(size_b[b], LEADING)
    order = np.argsort(-steps.astype(np.int16), kind="stable")
    row, column, steps = a[order] * KINDS, b[order], steps[order]
    left = np.full(len(a), ~np.uint64(0))
    flat, ends = positions.ravel(), np.searchsorted(-steps, -np.arange(1, LEADING + 1), side="right")
    for place, end in enumerate(ends.tolist()):
        if not end:
            break
        now = left[:end]
        met = now & flat[row[:end] + leading[place][column[:end]]]
        left[:end] = (now + met) | (now - met)
    out[order] += np.bitwise_count(~left).astype(np.int64)
    return out


def likely_pairs(q: Names, k: Names, t: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (query, candidate, bound >= 100*ratio) whose bound reaches the query's ``t``, and how many O left of each query.

    All pairs of a query come together.
    """
    q_counts, k_counts = q.counts(), k.counts()
    kinds, times = np.nonzero(np.arange(TIMES) < np.minimum(q_counts.max(0), k_counts.max(0))[:, None])
    k_has = np.concatenate([k_counts[:, kinds] > times, -k.size[:, None], np.ones((len(k.size), 1))], 1).astype(np.float32).T.copy()
    positions, leading = q.positions(), k.leading()
    slack = 0.01 + 1e-6 * (q.size.max() + k.size.max())
    more = np.maximum(q_counts - TIMES, 0).sum(1)
    q_has = np.concatenate([q_counts[:, kinds] > times, (t / 200)[:, None], (more - t * q.size / 200 + slack)[:, None]], 1).astype(np.float32)
    for at in range(0, len(t), ROWS):
        a, b = np.divmod(np.flatnonzero((q_has[at:at + ROWS] @ k_has).ravel() >= 0), len(k.size))
        a += at
        length = np.concatenate([np.empty(0, np.int64), *(common_subsequences(positions, leading, a[i:i + 65536], b[i:i + 65536], q.size, k.size) for i in range(0, len(a), 65536))])
        bound = 200.0 * length / (q.size[a] + k.size[b])
        near = bound >= t[a] - 1e-9
        yield a[near], b[near], bound[near], np.bincount(a, minlength=len(t))


def meet(queries: DataFrame, candidates: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer`` for each block of ``queries`` with each block of ``candidates``; both have been computed before."""
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_k = max(-(-candidates.count() // BLOCK), 1)
    n_q = max(-(-queries.count() // BLOCK), -(-4 * cores // n_k))

    def dealt(df: DataFrame, key: str, own: str, n: int, other: str, n_other: int) -> DataFrame:
        rows = df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
        return spread_for_python(rows, "_q", "_k")

    left, right = dealt(queries, "qid", "_q", n_q, "_k", n_k), dealt(candidates, "cid", "_k", n_k, "_q", n_q)
    return left.groupBy("_q", "_k").cogroup(right.groupBy("_q", "_k")).applyInArrow(answer, schema)


def first_guesses(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """(qid, guess, looked_at): a score that each query reaches, with the candidate that has the most alike letter pairs."""
    def alike(left: pa.Table, right: pa.Table) -> pa.Table:
        q, k = left["q"].to_pylist(), right["k"].to_pylist()
        if not q or not k:
            return pa.table({"qid": left["qid"][:0], "q": left["q"][:0], "k": right["k"][:0], "alike": pa.array([], pa.float32())})
        a, b = Names(q).letter_pairs(), Names(k).letter_pairs().T.copy()
        best, value = zip(*((m.argmax(1), m.max(1)) for m in (a[i:i + ROWS] @ b for i in range(0, len(q), ROWS))), strict=True)
        return pa.table({"qid": left["qid"], "q": left["q"], "k": right["k"].take(pa.array(np.concatenate(best))), "alike": pa.array(np.concatenate(value))})

    kind = queries.schema["qid"].dataType.simpleString()
    found = meet(queries.select("qid", "q"), candidates.select("cid", "k"), alike, f"qid {kind}, q string, k string, alike float")
    best = found.groupBy("qid", "q").agg(F.max_by("k", F.struct("alike", "k")).alias("k"), F.count(F.lit(1)).alias("looked_at"))
    return spread_for_python(best, "qid").select("qid", ratio_udf("q", "k").alias("guess"), "looked_at")


def block_best(left: pa.Table, right: pa.Table) -> pa.Table:
    """Per query of ``left`` (qid, q, t) that finds one: the best candidate of ``right`` (cid, k, ord) that reaches ``t``.

    Most queries find none in most blocks and get no row. One more row, without a query, has the block's numbers of
    pairs that shared characters leave (formed) and that are scored."""
    q, k, order = left["q"].to_pylist(), right["k"].to_pylist(), right["ord"].to_pylist()
    best: list[tuple] = [(None, None, None)] * len(q)
    formed = scored = 0
    if q and k:
        t = left["t"].to_numpy()
        least = t.tolist()
        for a, b, bound, n in likely_pairs(Names(q), Names(k), t):
            formed += int(n.sum())
            at = np.lexsort((-bound, a))
            for i, j, most in zip(a[at].tolist(), b[at].tolist(), bound[at].tolist(), strict=True):
                if most < least[i] - 1e-9:
                    continue
                scored += 1
                score = ratio(q[i], k[j])
                if score > least[i] and (best[i][0] is None or (score, -order[j]) > best[i][:2]):
                    best[i] = score, -order[j], j
                    least[i] = max(least[i], score - 0.5)
    found = [i for i, x in enumerate(best) if x[0] is not None]
    at = pa.array([*(best[i][2] for i in found), None], pa.int64())
    return pa.table({"qid": left["qid"].take(pa.array([*found, None], pa.int64())), "cid": right["cid"].take(at), "score": pa.array([*(best[i][0] for i in found), None], pa.int32()),
                     "ord": right["ord"].take(at), "formed": pa.array([0] * len(found) + [formed]), "scored": pa.array([0] * len(found) + [scored])})


def _best(scored: DataFrame) -> DataFrame:
    return (scored.filter("cid is not null").groupBy("qid")
            .agg(F.max_by(F.struct("cid", "score"), F.struct("score", -F.col("ord"))).alias("_b"))
            .select("qid", F.col("_b.cid").alias("cid"), F.col("_b.score").alias("score")))


def best_match(queries: DataFrame, candidates: DataFrame, above: int | None = None, report: list[dict] | None = None) -> DataFrame:
    """Per query: the candidate with the highest ratio(q, k), ties to the smallest ``ord``.

    ``queries``: (qid, q) with distinct qid; ``candidates``: (cid, k, ord) with distinct cid.
    Returns (qid, cid, score): every query, score 0 included, or only those whose best scores more than
    ``above``, which is less work. Given a ``report`` list, each step appends its counts:
    queries, pairs formed, pairs scored, and all pairs there are.
    """
    ship_package(queries.sparkSession)
    least = LEAST if above is None else above + 0.5
    queries, candidates = cut_lineage(queries.select("qid", "q")), cut_lineage(candidates.select("cid", "k", "ord"))
    filled = queries.filter(F.length("q") > 0)
    equal = candidates.groupBy(F.col("k").alias("q")).agg(F.min_by("cid", "ord").alias("cid")).filter(F.length("q").between(1, SURE - 1))
    same = filled.join(equal, "q").select("qid", "cid", F.lit(100).alias("score"))
    open_ = cut_lineage(filled.join(equal, "q", "left_anti").select("qid", "q"))
    guesses = cut_lineage(first_guesses(open_, candidates))
    aimed = cut_lineage(open_.join(guesses, "qid", "left").select("qid", "q", F.greatest(F.coalesce("guess", F.lit(0)) - 0.5, F.lit(least)).cast("double").alias("t")))
    kinds = {f.name: f.dataType.simpleString() for f in [*aimed.schema, *candidates.schema]}
    met = cut_lineage(meet(aimed, candidates, block_best, f"qid {kinds['qid']}, cid {kinds['cid']}, score int, ord {kinds['ord']}, formed long, scored long"))
    out = same.unionByName(_best(met))
    if report is not None:
        n_queries, n_candidates = filled.count(), candidates.count()
        looked_at, guessed = guesses.agg(F.coalesce(F.sum("looked_at"), F.lit(0)), F.count(F.lit(1))).first()
        formed, scored = met.agg(F.coalesce(F.sum("formed"), F.lit(0)), F.coalesce(F.sum("scored"), F.lit(0))).first()
        for step, pairs, judged in (("first guess", looked_at, guessed), ("best match", formed, scored)):
            report.append({"step": step, "queries": n_queries, "pairs_formed": pairs, "pairs_scored": judged, "all_pairs": n_queries * n_candidates})
    # Queries without a row so far score 0 against every candidate, so the earliest candidate (one
    # value) wins; an empty query equals an empty key (score 100) if one exists.
    first = candidates.agg(F.min_by("cid", "ord").alias("c"), F.min_by(
        F.when(F.col("k") == "", F.col("cid")), F.when(F.col("k") == "", F.col("ord"))).alias("e")).first()
    if first is not None and first["c"] is not None:
        empty_cid = first["e"] if first["e"] is not None else first["c"]
        empty_score = 100 if first["e"] is not None else 0
        if above is None or empty_score > above:
            out = out.unionByName(queries.filter(F.length("q") == 0).select(
                "qid", F.lit(empty_cid).alias("cid"), F.lit(empty_score).alias("score")))
        if above is None:
            out = out.unionByName(filled.join(out, "qid", "left_anti").select("qid", F.lit(first["c"]).alias("cid"), F.lit(0).alias("score")))
    return out


def threshold_pairs(keys: DataFrame, min_score: int) -> DataFrame:
    """All ordered pairs (a, b), a < b, of distinct keys (id, k) with ratio(a, b) >= min_score."""
    def alike(left: pa.Table, right: pa.Table) -> pa.Table:
        q, k = left["q"].to_pylist(), right["k"].to_pylist()
        found = []
        if q and k:
            for a, b, _, _ in likely_pairs(Names(q), Names(k), np.full(len(q), min_score - 0.5)):
                found += [(q[i], k[j], score) for i, j in zip(a.tolist(), b.tolist(), strict=True) if q[i] < k[j] and (score := ratio(q[i], k[j])) >= min_score]
        return pa.table({name: pa.array([x[n] for x in found], kind) for n, (name, kind) in enumerate((("a", pa.string()), ("b", pa.string()), ("score", pa.int32())))})

    ship_package(keys.sparkSession)
    keys = cut_lineage(keys.select("id", "k"))
    return meet(keys.select(F.col("id").alias("qid"), F.col("k").alias("q")), keys.select(F.col("id").alias("cid"), "k"), alike, "a string, b string, score int")
