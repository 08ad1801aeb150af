"""The pruned weighted top-k equals brute force: every query scored against every candidate."""

import random

import pyarrow as pa
import pytest

from tenderlake.functions.similarity import weighted_ratio
from tenderlake.operators import topk


def brute(queries, candidates, k):
    out = {}
    for qid, q in queries:
        ranked = sorted(((-weighted_ratio(q, c), c) for c in candidates))[:k]
        out[qid] = [(c, -s) for s, c in ranked]
    return out


def run(spark, queries, candidates, k=5, **kw):
    qdf = spark.createDataFrame(queries, "qid string, q string")
    cdf = spark.createDataFrame([(c, c) for c in candidates], "cid string, k string")
    rows = topk.top_k(qdf, cdf, k=k, **kw).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["qid"], r["rank"])):
        got.setdefault(r["qid"], []).append((r["cid"], r["score"]))
    return got


def _names(rng, n, words):
    out = set()
    while len(out) < n:
        out.add(" ".join(rng.choice(words) for _ in range(rng.randint(1, 4))))
    return sorted(out)


@pytest.mark.parametrize("seed", [3, 17])
def test_top_k_equals_brute_force_on_word_names(spark, seed):
    rng = random.Random(seed)
    words = ["acme", "inc", "llc", "corp", "tech", "labs", "a", "systems", "kestrel", "vantage", "bio", "x1"]
    cands = _names(rng, 70, words)
    queries = [(f"q{i}", s) for i, s in enumerate(_names(rng, 40, words))]
    assert run(spark, queries, cands) == brute(queries, cands, 5)


def test_top_k_equals_brute_force_on_odd_strings(spark):
    rng = random.Random(5)
    cands = sorted({"".join(rng.choice("abz q9_") for _ in range(rng.randint(1, 12))).strip() for _ in range(80)})
    cands = [c for c in cands if c]
    # Odd queries: empty, a single letter, one sharing no character with any candidate, a long one.
    queries = [("empty", ""), ("one", "a"), ("none", "mmm ooo"), ("long", ("ab " * 30).strip())]
    queries += [(f"r{i}", "".join(rng.choice("abz q9_") for _ in range(rng.randint(1, 12))).strip()) for i in range(25)]
    assert run(spark, queries, cands) == brute(queries, cands, 5)


def test_top_k_with_fewer_candidates_than_k(spark):
    cands = ["alpha", "beta"]
    queries = [("q", "alp"), ("e", "")]
    assert run(spark, queries, cands) == brute(queries, cands, 5)


def test_top_k_with_a_hot_shared_word(spark):
    rng = random.Random(21)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Sixty candidates of one length share "inc"; queries 1.5x shorter or longer tie at the word floor.
    cands = sorted({"".join(rng.choice(letters) for _ in range(5)) + " inc" for _ in range(60)})
    cands += ["inc", "incorporated inc", "zzz"]
    queries = [("short", "inc"), ("long", "acme widgets of america inc"), ("mid", "kestrel inc"),
               ("far", "inc " + "q" * 80)]
    assert run(spark, queries, cands) == brute(queries, cands, 5)


def test_void_candidates_equal_brute_force_on_landed_tables(spark, sf0001):

    from tenderlake.functions.names import drop_latin1, match_key, normalize_name
    from tenderlake.plans import awards
    from tenderlake.sources.tables import load

    void = awards.void_firms(spark, sf0001).cache()
    cands = awards.review_candidates(load(spark, sf0001, "award_dump"))
    firm_rows = void.select("firm", match_key(drop_latin1(normalize_name("firm"))).alias("p")).collect()
    cand_rows = cands.select("candidate", "cand_p").collect()
    got = {}
    for r in awards.ranked_candidates(void, cands).collect():
        got.setdefault(r["firm"], []).append((r["rank"], r["candidate"], r["score"]))
    for f in firm_rows:
        ranked = sorted((-weighted_ratio(f["p"], c["cand_p"]), c["candidate"]) for c in cand_rows)[:5]
        want = [(i + 1, c, -s) for i, (s, c) in enumerate(ranked)]
        assert sorted(got.get(f["firm"], [])) == want
    assert void.count() == len(firm_rows) > 0


def test_top_k_without_candidates_or_queries(spark):
    assert run(spark, [("q", "acme")], []) == {}
    assert run(spark, [], ["acme", "beta"]) == {}


def test_top_k_with_every_join_salted(spark, monkeypatch):
    from tenderlake.operators import fuzzy

    # Every token and word counts as hot, so all joins run salted.
    monkeypatch.setattr(fuzzy, "SALT_ROWS", 1)
    rng = random.Random(8)
    letters = "abcdefghij"
    cands = sorted({"".join(rng.choice(letters) for _ in range(4)) + " inc" for _ in range(30)})
    queries = [("short", "inc"), ("long", "acme widgets of america inc"), ("mid", "bead inc"), ("odd", "j")]
    assert run(spark, queries, cands) == brute(queries, cands, 5)


def test_top_k_in_many_blocks_of_like_names(spark, monkeypatch):
    from tenderlake.operators import fuzzy

    # Made-up names in clusters of near spellings, so that the k-th best score is anything up to 100; some repeat a word, some are long.
    monkeypatch.setattr(fuzzy, "BLOCK", 64)
    rng = random.Random(13)
    words = ["kestrel", "vantage", "granite", "fathom", "labs", "inc", "llc", "of", "optics", "7", "é漢", "incorporated"]
    names = {" ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 5, 12]))) for _ in range(40)}
    for name in sorted(names):
        for _ in range(rng.choice([0, 2, 8])):
            at = rng.randrange(len(name))
            names.add((name[:at] + rng.choice("abz") + name[at + rng.choice([0, 1]):]).strip())
    names = sorted(names)
    assert len(names) > 128
    queries = [(f"q{i}", s) for i, s in enumerate(names[::3] + ["kestrel vantage labs", "kestrel vantage labs", "zq"])]
    assert run(spark, queries, names) == brute(queries, names, 5)


def test_pairs_are_formed_inside_tasks(spark):
    # However many names share letters, none of their pairs is shuffled or stored: only each query's best are.
    rng = random.Random(2)
    names = ["".join(rng.choice("abcdef") for _ in range(12)) for _ in range(400)]
    block = topk.block_top(5)
    left = pa.table({"qid": names[:200], "q": names[:200], "score": pa.array([0] * 200, pa.int32()), "last": pa.array([None] * 200, pa.string())})
    got = block(left, pa.table({"cid": names[200:], "k": names[200:]}))
    assert got.num_rows == 5 * 200
