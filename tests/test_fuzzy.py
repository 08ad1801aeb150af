"""The pruned best-match join equals the brute-force argmax, ties included."""

import random

from pyspark.sql import functions as F

from tenderlake.functions.similarity import ratio
from tenderlake.operators import fuzzy


def brute(queries, candidates):
    out = {}
    for qid, q in queries:
        best = None
        for cid, k, order in candidates:
            sc = ratio(q, k)
            if best is None or sc > best[1] or (sc == best[1] and order < best[2]):
                best = (cid, sc, order)
        out[qid] = (best[0], best[1])
    return out


def _random_names(rng, n, alphabet="abcdeg xy"):
    names = set()
    while len(names) < n:
        names.add("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))))
    return sorted(names)


def test_best_match_equals_brute_force(spark):
    rng = random.Random(11)
    qs = [(f"q{i}", s) for i, s in enumerate(_random_names(rng, 60))]
    keys = _random_names(rng, 50)
    rng.shuffle(keys)
    cs = [(i, k, 1000 - i) for i, k in enumerate(keys)]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long")
    got = {r["qid"]: (r["cid"], r["score"]) for r in fuzzy.best_match(qdf, cdf).collect()}
    assert got == brute(qs, cs)


def test_matches_above_a_score(spark):
    rng = random.Random(5)
    qs = [(f"q{i}", s) for i, s in enumerate(_random_names(rng, 40, "abcdefghij "))]
    cs = [(i, k, i) for i, k in enumerate(_random_names(rng, 40, "abcdefghij "))]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long")
    got = {r["qid"]: (r["cid"], r["score"]) for r in fuzzy.best_match(qdf, cdf, above=70).collect()}
    expected = {q: v for q, v in brute(qs, cs).items() if v[1] > 70}
    assert got == expected


def test_threshold_pairs_complete(spark):
    keys = ["acme tools", "acme tool", "acme tols", "zeta labs", "zeta lab", "other"]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string")
    got = {(r["a"], r["b"], r["score"]) for r in fuzzy.threshold_pairs(df, 90).collect()}
    expected = {(a, b, ratio(a, b)) for a in keys for b in keys if a < b and ratio(a, b) >= 90}
    assert got == expected


def test_partitioning_does_not_change_result(spark):
    rng = random.Random(3)
    qs = [(f"q{i}", s) for i, s in enumerate(_random_names(rng, 30))]
    cs = [(i, k, i % 7) for i, k in enumerate(_random_names(rng, 30))]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long").withColumn("ord", F.col("ord") * 100 + F.col("cid"))
    a = sorted(fuzzy.best_match(qdf.repartition(1), cdf.repartition(1)).collect())
    b = sorted(fuzzy.best_match(qdf.repartition(7), cdf.repartition(5)).collect())
    assert a == b


def test_best_match_report_accounts_for_every_query(spark):
    rng = random.Random(4)
    qs = [(f"q{i}", s) for i, s in enumerate(_random_names(rng, 40)) if s]
    cs = [(i, k, i) for i, k in enumerate(_random_names(rng, 30))]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long")
    steps = []
    got = {r["qid"]: (r["cid"], r["score"]) for r in fuzzy.best_match(qdf, cdf, report=steps).collect()}
    assert got == brute(qs, cs)
    assert [r["step"] for r in steps] == ["first guess", "best match"]
    for r in steps:
        assert r["pairs_scored"] <= r["pairs_formed"] <= r["all_pairs"] == len(qs) * len(cs)


def test_best_match_with_every_join_salted(spark, monkeypatch):
    # Every token counts as hot on both sides, so the token joins run split both ways.
    monkeypatch.setattr(fuzzy, "SALT_ROWS", 1)
    rng = random.Random(12)
    qs = [(f"q{i}", s) for i, s in enumerate(_random_names(rng, 30))]
    cs = [(i, k, 500 - i) for i, k in enumerate(_random_names(rng, 25))]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long")
    got = {r["qid"]: (r["cid"], r["score"]) for r in fuzzy.best_match(qdf, cdf).collect()}
    assert got == brute(qs, cs)


def test_best_match_of_respelled_names(spark):
    # Made-up company names with the usual kinds of respelling, and strangers among them.
    rng = random.Random(21)
    words = ["acme", "kestrel", "tools", "labs", "research", "dynamics", "quartz", "systems", "marine", "optics", "inc", "llc", "incorporated"]
    names = sorted({" ".join(rng.sample(words, rng.randint(1, 4))) for _ in range(90)})
    cs = [(i, k, (i * 37) % 1000) for i, k in enumerate(names)]

    def respelled(name):
        at = rng.randrange(len(name))
        return rng.choice([name, name[:at] + name[at + 1:], name[:at] + rng.choice("xyz") + name[at:], name.replace("inc", "incorporated"), name[::-1]])

    qs = [(f"q{i}", q) for i, q in enumerate(sorted({respelled(n) for n in names} | {"zz", "0123456789"}))]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long")
    got = {r["qid"]: (r["cid"], r["score"]) for r in fuzzy.best_match(qdf, cdf).collect()}
    assert got == brute(qs, cs)


def test_names_in_many_blocks(spark, monkeypatch):
    # Made-up names: equal ones, long ones, rare letters, and more of them than a block holds.
    monkeypatch.setattr(fuzzy, "BLOCK", 16)
    rng = random.Random(8)
    names = sorted({"".join(rng.choice("abcde é漢7") for _ in range(rng.choice([3, 9, 70, 130]))).strip() for _ in range(90)})
    cs = [(i, k, (i * 37) % 1000) for i, k in enumerate(names[::2])]
    qs = [(f"q{i}", q) for i, q in enumerate(sorted({n[:-1] + rng.choice("ab") for n in names} | set(names[::4])))]
    qdf = spark.createDataFrame(qs, "qid string, q string")
    cdf = spark.createDataFrame(cs, "cid long, k string, ord long")
    assert {r["qid"]: (r["cid"], r["score"]) for r in fuzzy.best_match(qdf, cdf).collect()} == brute(qs, cs)
    got = {(r["a"], r["b"], r["score"]) for r in fuzzy.threshold_pairs(cdf.selectExpr("cid as id", "k"), 60).collect()}
    assert got == {(a, b, s) for _, a, _ in cs for _, b, _ in cs if a < b and (s := ratio(a, b)) >= 60}


def test_a_block_answers_only_for_queries_that_find_a_match():
    import pyarrow as pa

    left = pa.table({"qid": [1, 2, 3], "q": ["alder works", "birch labs", "zzz"], "t": [80.0, 99.0, 80.0]})
    right = pa.table({"cid": [7, 8], "k": ["alder work", "cedar labs"], "ord": [7, 8]})
    got = fuzzy.block_best(left, right).to_pylist()
    assert [(r["qid"], r["cid"], r["score"]) for r in got] == [(1, 7, 95), (None, None, None)]
    assert got[1]["formed"] >= got[1]["scored"] == 1
