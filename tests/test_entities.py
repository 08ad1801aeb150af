"""Entity groups and identifier checks, on made-up names and on the odd rows."""

from tenderlake.functions.missing import MISSING_TOKENS
from tenderlake.plans import entities
from tenderlake.plans.matching import vendor_key
from tenderlake.sources.tables import load

NAMED = "name string, id string"


def plain_groups(vendors, companies, key_of):
    """Groups by merging sets of names until nothing changes."""
    rows = [(n, i, side) for side, named in enumerate((vendors, companies)) for n, i in named if key_of.get(n)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, i, _ in rows:
        parent[root(("name", name))] = root(("key", key_of[name]))
        if i is not None:
            parent[root(("id", i))] = root(("name", name))
    groups = {}
    for name, i, side in rows:
        names, ids = groups.setdefault(root(("name", name)), ({}, set()))
        names.setdefault(name, set()).add(side)
        ids.update({i} - {None})
    return sorted((n, min(names), 0 in sides, 1 in sides, len(names), len(ids)) for names, ids in groups.values() for n, sides in names.items())


def test_groups_follow_long_chains_and_one_shared_identifier(spark):
    chain = [(f"link {k + j}", f"id{k}") for k in range(50) for j in (0, 1)]
    shared = [(f"holder {k}", "COMMON") for k in range(60)]
    vendors = [*chain, *shared, ("Acme, Inc.", None), ("ACME INC", "X1"), ("Alone", None), ("...", "X1")]
    companies = [("acme inc", None), ("Renamed Co", "X1"), ("Holder 7", None), ("link 50", "id49")]
    frames = [spark.createDataFrame(rows, NAMED) for rows in (vendors, companies)]
    keys = {r.name: r.key for r in frames[0].union(frames[1]).select("name", vendor_key("name").alias("key")).collect()}
    got = sorted(map(tuple, entities.group_names(*frames).collect()))
    assert got == plain_groups(vendors, companies, keys)
    assert ("link 0", "link 0", True, False, 51, 50) in got and ("Renamed Co", "ACME INC", False, True, 4, 1) in got


def test_groups_of_the_odd_rows(spark, odd_dir):
    def named(table, name, identifier):
        def clean(v):
            return None if v in MISSING_TOKENS else v
        rows = load(spark, odd_dir, table).select(name, identifier).collect()
        return [(clean(n), clean(i) if i and i.strip() else None) for n, i in rows if clean(n) is not None]

    sides = named("contract_mods", "legal_business_name", "unique_entity_id"), named("award_dump", "company", "uei")
    names = spark.createDataFrame([(n,) for side in sides for n, _ in side], "name string").distinct()
    keys = {r.name: r.key for r in names.select("name", vendor_key("name").alias("key")).collect()}
    assert sorted(map(tuple, entities.entity_groups(spark, odd_dir).collect())) == plain_groups(*sides, keys)


def test_verdicts_on_keywords(spark):
    keywords = spark.createDataFrame([("A", "Alpha, Inc."), ("B", None), ("C", "Other"), ("D", "Delta"), ("E", ""), (" ", "x")], "firm string, keyword string")
    vendors = spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "2"), ("C", "3"), ("D", None), ("D", "9"), ("E", None)], NAMED)
    companies = spark.createDataFrame([("ALPHA INC", "1"), ("Beta", "2"), ("Beta", "2"), ("Gamma", "3")], NAMED)
    got = {r[0]: tuple(r[1:]) for r in entities.check_keywords(keywords, vendors, companies).collect()}
    assert got == {"A": ("Alpha, Inc.", ["ALPHA INC", "Beta"], "confirmed"), "B": ("", ["Beta"], "missed"), "C": ("Other", ["Gamma"], "contradicted"),
                   "D": ("Delta", [], "unknown"), "E": ("", [], "unknown")}
