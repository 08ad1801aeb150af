"""Differences between fetched pages and the table held, on made-up records."""

from datetime import datetime

from tenderlake.plans.changes import FIELDS, changed_fields

TEXT = ", ".join(f"{c} {'boolean' if c == 'has_socio_data' else 'string'}" for c in FIELDS)


def records(spark, keys, rows):
    return spark.createDataFrame([(*key, *[values.get(c) for c in FIELDS]) for key, values in rows], f"{keys}, {TEXT}")


def test_new_records_and_changed_fields(spark):
    held = records(spark, "url string, row_ord long", [
        (("a", 1), {"city": "Elko"}), (("a", 2), {"city": "Reno", "state": "N/A", "has_socio_data": True, "dban": "x"}),
        (("same", 3), {"city": None}), (("gone", 4), {}), (("A", 5), {"city": "Reno"})])
    day = datetime(2025, 1, 1), datetime(2025, 1, 2)
    fresh = records(spark, "url string, fetch_id long, fetched_at timestamp_ntz", [
        (("a", 7, day[1]), {"city": "reno", "state": "", "has_socio_data": False, "dban": "NULL"}), (("a", 9, day[0]), {"city": "old"}), (("a", 6, day[1]), {"city": "tie"}),
        (("same", 8, day[0]), {"city": "nan"}), (("new", 5, day[0]), {"city": "Reno"})])
    got = {tuple(r) for r in changed_fields(held, fresh).collect()}
    assert got == {("a", 7, "city", "Reno", "reno"), ("a", 7, "has_socio_data", "true", "false"), ("a", 7, "dban", "x", None), ("new", 5, "url", None, "new")}


def test_records_against_themselves(spark):
    rows = [(("a", 1), {"city": " Reno", "has_socio_data": False}), (("b", 2), {})]
    fresh = records(spark, "url string, fetch_id long, fetched_at timestamp_ntz", [((*key, datetime(2025, 1, 1)), v) for key, v in rows])
    assert changed_fields(records(spark, "url string, row_ord long", rows), fresh).isEmpty()
