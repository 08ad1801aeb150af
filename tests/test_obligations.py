"""Obligated money with its subtotals, on made-up modifications."""

from decimal import Decimal

from tenderlake.plans.obligations import LEVELS, obligations
from tenderlake.schemas import TABLES


def test_repeats_count_once_and_sums_are_exact(spark):
    schema = TABLES["contract_mods"]
    first = {"url": "a", "award_id": "1", "funding_request": "Navy", "state": "NV", "signed_date": "01/02/2020", "obligated_amount": "$0.10", "legal_business_name": "Alder"}
    made = [first, first, {**first, "url": "b", "obligated_amount": "-$0.30"}, {**first, "url": "c", "ref_idv_id": "N/A", "obligated_amount": " $90,071,992,547,409.93 ", "state": "n/a"},
            {**first, "url": "d", "ref_idv_id": "V", "obligated_amount": "1.005", "signed_date": "soon", "legal_business_name": None}, {**first, "url": "e", "award_id": "NULL"}]
    mods = spark.createDataFrame([tuple({**row, "row_ord": k}.get(c) for c in schema.fieldNames()) for k, row in enumerate(made)], schema)
    got = {tuple(r[:4]): tuple(r[4:]) for r in obligations(mods).collect()}
    total = Decimal("90071992547409.73")
    assert got["", None, None, None] == (4, 2, 1, total, 1)
    assert got["state", None, "NV", None] == (3, 2, 1, Decimal("-0.20"), 1)
    assert got["state", None, None, None] == (1, 1, 1, Decimal("90071992547409.93"), 0)
    assert got["funding_request,state,year", "Navy", "NV", None] == (1, 1, 0, Decimal("0.00"), 1)
    levels = {key[0] for key in got}
    assert len(levels) == 2 ** len(LEVELS)
    for level in levels:
        rows = [r for key, r in got.items() if key[0] == level]
        assert (sum(r[0] for r in rows), sum(r[3] for r in rows), sum(r[4] for r in rows)) == (4, total, 1)
