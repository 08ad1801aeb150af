"""Declared schemas of the landed tables and of the records the jobs write.

Identifiers, modification numbers, money and dates stay text: '0001' is an id, not a number,
and amounts such as "$1,234.50" are kept exactly as the source shows them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one contract-modification record, in the order the contract table is written.
CONTRACT_COLUMNS = [
    "url", "solicitation_id", "mod_number", "award_id", "ref_idv_id", "award_type",
    "obligated_amount", "total_obligated_amount", "signed_date", "contracting_office_id",
    "contracting_office", "funding_request_id", "funding_request", "legal_business_name", "dban",
    "city", "state", "unique_entity_id", "has_socio_data", "business_type", "socio_data",
    "line_of_business", "relationship_with_government", "other_government_entities",
    "organization_factors", "educational_entities", "certifications", "description",
]

# Checked-category groups of the new page layout: table-row id -> record column.
CATEGORY_GROUPS = [
    ("busTypestr", "business_type"),
    ("lobtr", "line_of_business"),
    ("relWithFedGovtr", "relationship_with_government"),
    ("otherGovEnttr", "other_government_entities"),
    ("orgFactorstr", "organization_factors"),
    ("eduEnttr", "educational_entities"),
    ("certtr", "certifications"),
]
CATEGORY_COLUMNS = [c for _, c in CATEGORY_GROUPS]

# Single-valued input fields of a contract detail page: element id -> record column.
INPUT_FIELDS = [
    ("PIID", "award_id"),
    ("idvPIID", "ref_idv_id"),
    ("solicitationID", "solicitation_id"),
    ("modNumber", "mod_number"),
    ("obligatedAmount", "obligated_amount"),
    ("signedDate", "signed_date"),
    ("contractingOfficeAgencyID", "contracting_office_id"),
    ("contractingOfficeAgencyName", "contracting_office"),
    ("fundingRequestingAgencyID", "funding_request_id"),
    ("fundingRequestingAgencyName", "funding_request"),
    ("vendorName", "legal_business_name"),
    ("vendorDoingAsBusinessName", "dban"),
    ("vendorCity", "city"),
    ("vendorState", "state"),
    ("UEINumber", "unique_entity_id"),
]
TOTAL_FIELD = ("totalObligatedAmount", "total_obligated_amount")
TOTAL_DEFAULT = "$0.00"

# Labels of an award detail page -> award column.
AWARD_LABELS = [
    ("Agency:", "agency"),
    ("Award Year:", "award_year"),
    ("Amount:", "amount"),
    ("Phase:", "phase"),
    ("Program:", "program"),
    ("Contract:", "contract_id"),
    ("DUNS:", "duns"),
]

# Columns carried by the contract rollup: the value on the last modification row.
ROLLUP_CARRIED = [
    "url", "solicitation_id", "award_type", "contracting_office_id", "contracting_office",
    "funding_request_id", "funding_request", "legal_business_name", "dban", "city", "state",
    "unique_entity_id", "business_type", "socio_data", "line_of_business",
    "relationship_with_government", "organization_factors", "certifications",
]

# Columns of the award table a run writes per matched firm.
AWARD_COLUMNS = [
    "firm", "company", "year", "agency", "amount", "program", "phase", "url", "contract_id", "duns",
]
# Header names of the exported award table, in export order.
AWARD_HEADERS = {
    "firm": "firm", "company": "company", "year": "year", "agency": "agency", "amount": "amount",
    "program": "program", "phase": "phase", "url": "url", "contract_id": "contract ID", "duns": "DUNS",
}


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


CONTRACT_MODS = T.StructType(
    [T.StructField("row_ord", T.LongType(), True)]
    + _text(*CONTRACT_COLUMNS[:18])
    + [T.StructField("has_socio_data", T.BooleanType(), True)]
    + _text(*CONTRACT_COLUMNS[19:])
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

CONTRACT_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("html", T.StringType(), True),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("start", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("html", T.StringType(), True),
])

AWARD_DUMP = T.StructType(
    [T.StructField("row_ord", T.LongType(), True)]
    + _text("company", "award_title", "agency", "branch", "phase", "program",
            "agency_tracking_number", "contract", "proposal_award_date", "solicitation_number")
    + [T.StructField("award_year", T.IntegerType(), True),
       T.StructField("award_amount", T.DoubleType(), True)]
    + _text("duns", "uei", "city", "state", "zip", "abstract")
    + [T.StructField("number_employees", T.IntegerType(), True)]
)

AWARD_SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("keyword", T.StringType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("html", T.StringType(), True),
])

AWARD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("html", T.StringType(), True),
])

NAME_OVERRIDES = T.StructType([
    T.StructField("entry_id", T.LongType(), True),
    T.StructField("firm", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("edited_at", T.TimestampNTZType(), True),
])

TABLES: dict[str, T.StructType] = {
    "contract_mods": CONTRACT_MODS,
    "contract_pages": CONTRACT_PAGES,
    "search_pages": SEARCH_PAGES,
    "award_dump": AWARD_DUMP,
    "award_search_pages": AWARD_SEARCH_PAGES,
    "award_pages": AWARD_PAGES,
    "name_overrides": NAME_OVERRIDES,
}
