"""Input table schemas and definitions of the two bronze feeds."""

from dataclasses import dataclass

_LINEAGE_FIELDS = "source_url STRING, source_file STRING, raw_json STRING, record_hash STRING, ingested_at TIMESTAMP"
_VALIDITY_FIELDS = "valid_from TIMESTAMP, valid_to TIMESTAMP"

SCHEMAS = {
    "housing_files": "file_id BIGINT, run_at TIMESTAMP, source_url STRING, content BINARY",
    "tax_pages": "page_id BIGINT, run_at TIMESTAMP, which STRING, page_url STRING, html STRING",
    "tax_files": "file_url STRING, csv_text STRING",
    "housing_raw": f"period_date DATE, {_LINEAGE_FIELDS}",
    "tax_raw": f"period_quarter DATE, which STRING, {_LINEAGE_FIELDS}",
    "tax_mirror": f"period_quarter DATE, which STRING, {_LINEAGE_FIELDS}",
    "company_snapshot": (
        "registry_code STRING, name STRING, activity STRING, website STRING, email STRING, phone STRING, "
        f"address STRING, municipality STRING, county STRING, {_VALIDITY_FIELDS}"
    ),
    "accommodation_snapshot": (
        "accommodation_bk STRING, property_bk STRING, name STRING, category STRING, type STRING, stars INT, "
        f"booking_link STRING, facebook STRING, instagram STRING, tiktok STRING, seasonal_flag STRING, {_VALIDITY_FIELDS}"
    ),
}


@dataclass(frozen=True)
class Feed:
    """A data source for the bronze layer.

    Each load overwrites one time `unit`, whose start date is stored in the `period` column. The `origin`
    columns track a record's lineage; if it has multiple origins, the minimum is kept.
    """

    name: str
    table: str
    period: str
    unit: str
    source_file: str
    origin: tuple[str, ...]


HOUSING = Feed(
    "housing",
    "housing_raw",
    "period_date",
    "month",
    "housing_download",
    ("source_url",),
)
TAX = Feed(
    "tax",
    "tax_raw",
    "period_quarter",
    "quarter",
    "tax_download",
    ("source_url", "which"),
)
FEEDS = (HOUSING, TAX)
