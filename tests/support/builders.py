"""Builders for input rows. All names, codes and contact details in the tests are synthetic."""

import csv
import hashlib
import io
import json
import zipfile
from collections.abc import Sequence
from datetime import date
from xml.sax.saxutils import escape

from innledger.sources.vocabulary import (
    CODE_KEY,
    EXTRACT_TITLES,
    HOUSING_NUMBER_KEYS,
    HOUSING_TEXT_KEYS,
    MEASURE_KEYS,
    TAX_TEXT_KEYS,
)
from tests.support.tables import utc

NAN = float("nan")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def bronze_row(payload: dict | str, period: str, at: str | None = None) -> dict:
    """Build a row for either bronze table. The ingestion time `at` defaults to the 15th of the period's month."""
    raw_json = (
        payload
        if isinstance(payload, str)
        else json.dumps(payload, ensure_ascii=False, sort_keys=True)
    )
    period_date = date.fromisoformat(period)
    return {
        "period_date": period_date,
        "period_quarter": period_date,
        "which": "latest",
        "source_url": "https://source.example",
        "source_file": "test",
        "raw_json": raw_json,
        "record_hash": sha256(raw_json),
        "ingested_at": utc(at or f"{period_date.replace(day=15)} 02:00"),
    }


def housing_row(
    code, name, period: str = "2025-08-01", at: str | None = None, **columns
) -> dict:
    """Build a bronze housing register row from values keyed by silver column name."""
    json_keys = HOUSING_TEXT_KEYS | HOUSING_NUMBER_KEYS
    payload = {
        json_keys[column]: value for column, value in {"name": name, **columns}.items()
    }
    return bronze_row({CODE_KEY: code, **payload}, period, at)


def tax_row(
    code, year, period: str = "2025-10-01", at: str | None = None, **columns
) -> dict:
    """Build a bronze tax row from values keyed by silver column name. Measures list up to four quarterly values."""
    payload = {"Registry code": code, "Year": year}
    for column, value in columns.items():
        if isinstance(value, list):
            payload |= {
                MEASURE_KEYS[column, quarter]: amount
                for quarter, amount in enumerate(value, 1)
            }
        else:
            payload[TAX_TEXT_KEYS[column]] = value
    return bronze_row(payload, period, at)


def company_version(
    code, valid_from: str, valid_to: str | None = None, **columns
) -> dict:
    contact_defaults = dict.fromkeys(("website", "email", "phone", "address"), "")
    return {
        "registry_code": code,
        **contact_defaults,
        **columns,
        "valid_from": utc(valid_from),
        "valid_to": valid_to and utc(valid_to),
    }


def accommodation_version(
    code, name, valid_from: str, valid_to: str | None = None, **columns
) -> dict:
    key_columns = {
        "accommodation_bk": f"{code}|{name or ''}",
        "property_bk": code,
        "name": name,
    }
    return {
        **key_columns,
        **columns,
        "valid_from": utc(valid_from),
        "valid_to": valid_to and utc(valid_to),
    }


def register_file(file_id: int, run_at: str, content: bytes) -> dict:
    return {
        "file_id": file_id,
        "run_at": utc(run_at),
        "source_url": f"https://f.example/{file_id}",
        "content": content,
    }


def tax_page(
    page_id: int, run_at: str, which: str, html: str = "", **hrefs: str
) -> dict:
    """Build a tax page row containing `html` followed by a link for each extract in `hrefs`."""
    links = "".join(
        f'<a href="{href}" title="{EXTRACT_TITLES[name]}">CSV</a>'
        for name, href in hrefs.items()
    )
    page_url = f"https://p.example/{page_id}"
    return {
        "page_id": page_id,
        "run_at": utc(run_at),
        "which": which,
        "page_url": page_url,
        "html": html + links,
    }


def csv_text(*rows: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def workbook(*rows: Sequence) -> bytes:
    """Build an XLSX workbook with shared-string and numeric cells, omitting cells that are None."""
    shared_strings, xml_rows = [], []
    for row_number, row in enumerate(rows, 1):
        cells = []
        for col_index, value in enumerate(row):
            cell_ref = (
                f"{'A' * (col_index // 26)}{chr(ord('A') + col_index % 26)}{row_number}"
            )
            if isinstance(value, str):
                cells.append(
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif value is not None:
                cells.append(f'<c r="{cell_ref}"><v>{value}</v></c>')
        xml_rows.append(f"<row>{''.join(cells)}</row>")
    return raw_workbook("".join(xml_rows), "".join(shared_strings))


def raw_workbook(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet contains `rows_xml` and is stored as sheet2.xml."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" r:id="second"/><sheet name="Notes" r:id="first"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="first" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="second" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="texts" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
