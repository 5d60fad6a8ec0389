"""Pure-Python reference implementation of the decoding and loading rules, processing one file and run at a time."""

import html
import io
import json
import re
import unicodedata
import zipfile
from dataclasses import dataclass, field
from datetime import date

from innledger.sources.vocabulary import (
    CAPACITY_KEYS,
    CODE_HEADERS,
    CODE_KEY,
    EXTRACT_TITLES,
    MEASURE_KEYS,
)
from tests.support.builders import sha256
from tests.support.tables import read_rows

_TAX_NUMBERS = ("Year", *MEASURE_KEYS.values())
_TAX_KEYS = (
    "Data date",
    "Registry code",
    "Name",
    "Type",
    "County",
    "Activity",
    *_TAX_NUMBERS,
)


@dataclass
class ReferenceRun:
    """Input counts and records for one load run. Each record is a (canonical JSON, source metadata) pair."""

    period: date
    inputs_cnt: int = 0
    bad_inputs_cnt: int = 0
    records: list[tuple[str, tuple]] = field(default_factory=list)

    @property
    def failed(self) -> bool:
        return self.bad_inputs_cnt > 0 or not self.records


def to_canonical_json(record: dict | str) -> str:
    """Serialise a dict or JSON string canonically. Strings keep their key order so tests can detect unsorted keys."""
    fields = (
        json.loads(record, parse_int=float)
        if isinstance(record, str)
        else dict(sorted(record.items()))
    )
    return json.dumps(fields, ensure_ascii=False)


def parse_number(cell: str | None) -> float | None:
    return (
        float(cell) + 0.0
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell or "")
        else None
    )


def parse_csv(text: str) -> list[list[str]]:
    rows, cells = [], []
    for quoted, unquoted, delimiter in re.findall(
        r'(?:("(?:[^"]|"")*+")|([^,\r\n]*))(,|\r?\n)', text + "\n"
    ):
        if unquoted.startswith('"'):
            raise ValueError("open quote")
        cells.append(quoted[1:-1].replace('""', '"') or unquoted)
        if delimiter != ",":
            if cells != [""] or quoted:
                rows.append(cells)
            cells = []
    return rows


def parse_workbook(content: bytes) -> list[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    rel_id = re.search(r'r:id="(\w+)"', archive.read("xl/workbook.xml").decode())[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*(worksheets/[^"]+)',
        archive.read("xl/_rels/workbook.xml.rels").decode(),
    )[1]
    shared_strings = re.findall(
        r"(?s)<t\b[^>]*>(.*?)</t>", archive.read("xl/sharedStrings.xml").decode()
    )
    rows = []
    for row_xml in re.findall(
        r"<row.*?</row>", archive.read(f"xl/{sheet_path}").decode()
    ):
        cells = {}
        for col_letters, shared_attr, value in re.findall(
            r'<c r="([A-Z]+)\d+"( t="s")?><v>(.*?)</v>', row_xml
        ):
            col_index = 26 * (len(col_letters) - 1) + ord(col_letters[-1]) - ord("A")
            cells[col_index] = (
                html.unescape(shared_strings[int(value)])
                if shared_attr
                else value.removesuffix(".0")
            )
        rows.append([cells.get(col_index, "") for col_index in range(max(cells) + 1)])
    return rows


def parse_file(content: bytes) -> tuple[str, str | None, list[list[str]] | None]:
    """Parse a register file into (format, encoding, rows), where rows is None if the file is unreadable."""
    is_workbook = content[:4] == b"PK\x03\x04"
    is_utf8 = content.decode(errors="ignore").encode() == content
    try:
        text = content.decode("utf-8-sig" if is_utf8 else "latin-1")
        rows = parse_workbook(content) if is_workbook else parse_csv(text)
    except (ValueError, zipfile.BadZipFile):
        rows = []
    is_readable = rows and all(len(row) <= len(rows[0]) for row in rows)
    format_and_encoding = (
        ("workbook", None)
        if is_workbook
        else ("csv", "utf-8" if is_utf8 else "latin-1")
    )
    return *format_and_encoding, rows if is_readable else None


def stable_header(raw: str) -> str:
    header = unicodedata.normalize("NFKC", raw).replace(" ", " ").strip()
    return CODE_KEY if header.lower() in CODE_HEADERS else header


def _cells_by_header(header: list[str], row: list[str]) -> dict:
    padded = zip(header, row + [""] * len(header), strict=False)
    return {key: None if cell in ("", "NaN") else cell for key, cell in padded}


def clean_register_records(rows: list[list[str]]) -> list[tuple[dict, int]]:
    """Return each cleaned record with the number of capacity values clamped to zero."""
    records = []
    for row in rows[1:]:
        record = _cells_by_header([*map(stable_header, rows[0])], row)
        capacities = {
            key: parse_number(record[key])
            for key in CAPACITY_KEYS.values()
            if key in record
        }
        clamped = {
            key: 0.0 for key, value in capacities.items() if value is None or value < 0
        }
        records.append((record | capacities | clamped, len(clamped)))
    return records


def find_link(page_html: str, title: str) -> str | None:
    visible_html = re.sub(r"(?s)<!--.*?-->|<script>.*?</script>", "", page_html)
    for tag in re.findall(r"""(?i)<a\s((?:"[^"]*"|'[^']*'|[^>])*)>""", visible_html):
        pairs = re.findall(r"""([\w-]+)=("[^"]*"|'[^']*')""", tag)
        attributes = {name.lower(): html.unescape(value[1:-1]) for name, value in pairs}
        if "href" in attributes and attributes.get("title", "").strip() == title:
            return attributes["href"]
    return None


def links(folder: str) -> list[dict]:
    """Return one row per page and extract, with its link and, if required and downloaded, its parsed records."""
    csv_by_url = {
        row["file_url"]: row["csv_text"] for row in read_rows(folder, "tax_files")
    }
    link_rows = []
    for page in read_rows(folder, "tax_pages"):
        for extract, other_extract in (
            ("latest", "historical"),
            ("historical", "latest"),
        ):
            href = find_link(page["html"], EXTRACT_TITLES[extract])
            is_required = page["which"] != other_extract
            rows = parse_csv(csv_by_url.get(href, "")) if is_required else []
            records = [_parse_tax_record(rows[0], row) for row in rows[1:]]
            link = {
                "extract_name": extract,
                "href": href,
                "file_found": href in csv_by_url,
                "needed": is_required,
            }
            link_rows.append(page | link | {"records": records})
    return link_rows


def _parse_tax_record(header: list[str], row: list[str]) -> dict:
    record = dict.fromkeys(_TAX_KEYS) | _cells_by_header(header, row)
    return record | {
        key: parse_number(record[key])
        for key in _TAX_NUMBERS
        if parse_number(record[key]) is not None
    }


def tax_highlights(record: dict) -> dict:
    year = record["Year"]
    turnovers = [
        value
        for key, value in record.items()
        if key.startswith("Turnover") and isinstance(value, float)
    ]
    return {
        "registry_code": record["Registry code"],
        "year": int(year) if isinstance(year, float) and year.is_integer() else None,
        "turnover_eur": float(sum(turnovers)),
    }


def housing_runs(folder: str) -> dict:
    runs = {}
    for file in read_rows(folder, "housing_files"):
        run = runs.setdefault(
            file["run_at"], ReferenceRun(file["run_at"].date().replace(day=1))
        )
        rows = parse_file(file["content"])[2]
        run.inputs_cnt += 1
        run.bad_inputs_cnt += rows is None
        run.records += [
            (to_canonical_json(record), (file["source_url"],))
            for record, _ in clean_register_records(rows or [])
        ]
    return dict(sorted(runs.items()))


def tax_runs(folder: str) -> dict:
    runs, link_rows = {}, links(folder)
    for page_links in zip(link_rows[::2], link_rows[1::2], strict=True):
        run_at, source_metadata = page_links[0]["run_at"], (
            page_links[0]["page_url"],
            page_links[0]["which"],
        )
        run = runs.setdefault(
            run_at, ReferenceRun(date(run_at.year, (run_at.month - 1) // 3 * 3 + 1, 1))
        )
        run.inputs_cnt += 1
        run.bad_inputs_cnt += any(
            link["needed"] and not link["file_found"] for link in page_links
        )
        run.records += [
            (to_canonical_json(record), source_metadata)
            for link in page_links
            for record in link["records"]
        ]
    return dict(sorted(runs.items()))


def build_expected_bronze(folder: str, source: str) -> list[dict]:
    """Apply a source's successful runs to its bronze table in order, each overwriting its period."""
    runs = housing_runs(folder) if source == "housing" else tax_runs(folder)
    period_col = "period_date" if source == "housing" else "period_quarter"
    bronze_rows = read_rows(folder, f"{source}_raw")
    for run_at, run in runs.items():
        if not run.failed:
            bronze_rows = [row for row in bronze_rows if row[period_col] != run.period]
            for raw_json, source_metadata in dict(
                sorted(run.records, reverse=True)
            ).items():
                lineage = {
                    period_col: run.period,
                    "source_file": f"{source}_download",
                    "ingested_at": run_at,
                }
                lineage |= dict(
                    zip(("source_url", "which"), source_metadata, strict=False)
                )
                bronze_rows.append(
                    lineage | {"raw_json": raw_json, "record_hash": sha256(raw_json)}
                )
    return bronze_rows
