"""Test parsing of register files, tax pages and tax extracts against a pure-Python reference."""

from collections import defaultdict

import pytest

from innledger.sources.decoders import register_file_chunks
from innledger.sources.register_files import (
    housing_file_records,
    housing_file_routing,
    housing_header_mapping,
)
from innledger.sources.tax_extracts import tax_extract_union, tax_link_resolution
from innledger.sources.vocabulary import CODE_KEY
from tests.support import plain_loads as plain
from tests.support.builders import raw_workbook, sha256
from tests.support.tables import assert_same_rows, to_dicts, read_rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_housing_files(folder: str) -> dict[int, tuple]:
    return {
        file["file_id"]: plain.parse_file(file["content"])
        for file in read_rows(folder, "housing_files")
    }


def with_canonical_json(rows: list[dict]) -> list[dict]:
    """Canonicalize `raw_json` after asserting that equal records serialize identically, without Unicode escapes."""
    serializations = defaultdict(set)
    for row in rows:
        serializations[plain.to_canonical_json(row["raw_json"])].add(row["raw_json"])
        assert "\\u" not in row["raw_json"]
    assert all(len(variants) == 1 for variants in serializations.values())
    return [
        row | {"raw_json": plain.to_canonical_json(row["raw_json"])} for row in rows
    ]


def test_routing(spark, folder):
    expected = [
        {
            "file_id": file_id,
            "file_format": file_format,
            "encoding": encoding,
            "readable": rows is not None,
            "columns_cnt": rows and len(rows[0]),
            "records_cnt": rows and len(rows) - 1,
        }
        for file_id, (file_format, encoding, rows) in parse_housing_files(
            folder
        ).items()
    ]
    assert_same_rows(housing_file_routing(spark, folder), expected)


def test_header_mapping(spark, folder):
    expected = []
    for file_id, (_, _, rows) in parse_housing_files(folder).items():
        for column_no, raw in enumerate(rows[0] if rows else [], 1):
            header = plain.stable_header(raw)
            mapping = {
                "column_no": column_no,
                "raw_header": raw,
                "header": header,
                "changed": header != raw,
            }
            expected.append({"file_id": file_id, **mapping})
    assert_same_rows(housing_header_mapping(spark, folder), expected)


def test_register_records(spark, folder):
    expected = [
        {
            "file_id": file_id,
            "record_no": record_no,
            "raw_json": plain.to_canonical_json(record),
            "registry_code": record.get(CODE_KEY),
            "name": record.get("Turismiobjekti nimi"),
            "features": record.get("Omadused ja üldine varustus"),
            "beds": record.get("Voodikohad"),
            "clamped_cnt": clamped_cnt,
        }
        for file_id, (_, _, rows) in parse_housing_files(folder).items()
        for record_no, (record, clamped_cnt) in enumerate(
            plain.clean_register_records(rows or []), 1
        )
    ]
    actual = to_dicts(housing_file_records(spark, folder))
    assert all(row.pop("record_hash") == sha256(row["raw_json"]) for row in actual)
    assert_same_rows(with_canonical_json(actual), expected)


def test_link_resolution(spark, folder):
    columns = ("page_id", "extract_name", "href", "file_found", "needed")
    expected = [
        {column: link[column] for column in columns} for link in plain.links(folder)
    ]
    assert_same_rows(tax_link_resolution(spark, folder), expected)


def test_extract_union(spark, folder):
    expected = [
        {
            "page_id": link["page_id"],
            "extract_name": link["extract_name"],
            "raw_json": plain.to_canonical_json(record),
            "name": record["Name"],
            "company_type": record["Type"],
            **plain.tax_highlights(record),
        }
        for link in plain.links(folder)
        for record in link["records"]
    ]
    assert_same_rows(
        with_canonical_json(to_dicts(tax_extract_union(spark, folder))), expected
    )


def test_decodes_workbook_cell_types():
    shared_strings = (
        "<si><r><t>Ri</t></r><r><rPr/><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>Inline</t></is></c><c r="AA1" t="str"><v>Far</v></c></row>'
        '<row><c r="B2"><v>1.20E1</v></c><c r="C2"><v>0.5</v></c><c r="AZ2" s="1"/></row>'
    )
    metadata, chunk = register_file_chunks(raw_workbook(rows_xml, shared_strings))
    assert metadata["header"] == ["Rich", "Inline", *[""] * 24, "Far"]
    assert chunk["records"] == [["", "12", "0.5"]]


# Synthetic, deliberately malformed files.
@pytest.mark.parametrize(
    "content",
    [
        b"PK\x03\x04",
        raw_workbook(""),
        raw_workbook("<row>"),
        raw_workbook('<row><c t="s"><v>9</v></c></row>'),
        b'"open header',
        b"a\n" + b"1\n" * 2000 + b"1,2\n",
    ],
    ids=[
        "no archive",
        "no rows",
        "broken XML",
        "missing string",
        "open quote",
        "late surplus cell",
    ],
)
def test_malformed_file_yields_no_records(content):
    (metadata,) = register_file_chunks(content)
    assert "header" not in metadata


def test_large_csv_field_is_not_truncated():
    _, chunk = register_file_chunks(b'list\n"' + b"sauna,\n" * 100_000 + b'"')
    assert chunk["records"] == [["sauna,\n" * 100_000]]
