"""Hand-written edge-case rows for every rule. All data, including the malformed records, is synthetic."""

from innledger.sources.vocabulary import EXTRACT_TITLES
from tests.support.builders import (
    NAN,
    accommodation_version,
    bronze_row,
    company_version,
    csv_text,
    tax_row,
    housing_row,
    register_file,
    tax_page,
    workbook,
)

_INVALID_JSON_OBJECTS = (
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '{"Year": 2024',
    '{"Year": 2024} and more',
    "{'Year': 2024}",
    "{}{}",
)


def build_edge_case_rows() -> dict[str, list[dict]]:
    return {
        "housing_raw": _housing_raw(),
        "tax_raw": _tax_raw(),
        "tax_mirror": _tax_mirror(),
        "company_snapshot": _company_history(),
        "accommodation_snapshot": _accommodation_history(),
        "housing_files": _housing_files(),
        "tax_pages": _tax_pages(),
        "tax_files": _tax_files(),
    }


def _housing_raw() -> list[dict]:
    inn = {
        "type": "Inn",
        "stars": 3,
        "region": " North\t",
        "island": "Ö",
        "address": "1 Quay",
        "beds_total": 10,
    }
    return [
        *(bronze_row(raw_json, "2025-08-01") for raw_json in _INVALID_JSON_OBJECTS),
        bronze_row({}, "2024-01-01"),
        bronze_row(
            {"Extra": [1, {"Voodikohad": NAN}], "Flag": True, "Reg nr": 100},
            "2025-08-01",
        ),
        bronze_row(
            {
                "ettevõtte registrikood": "",
                "Registrikood": 200.0,
                "Teemaviited": "unseen",
            },
            "2025-08-01",
        ),
        bronze_row(
            '{"Reg nr": 1, "Reg nr": 300, "Turismiobjekti nimi": "Twice"}', "2025-08-01"
        ),
        # One accommodation with updates, gaps, duplicates, conflicting records and a late-arriving record.
        *(
            housing_row(100, "Inn", month, **inn)
            for month in ("2025-01-01", "2025-02-01", "2025-02-01", "2025-05-01")
        ),
        housing_row("100.0", "Inn", "2025-07-01", **inn | {"stars": None}),
        housing_row(
            100.0,
            "Inn",
            "2025-08-01",
            **inn | {"beds_total": 12.0},
            amenities=" Sauna;;wifi,\r\n SAUNA ,\tpool",
        ),
        housing_row(
            "100", "Inn", "2025-08-01", **inn | {"beds_total": "14"}, tags="wifi"
        ),
        housing_row(100, "Inn", "2025-09-01", "2026-01-01", **inn | {"type": " Inn "}),
        housing_row(
            100,
            "Inn",
            "2025-10-01",
            **inn,
            company_email=" Desk@Inn.example ",
            company_phone="+1 (555) 010-01",
        ),
        housing_row(
            100,
            "INN",
            "2025-10-01",
            beds_total=-4,
            beds_high_season=5,
            booking_link=" HTTPS://B.example ",
        ),
        housing_row(
            100,
            None,
            "2025-10-01",
            beds_total=3,
            company_address="Õ😀x yz",
            company_email=None,
        ),
        # Business key collision: two different owners produce the same concatenated key.
        housing_row("200|7", "Hut", "2025-08-01", beds_total=5, amenities="stove"),
        housing_row(
            "200",
            "7|Hut",
            "2025-09-01",
            beds_total=6,
            amenities="well",
            booking_link="https://b.example",
        ),
        housing_row(
            200,
            "NaN",
            beds_total=NAN,
            category=NAN,
            type='"NaN"',
            region="x: NaN, y",
            company_phone=155501001.0,
        ),
        housing_row(
            " 300",
            "1.5E10",
            beds_total="10-12",
            rooms_cnt=2.5,
            tent_spots=3e10,
            stars="4*",
            address=" 1 QUAY ",
        ),
        housing_row(
            "RK-300",
            "Дом 😀",
            beds_total=True,
            rooms_cnt="2F",
            company_email="desk@inn.example",
            island="A|B",
        ),
        housing_row(
            300,
            "Zero",
            beds_total=0,
            company_email="@x",
            company_phone="1555",
            company_address="ab",
            region="A|",
        ),
        housing_row(
            400,
            "No taxes",
            beds_total=7,
            company_phone="1-555-01001",
            company_email="none",
        ),
        housing_row(
            500,
            "Dormant",
            beds_total=8,
            company_email="a@b@c.example",
            amenities="stove",
        ),
        housing_row(
            600,
            "Refund",
            beds_total=9,
            beds_low_season=11,
            beds_high_season=9,
            company_email="nobody",
        ),
        housing_row(21999999.0, "Large code", beds_total=1),
        housing_row("unknown", "No digits", beds_total=2),
        housing_row(None, "No code", "2024-11-01", beds_total=2, region="Nowhere"),
        housing_row(NAN, "", beds_total=2),
        # Load periods that are outside the calendar range or fall mid-month.
        housing_row(100, "Inn", "1999-12-01", **inn),
        housing_row(200, "Old", "1999-12-01", **inn),
        housing_row(100, "Inn", "2025-02-20", **inn),
        # Ingestion timestamps exactly 30 minutes and just over 30 minutes apart.
        *(
            housing_row(700, "Slow", at=f"2025-08-20 {time}")
            for time in ("10:10", "10:40", "11:10:00.000001")
        ),
    ]


def _tax_raw() -> list[dict]:
    turnover = [100.0, 200, "300", "400.0"]
    return [
        *(bronze_row(raw_json, "2025-04-01") for raw_json in _INVALID_JSON_OBJECTS),
        tax_row(
            100,
            2023,
            "2024-01-01",
            turnover_eur=[100, 100, 1000.5, 1000],
            company_name="NaNoTech",
            county="Solo",
        ),
        tax_row(
            100,
            2024,
            "2025-01-01",
            turnover_eur=turnover,
            employees_cnt=[2.9, -2.9, "x", NAN],
            county="A ( B )",
        ),
        tax_row(
            100,
            2024,
            "2025-01-01",
            turnover_eur=turnover,
            employees_cnt=[2.9, -2.9, "x", NAN],
            county="A ( B )",
        ),
        tax_row(
            100,
            2024,
            "2025-04-01",
            turnover_eur=turnover,
            employees_cnt=[2.9, -2.9, "x", NAN],
            county="A ( B )",
        ),
        tax_row(
            "100",
            "2024",
            "2025-07-01",
            turnover_eur=[100, NAN, 9.99, 10],
            employees_cnt=[2.1, 0, 5],
            activity="Z",
        ),
        tax_row(
            100,
            2024,
            "2025-01-01",
            "2026-01-01",
            turnover_eur=[1, 2, 3, 4],
            county="(x) C (D) ",
        ),
        tax_row(
            100.0,
            2025.0,
            turnover_eur=[100, 700, 100],
            state_taxes_eur=["withheld", 1e22],
            county="E ( )",
        ),
        tax_row(200, 2025, "2025-07-01", turnover_eur=[50, 60], county="Open ( end"),
        tax_row(200, 2025, turnover_eur=[55, 66, 77]),
        tax_row(2007, 2025, turnover_eur=[5, 6, 7]),
        tax_row("RK-300", 2025, turnover_eur=[10, 20], company_name="Prefixed"),
        tax_row("300 ", 2025, turnover_eur=[30, 40], company_name="Padded"),
        tax_row(300, 2025, turnover_eur=[0, 0]),
        tax_row(500, 2025, "2025-07-01", turnover_eur=[5, 5]),
        tax_row(500, 2025, turnover_eur=[NAN, None, ""]),
        tax_row(600, 2025, turnover_eur=[NAN, -90], labour_taxes_eur=[1]),
        tax_row(
            700, 2025, turnover_eur=[3], employees_cnt=[1, 3e10], state_taxes_eur=[1, 1]
        ),
        tax_row(21999999.0, 2025, turnover_eur=[0.00001, 12345678.9]),
        *(
            tax_row(800, year, turnover_eur=turnover)
            for year in (None, 0, -1, 1999, 2036, 2024.5, 12345, "x")
        ),
        *(
            tax_row(code, 2025, turnover_eur=turnover, company_name="Uncoded")
            for code in (None, NAN, "", ".0", "none")
        ),
        tax_row(900, 2025, "2025-11-05", turnover_eur=turnover),
    ]


def _tax_mirror() -> list[dict]:
    mirrored_row = _tax_raw()[10]
    base_row = _tax_raw()[15]
    return [
        mirrored_row,
        mirrored_row,
        base_row | {"period_quarter": None},
        base_row | {"record_hash": None},
        tax_row(1, 2020) | {"raw_json": None},
        tax_row(2, 2020) | {"raw_json": "{}"},
        dict.fromkeys(mirrored_row),
    ]


def _company_history() -> list[dict]:
    return [
        company_version("2007", "2024-01-01"),
        company_version("2007", "2024-01-01"),
        company_version("2007", "2024-06-01", name=""),
        company_version("100", "2023-06-30", "2023-12-31", name="Starts on a last day"),
        company_version("100", "2023-06-30", "2024-04-01", name="Rival"),
        company_version(
            "100", "2023-06-30 00:00:30", "2023-06-30 00:00:40", name="Brief"
        ),
        company_version("100", "2024-09-30 00:00:01", "2025-01-01", name="After a gap"),
        company_version("100", "2025-01-01", "2025-01-01", name="Empty"),
        company_version("100", "2025-02-01", "2025-01-01", name="Backwards"),
        company_version(
            "200",
            "2020-01-01",
            "2021-01-01",
            email="x@y.example",
            phone=" ",
            address="é",
        ),
        company_version("200", "2021-01-01", "9999-06-01"),
        company_version("400", "2024-01-01", address="Gone from the tax figures"),
        company_version("no digits", "2024-01-01", email="@"),
        company_version(None, "2024-01-01"),
        company_version(None, "2024-02-01", "2024-03-01"),
    ]


def _accommodation_history() -> list[dict]:
    return [
        accommodation_version("100", "Inn", "2024-01-01", "2025-03-31", type="Hostel"),
        accommodation_version("100", "Inn", "2024-01-01", "2025-01-01", type="Motel"),
        accommodation_version("100", "Inn", "2025-06-30", type="Inn", stars=3),
        accommodation_version("100", "Inn", "2025-06-30", type="Inn", stars=3),
        accommodation_version("100", None, "2025-01-01"),
        accommodation_version("100", "Vanished", "2025-01-01", type="\t"),
        # This version is unchanged and stays open, but its null property_bk excludes it from the dimension.
        accommodation_version("600", "Refund", "2025-01-01") | {"property_bk": None},
        accommodation_version("500", "Dormant", "2025-01-01")
        | {"accommodation_bk": None},
    ]


def _housing_files() -> list[dict]:
    header = ["Reg nr", "Turismiobjekti nimi", "Voodikohad", "Märkus"]
    base_row = ["100", "Ööbik", "12", 'a "b",\nc']
    drifted_header = [
        " Märkus",
        "Ｖoodikohad",
        "Turismiobjekti nimi",
        "ETTEVÕTTE REG NR ",
    ]
    capacity_rows = [
        ["1", "NaN", cell, '{"Voodikohad":"1.0"']
        for cell in ("", "NaN", "-3", "many", "-0", "1e2", "2.5")
    ]
    valid_files = [
        csv_text(
            header, base_row, base_row, *capacity_rows, ["short"], ["", "", "", ""]
        ).encode(),
        csv_text(header, base_row).encode("latin-1"),
        (
            "\n\n"
            + csv_text(drifted_header, ['a "b",\nc', "12.0", "Ööbik", "100"])
            + "\r\n"
        ).encode("utf-8-sig"),
        workbook(header, [100.0, "Ööbik", 12, 'a "b",\nc'], [None, None, 2.5]),
        csv_text(["Reg nr", "Registrikood", "", "😀"], ["lost", "kept", "x", "end"])
        .encode()
        .rstrip(),
        csv_text(header).encode(),
        csv_text(header, *([str(code), "Long file"] for code in range(1200))).encode(),
    ]
    invalid_files = [
        b"",
        b"\xef\xbb\xbf\n",
        b'a,b\n1,"open',
        b"a,b\n1,2,3\n",
        workbook(header, base_row)[:200],
    ]
    return [
        *(
            register_file(100 + index, "2026-03-31 23:30", content)
            for index, content in enumerate(valid_files)
        ),
        register_file(
            200, "2026-03-05", csv_text(header, ["5", "Superseded"]).encode()
        ),
        *(
            register_file(300 + index, "2026-03-31 23:45", content)
            for index, content in enumerate(invalid_files)
        ),
        register_file(399, "2026-03-31 23:45", valid_files[1]),
        register_file(400, "2026-04-15", csv_text(header).encode()),
        register_file(500, "2025-02-27", valid_files[1]),
    ]


def _tax_pages() -> list[dict]:
    latest_title = EXTRACT_TITLES["latest"]
    edge_case_html = (
        f'<!-- <a href="old" title="{latest_title}"> --><script>"<a href=\'js\' title=\'{latest_title}\'>"</script>'
        f'<a title="{latest_title}">no target</a><a data-title="{latest_title}" href="data">{latest_title}</a>'
        f'<link href="tag" title="{latest_title}"><a href="case" title="{latest_title.upper()}">'
        f"<A TITLE='&nbsp;{latest_title.replace('(', '&#40;')} ' class='a>b'\nHREF='new?a=1&amp;b=2'>"
    )
    return [
        tax_page(
            100,
            "2026-06-30 23:30",
            "both",
            edge_case_html,
            latest="second",
            historical="past",
        ),
        tax_page(
            101,
            "2026-06-30 23:30",
            "latest",
            latest="new?a=1&amp;b=2",
            historical="not needed",
        ),
        tax_page(
            102, "2026-06-30 23:30", "other", latest="lone header", historical="empty"
        ),
        tax_page(200, "2026-04-15", "historical", historical="past"),
        tax_page(300, "2026-06-30 23:45", "both", latest="past"),
        tax_page(301, "2026-06-30 23:45", "latest", latest="never fetched"),
        tax_page(400, "2026-07-15", "latest", latest="lone header"),
    ]


def _tax_files() -> list[dict]:
    header = ["Registry code", "Name", "Year", "Turnover I qtr", "Turnover II qtr"]
    records = [
        ["100", "A, B", "2025", "12", "withheld"],
        ["100", "A, B", "2025.0", "1.2e1", "withheld", "surplus"],
        ["200.0", "NaN", "2025.5", "-0", "12345678.5"],
        ["007"],
    ]
    return [
        {"file_url": "new?a=1&b=2", "csv_text": csv_text(header, *records) + "\n"},
        {
            "file_url": "past",
            "csv_text": csv_text([*header[::-1], "Note"], [*records[0][::-1], "12"]),
        },
        {"file_url": "lone header", "csv_text": csv_text(header)},
        {"file_url": "empty", "csv_text": ""},
    ]
