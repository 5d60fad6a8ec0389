"""Tests for strict parsing of JSON payloads, numbers and CSV records. The malformed inputs are synthetic."""

import random

import pytest

from innledger.audits.bronze import bronze_schema_drift, bronze_unusable_rows
from innledger.cli import main
from innledger.errors import LoadError
from innledger.parallelism import get_partition_count
from innledger.plans.bronze import bronze_payload_repair
from innledger.plans.loads import load_tax_files, with_tax_summary
from innledger.plans.silver import stg_tax_company_quarter
from innledger.sources.csv_files import read_csv_chunks
from innledger.sources.decoders import extract_chunks, register_file_chunks
from tests.support.builders import bronze_row, raw_workbook
from tests.support.tables import utc, write_tables


def payload(turnover: str = "7", code: str = '"2"') -> str:
    return f'{{"Registry code": {code}, "Year": 2024, "Turnover I qtr": {turnover}}}'


def tax_folder(tmp_path, payloads) -> str:
    return write_tables(
        tmp_path, tax_raw=[bronze_row(text, "2025-01-01") for text in payloads]
    )


def test_json_validation_is_consistent_across_repair_audit_drift_and_staging(
    spark, tmp_path
):
    valid = [
        payload(),
        payload('7, "x": NaN'),
        payload('7, "x": "\\" Infinity INF"'),
        f" {payload()}\n",
    ]
    invalid = [
        payload() + suffix
        for suffix in (
            ', "Name": "x"',
            ",{}",
            ",{}]}",
            '],"x":[1',
            ',"closed":true}',
            "}",
        )
    ]
    invalid += [
        payload(f'7, "x": {token}')
        for token in ("Infinity", "-Infinity", "+INF", "-INF", "tru")
    ]
    invalid += [f"[{payload()}]", "null", "", "7"]
    data_dir = tax_folder(tmp_path, valid + invalid)

    repaired = [
        row.clean_json for row in bronze_payload_repair(spark, data_dir).collect()
    ]
    assert sorted(filter(None, repaired)) == sorted(
        text.replace("NaN", "null") for text in valid
    )
    unusable = {
        row.raw_json: row.reason
        for row in bronze_unusable_rows(spark, data_dir).collect()
    }
    assert unusable == dict.fromkeys(invalid, "unparsable")
    assert bronze_schema_drift(spark, data_dir).where(
        "json_key = 'Year'"
    ).first().rows_cnt == len(valid)
    assert sum(
        row.turnover_eur for row in stg_tax_company_quarter(spark, data_dir).collect()
    ) == 7 * len(valid)


def test_staging_parses_only_finite_decimals_and_preserves_registry_code_digits(
    spark, tmp_path
):
    cases = {
        ('"0x1p3"', "12345678901234567891.0"): ("12345678901234567891", 0),
        ('"1e999"', "10000000000000000001.0"): ("10000000000000000001", 0),
        ("-1e999", "1234.56789012345678901"): ("1234.56789012345678901", 0),
        ('"-1.5e2"', "65740478.0"): ("65740478", -150),
    }
    df = stg_tax_company_quarter(
        spark, tax_folder(tmp_path, (payload(*case) for case in cases))
    )
    assert {
        (row.registry_code, row.turnover_eur)
        for row in df.where("quarter = 1").collect()
    } == {*cases.values()}


def test_bare_carriage_return_is_preserved_in_csv_field():
    content = b'a,b\r\nsauna\rwifi,z\n"x\ry\r\nz",\r\r\n'
    expected = [["sauna\rwifi", "z"], ["x\ry\r\nz", "\r"]]
    assert (
        list(register_file_chunks(content))[1]["records"]
        == next(extract_chunks(content))["records"]
        == expected
    )


def test_formatting_only_workbook_row_is_skipped():
    rows = "".join(
        f"<row>{cells}</row>"
        for cells in ("<c><v>1</v></c>", '<c r="A2" s="3"/>', "", "<c><v>2</v></c>")
    )
    assert list(register_file_chunks(raw_workbook(rows)))[1]["records"] == [["2"]]


def test_split_csv_read_matches_whole_file_read(spark, tmp_path):
    rng, expected = random.Random(1), []
    for file_id in range(40):
        content = (
            "".join(
                rng.choices(['"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "õ"], k=120)
            ).encode()
            + b"\n"
        )
        (tmp_path / f"{file_id}.csv").write_bytes(content)
        expected += [
            (chunk["header"], record)
            for chunk in extract_chunks(content)
            for record in chunk["records"]
        ]
    chunks = read_csv_chunks(spark, [str(tmp_path)], piece_lines=2).collect()
    assert sorted(
        (chunk.header, record) for chunk in chunks for record in chunk.records
    ) == sorted(expected)


def test_task_count_is_bounded_for_many_small_files(spark, tmp_path):
    sc = spark.sparkContext
    file_ids = range(100 * get_partition_count(spark))
    for file_id in file_ids:
        (tmp_path / f"{file_id}.csv").write_text(f'key {file_id}\n"two\nlines"\n')
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        chunks = read_csv_chunks(spark, [str(tmp_path)], piece_lines=4).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    actual = [(chunk.header, record) for chunk in chunks for record in chunk.records]
    assert sorted(actual) == sorted(
        ([f"key {file_id}"], ["two\nlines"]) for file_id in file_ids
    )

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= get_partition_count(spark)


def test_raw_tax_files_are_parsed_with_per_file_headers(warehouse, tmp_path, capsys):
    data_dir = tmp_path / "extracts"
    data_dir.mkdir()
    (data_dir / "lone header.csv").write_bytes(b"Registry code\n")
    with pytest.raises(LoadError, match="no records"):
        load_tax_files(warehouse, [str(data_dir)], utc("2025-12-31"))

    (data_dir / "a.csv").write_bytes(
        b'Registry code,Name,Turnover I qtr\r\n1,"Two\nlines",5\r\n2,B,6'
    )
    (data_dir / "b.csv").write_bytes(
        b"Turnover I qtr,Registry code,Name\n\n6.0,2,B,surplus\n"
    )
    assert (
        main(
            [
                "load-tax",
                warehouse.root,
                "--data",
                str(data_dir),
                "--run-at",
                "2025-12-31",
                "--raw-files",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "2\n"
    stored_rows = with_tax_summary(warehouse.tax_raw.read()).collect()
    actual = {
        (row.registry_code, row.name, row.turnover_eur, row.source_url[-5:], row.which)
        for row in stored_rows
    }
    assert actual == {
        ("1", "Two\nlines", 5, "a.csv", "both"),
        ("2", "B", 6, "a.csv", "both"),
    }
