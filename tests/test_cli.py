"""End-to-end tests of the CLI, invoked as a scheduler would invoke it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from innledger.catalog import discover_queries
from innledger.cli import main
from tests.support.builders import csv_text, tax_page, workbook
from tests.support.tables import write_tables


@pytest.mark.usefixtures("spark")
def test_pipeline_runs_from_raw_files_to_query_output(tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    raw_dir = tmp_path / "files"
    raw_dir.mkdir()
    # The contact details are synthetic.
    header = ["Reg nr", "Turismiobjekti nimi", "Tüüp", "Voodikohad", "Ettevõtte e-post"]
    (raw_dir / "a.csv").write_bytes(
        csv_text(header, ["1", "Öö", "Inn", "10", "desk@inn.example"]).encode("latin-1")
    )
    (raw_dir / "b.xlsx").write_bytes(
        workbook(header, [1, "Öö", "Inn", 10, "desk@inn.example"])
    )
    tax_dir = write_tables(
        tmp_path / "taxes",
        tax_pages=[tax_page(1, "2025-10-15", "both", latest="new")],
        tax_files=[
            {
                "file_url": "new",
                "csv_text": "Registry code,Year,Turnover III qtr\n1,2025,500\n",
            }
        ],
    )

    assert main(["gold", root, "--run-at", "2025-11-16"]) == 1
    assert main(["load-tax", root, "--data", tax_dir, "--run-at", "2025-10-15"]) == 1
    for command in (
        [
            "load-housing",
            root,
            "--data",
            str(raw_dir),
            "--raw-files",
            "--run-at",
            "2025-11-15",
        ],
        [
            "load-tax",
            root,
            "--data",
            tax_dir,
            "--run-at",
            "2025-10-15",
            "--which",
            "latest",
        ],
        ["mirror", root],
        ["silver", root],
        ["gold", root, "--run-at", "2025-11-16"],
        ["publish", root],
        [
            "query",
            "turnover_per_bed_by_type",
            "--data",
            root,
            "--output",
            str(tmp_path / "answer"),
        ],
        [
            "sql",
            root,
            "SELECT email FROM v_dim_company_limited",
            "--role",
            "analyst_limited",
        ],
    ):
        assert main(command) == 0

    stdout = capsys.readouterr().out
    assert stdout.startswith("1\n1\n1\n") and "d***@inn.example" in stdout
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"type": "Inn", "quarter_sk": 20253, "turnover_per_bed": 50.0, "beds_total": 10}
    ]


def test_every_query_is_listed_and_documented(capsys):
    assert main(["queries"]) == 0
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert (
        query_names == list(discover_queries())
        and [name for name in query_names if f"`{name}`" not in readme] == []
    )
