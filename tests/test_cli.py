import json

import pytest

from arrears import cli
from arrears.streaming.csv_intake import CsvIngestion
from tests.frames import collect_row_set
from tests.made_up import (
    make_certificate,
    links,
    natures,
    statuses,
    update,
    write_csv_extracts,
)


@pytest.fixture
def arrears(spark, capsys):
    """Provide a CLI runner that returns the exit code with parsed JSON records on success, or stderr on failure."""

    def run(*args) -> tuple[int, list | str]:
        exit_code = cli.execute(
            spark, cli.parser().parse_args([str(arg) for arg in args])
        )
        captured = capsys.readouterr()
        return exit_code, (
            captured.err
            if exit_code
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run


def test_failed_load_returns_nonzero_exit_code(arrears, tmp_path):
    exit_code, stderr = arrears(
        "load", "--input", tmp_path, "--warehouse", tmp_path / "warehouse"
    )
    assert exit_code == 1 and "certificates.csv" in stderr


def test_dry_run_skips_warehouse_write_and_reports_violations(spark, arrears, tmp_path):
    options = [
        "--warehouse",
        tmp_path / "warehouse",
        "--dry-run",
        "--violations",
        tmp_path,
    ]
    valid_dir = write_csv_extracts(
        tmp_path / "good", certificates=[make_certificate(41)]
    )
    assert arrears("load", "--input", valid_dir, *options)[0] == 0
    assert not (tmp_path / "warehouse").exists()

    invalid_dir = write_csv_extracts(
        tmp_path / "bad", certificates=[make_certificate(42, anoinscricao=None)]
    )
    assert arrears("load", "--input", invalid_dir, *options)[0] == 1
    (violation,) = spark.read.json(str(tmp_path / "violations")).collect()
    assert (
        violation.complaints == ["ano_inscricao is null"]
        and json.loads(violation.record)["num_cda_nk"] == 42
    )


def test_run_writes_job_output(spark, arrears, awkward_dir, tmp_path):
    assert (
        arrears(
            "run",
            "debt_aging",
            "--input",
            awkward_dir,
            "--output",
            tmp_path,
            "--as-of-year",
            2021,
        )[0]
        == 0
    )
    assert (
        not spark.read.parquet(str(tmp_path / "debt_aging.parquet"))
        .filter("age_band = '0-1'")
        .isEmpty()
    )
    assert (
        "takes no location"
        in arrears("run", "debt_aging", "--input", awkward_dir, "--location", tmp_path)[
            1
        ]
    )


def test_scan_csv_counts_rejected_records(arrears, tmp_path):
    # The malformed number is synthetic.
    (tmp_path / "cda.csv").write_text("ValSaldo,numCDA\n1.5,10\n2.5,1O\n")
    result = arrears(
        "scan-csv", "--input", tmp_path / "cda.csv", "--output", tmp_path / "parsed"
    )
    assert result == (0, [{"records": 2, "rejected": 1}])


def test_ingests_each_landed_file_once_using_its_own_header(spark, arrears, tmp_path):
    # The malformed lines are synthetic.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    command = ["take-csv", "--input", landing_dir, "--output", tmp_path]
    (landing_dir / "first [1].csv").write_text(
        '"numCDA","anoInscricao"\n1,2020\n\n1,2020\n2x,2020\n'
    )
    assert arrears(*command) == (
        0,
        [{"outcome": "accepted", "count": 2}, {"outcome": "malformed", "count": 1}],
    )

    (landing_dir / "second.csv").write_text("anoinscricao,numcda\n2021,3\nNA,4\n")
    assert arrears(*command) == arrears(*command)
    assert collect_row_set(
        CsvIngestion(spark, str(tmp_path)).result(),
        "file_name",
        "record_no",
        "outcome",
        "raw_line",
    ) == {
        ("first [1].csv", 1, "accepted", None),
        ("first [1].csv", 2, "accepted", None),
        ("first [1].csv", 3, "malformed", "2x,2020"),
        ("second.csv", 1, "accepted", None),
        ("second.csv", 2, "no_year", "NA,4"),
    }
