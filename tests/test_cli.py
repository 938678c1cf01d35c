"""Tests for the command-line interface."""

import uuid
from datetime import date

import pytest

from roadledger.catalog import get_available_queries
from roadledger.cli import main
from roadledger.errors import BadInputError
from roadledger.session import build_session
from tests.compare import read_csv_rows


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_available_queries())


def test_writes_report_to_csv_and_parquet_paths(spark, tiny_dir, tmp_path):
    for output_format in ("csv", "parquet"):
        main(
            [
                "port_outlier_threshold",
                tiny_dir,
                f"--{output_format}",
                f"{tmp_path}/{output_format}",
            ]
        )
    assert (
        len(read_csv_rows(tmp_path / "csv"))
        == spark.read.parquet(f"{tmp_path}/parquet").count()
        > 0
    )


def test_build_session_preserves_caller_config(spark, configure):
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "1024"
    configure("spark.sql.parquet.columnarReaderBatchSize", "64")
    assert build_session().conf.get("spark.sql.parquet.columnarReaderBatchSize") == "64"


def test_job_errors_propagate(spark, awkward_dir, tmp_path):
    with pytest.raises(BadInputError):
        main(
            [
                "stations_ingest",
                awkward_dir,
                "--output-dir",
                str(tmp_path),
                "--run-date",
                "2024-05-06",
                "--strict",
            ]
        )
