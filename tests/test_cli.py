"""Test the CLI and check that every job is documented in both its help text and the README."""

from datetime import date
from pathlib import Path

import pytest

from refundery import cli
from refundery.catalog import JOBS
from tests.compare import collect_sorted


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_is_documented(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out
    assert f"`{job}`" in (Path(__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )


def test_passes_typed_options_to_job(spark, empty_dir, tmp_path):
    output_path = str(tmp_path / "output")
    options = [
        "--ids",
        "1",
        "01",
        "--batch-date",
        "2025-03-01",
        "--full-history",
        "--output",
        output_path,
    ]
    cli.main(["request_worklist", empty_dir, *options])
    assert collect_sorted(spark.read.parquet(output_path)) == [
        ("00000000000001", 2, 1, "2010-01-01", "2025-03-01")
    ]


def test_prints_result_when_output_path_is_omitted(odd_dir, capsys):
    cli.main(
        ["layer_preview", odd_dir, "--layer", "silver", "--limit", "1", "--width", "5"]
    )
    assert "contribuinte_ni" in capsys.readouterr().out
