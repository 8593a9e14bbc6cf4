"""Test the data that loads persist and how they handle interruptions, reruns and input changes."""

import sys
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import functions as F
from refundery.plans.bronze import LINEAGE_COLUMNS
from refundery.plans.loads import STAGES
from refundery.quality import jobs as quality
from refundery.sources.tables import Inputs
from refundery.storage.table import MissingTableError
from refundery.storage.versioned import VersionedTable
from tests.compare import collect_sorted
from tests.tables import make_crawl_run, response, write_tables

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 3)


@pytest.fixture
def two_batches(tmp_path) -> str:
    return write_tables(
        tmp_path / "inputs",
        id_files=[
            {"file_name": "a.txt", "content": "191"},
            {"file_name": "b.txt", "content": ""},
        ],
        crawl_runs=[
            make_crawl_run(1, FIRST),
            make_crawl_run(2, SECOND),
            make_crawl_run(3, SECOND, run_type="full"),
        ],
        responses=[
            response(1, [{"numeroPerdcomp": "1"}]),
            response(2, [{"numeroPerdcomp": "2"}, {"numeroPerdcomp": "N/D"}], run_id=2),
            response(3, [], run_id=2, tax_id="other"),
            response(4, [{"numeroPerdcomp": "3"}], run_id=3),
        ],
        served_claims=[
            {"numero_perdcomp": "0", "data_processamento": date(2024, 1, 1)}
        ],
    )


def numbers(df) -> list[str]:
    return sorted(row.numero_perdcomp for row in df.collect())


def inject_write_failures(
    monkeypatch, table_name: str, errors: list[BaseException]
) -> None:
    """Make the next writes to a table fail after their files are written."""
    original_write_files = VersionedTable.write_files

    def write_then_fail(table, *args):
        result = original_write_files(table, *args)
        if table.path.endswith(table_name) and errors:
            raise errors.pop(0)
        return result

    monkeypatch.setattr(VersionedTable, "write_files", write_then_fail)


def test_layer_preview_does_not_use_scratch_directory(spark, odd_dir, monkeypatch):
    monkeypatch.delattr("refundery.storage.lake.scratch_folder")
    assert quality.layer_preview(spark, odd_dir).count() == 20


def test_missing_layer_raises_error(spark, tmp_path):
    with pytest.raises(MissingTableError):
        quality.layer_inspect(spark, str(tmp_path))


def read_inferred_fields(lake):
    return lake.layer("bronze").read().drop(*LINEAGE_COLUMNS)


def test_quarantines_all_rows_of_failed_batches(spark, sample_dir, lake):
    results = quality.batch_quality_gate(spark, sample_dir, root=lake.root).collect()
    in_failed_batch = F.col("batch_date").isin(
        [result.batch_date for result in results if not result.passed]
    )
    bronze_df = Inputs(spark, sample_dir)["bronze_claims"]
    quarantined_rows = collect_sorted(lake.table("quarantine/batches").read())
    assert quarantined_rows and quarantined_rows == collect_sorted(
        bronze_df.filter(in_failed_batch)
    )
    assert collect_sorted(lake.layer("silver").read()) == collect_sorted(
        bronze_df.filter(~in_failed_batch)
    )


def test_quarantined_records_keep_all_columns(spark, odd_dir, lake):
    reasons_df = quality.gold_quarantine(spark, odd_dir, root=lake.root)
    invalid_df = Inputs(spark, odd_dir)["bronze_claims"].join(
        reasons_df, "record_id", "left_semi"
    )
    assert collect_sorted(
        lake.table("quarantine/silver").read().drop("problems")
    ) == collect_sorted(invalid_df)
