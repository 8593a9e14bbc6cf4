"""Test the guarantees shared by all table types, as well as type-specific behavior."""

import csv
import sys
from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from refundery.session import temporary_settings
from refundery.storage.compaction import compact
from refundery.storage.files import Location, OwnFolder
from refundery.storage.formats import SPREADSHEET_CSV
from refundery.storage.scratch import materialize
from refundery.storage.table import MissingTableError
from tests.compare import sort_rows, collect_sorted


def make_failing_df(spark):
    fail_on_last_row = F.when(F.col("id") == 39, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    return spark.range(0, 40, numPartitions=4).select(fail_on_last_row.alias("id"))


def test_compaction_preserves_large_files_partitions_and_untracked_files(spark, lake):
    table = lake.table("numbers")
    table.append(spark.range(100_000, numPartitions=1))
    (large_file_dir,) = table.folders()
    table.append(spark.range(4, numPartitions=4))
    untracked_dir = Path(table.path, "data", "left-by-another-run")
    spark.range(1).write.parquet(str(untracked_dir))
    assert compact(table, file_bytes=100_000) == (5, 2, [str(untracked_dir)])
    assert (
        large_file_dir in table.folders()
        and untracked_dir.exists()
        and table.read().count() == 100_004
    )

    partitioned = lake.table("parted")
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        partitioned.replace_parts(
            spark.range(6), F.col("id") % 2, lambda partition: True
        )
    assert compact(partitioned) == (6, 2, []) and collect_sorted(
        partitioned.read_parts("1".__eq__)
    ) == [(1,), (3,), (5,)]


def test_versioned_reads_ignore_stale_and_uncommitted_files(spark, lake):
    table = lake.table("numbers")
    for start in (10, 20, 30):
        table.overwrite(spark.range(start, start + 1))
    uncommitted_dir = OwnFolder(Location(spark, f"{table.path}/data"))
    table.write_files(spark.range(5), uncommitted_dir)
    assert [collect_sorted(table.read(version)) for version in (None, 2, 1)] == [
        [(30,)],
        [(20,)],
        [(10,)],
    ]
    assert (
        uncommitted_dir.path in table.unused_folders()
        and len(table.unused_folders()) == 2
    )
    with pytest.raises(MissingTableError):
        table.read(4)


def test_finds_current_version_for_any_commit_log_length(lake):
    table = lake.table("numbers")
    commits_dir = Path(table.path, "_commits")
    commits_dir.mkdir(parents=True)
    for version in range(20):
        assert table.version() == version
        (commits_dir / f"{version + 1:010d}.json").touch()


def test_failed_write_leaves_no_files(spark, lake):
    table = lake.table("numbers")
    with pytest.raises(Exception, match="lost"):
        table.overwrite(make_failing_df(spark))
    assert not table.exists() and not list(Path(table.path).rglob("*.parquet"))


def test_append_rejects_schema_mismatch(spark, lake):
    table = lake.table("numbers")
    table.create(spark.range(1))
    with pytest.raises(ValueError, match="cannot take"):
        table.append(spark.range(1).toDF("other"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


edge_case_text = st.none() | st.text(
    " ,;\"'\\#\n\r\tNaç\N{BOM}\N{GRINNING FACE}", max_size=5
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(edge_case_text, edge_case_text, st.just("x"), edge_case_text),
        min_size=60,
        max_size=120,
    )
)
def test_csv_export_round_trips_in_spark_and_python_csv_reader(spark, lake, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(
        2
    )
    assert collect_sorted(
        lake.export("exports", "awkward", df, SPREADSHEET_CSV)
    ) == sort_rows(rows)
    csv_rows = []
    for path in Path(lake.path("exports/awkward")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == df.columns
        csv_rows += lines
    assert sorted(csv_rows) == sorted([value or "" for value in row] for row in rows)
