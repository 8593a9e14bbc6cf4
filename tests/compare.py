"""Helpers for collecting Spark results and comparing them with DuckDB results over the same tables."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from refundery.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query, including duplicates."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    schema = to_arrow_schema(StructType.fromDDL(f"position int, value {data_type}"))
    table = pa.table([range(len(values)), values], schema=schema)
    input_df = spark.createDataFrame(table, from_arrow_schema(schema, True))
    results = (
        input_df.repartition(1)
        .select("position", column_fn(input_df["value"]).alias("result"))
        .toArrow()
    )
    return results.sort_by("position")["result"].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
