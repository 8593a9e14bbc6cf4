"""Profile a DataFrame without collecting it to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from refundery.functions.text import is_blank, truncate_text
from refundery.operators.flatten import column_at


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with `column_no`, `column_name`, `column_type` and the table's `row_count`."""
    column_metadata = (
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.count("*").alias("row_count")).select(
        F.inline(F.array(*column_metadata)), "row_count"
    )


def preview(
    df: DataFrame, order_by: Sequence[Column], limit: int = 20, width: int | None = 20
) -> DataFrame:
    """Return the first `limit` rows, numbered in `row_no`, with strings truncated to `width` if set."""

    def format_column(field: StructField) -> Column:
        value = column_at(field.name)
        should_truncate = width and isinstance(field.dataType, StringType)
        return (truncate_text(value, width) if should_truncate else value).alias(
            field.name
        )

    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
    )
    return top_rows.select("row_no", *map(format_column, df.schema))


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of `key` that are null, empty, only spaces, or the string 'null'."""
    value = column_at(key)
    return (
        df.select(value)
        .filter(value.isNull() | is_blank(value) | (value == "null"))
        .distinct()
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts, min/max length and the mode of each string column.

    All statistics come from one frequency table, so the input is scanned only once.
    """
    # Add a zero-weight row of nulls so every column appears in the output, even if the input is empty.
    weighted = df.select(*columns, F.lit(1).alias("weight")).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(F.lit(0).alias("weight")),
        allowMissingColumns=True,
    )
    unpivoted = weighted.unpivot("weight", list(columns), "column_name", "value")
    frequencies = unpivoted.groupBy("column_name", "value").agg(
        F.sum("weight").alias("rows")
    )
    value, count = F.col("value"), F.col("rows")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value)))

    def count_when(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    return frequencies.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(count_when(value.isNull())).alias("null_rows"),
        F.sum(count_when(is_blank(value))).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(count_when(value.isNotNull())).alias("top_rows"),
    )
