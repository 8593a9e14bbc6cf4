"""Per-key operations that preserve parallelism when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.storage.scratch import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the maximum row per key with all its columns, plus any `aggs` computed over the whole group.

    Rows are compared by `order_by`, then by the remaining columns from left to right, with nulls lowest.
    Using an aggregate rather than a window reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *aggs
    )
    columns = [F.col(name if name in keys else f"_row.{name}") for name in df.columns]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    *aggs: Column,
) -> DataFrame:
    """Return the first `limit` rows per key, ranked in `place_no`, with `aggs` computed over the whole group.

    Spark applies the limit in each task before the shuffle, but an aggregate in the same window would
    prevent that pushdown. The aggregates are therefore computed separately and joined to the top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place_no", row_number).filter(F.col("place_no") <= limit)
    null_safe_key = F.struct(*keys)
    summary = df.groupBy(*keys).agg(*aggs).withColumn("_key", null_safe_key).drop(*keys)
    return top_rows.withColumn("_key", null_safe_key).join(summary, "_key").drop("_key")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, or null for its first row.

    `order_by` must be unique within a key. Range partitioning splits the rows, including those of a hot
    key, into evenly sized partitions, and the lag is computed within each. Only a key's first and last
    rows in each partition are windowed across partitions, so no task sorts an entire hot key.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    previous_row = F.lag(F.struct(*columns))
    local_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = partitioned.withColumns(
        {
            "previous": previous_row.over(local_window),
            "_followed": F.lead(F.lit(True)).over(local_window),
        }
    )
    interior_partition_id = F.when(
        F.col("previous").isNotNull() & F.col("_followed"), F.col("_block")
    )
    boundary_window = Window.partitionBy(*keys, interior_partition_id).orderBy(
        *order_by
    )
    result = lagged.withColumn(
        "previous", F.coalesce("previous", previous_row.over(boundary_window))
    )
    return result.drop("_block", "_followed")


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum of `value` over the key's preceding rows, or 0 for its first row.

    Rows are materialized in evenly sized range partitions, which also split hot keys. Each partition
    computes a local running sum, and only one total per key and partition is needed for the offsets.
    """
    partition_key = F.struct(*keys, F.spark_partition_id().alias("_block"))
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_place", partition_key)
    )
    partition_totals = partitioned.groupBy("_place").agg(F.sum(value).alias("_total"))
    offset_window = Window.partitionBy(*(F.col("_place")[key] for key in keys)).orderBy(
        "_place._block"
    )
    offsets = partition_totals.select(
        "_place",
        (F.sum("_total").over(offset_window) - F.col("_total")).alias("_start"),
    )
    local_window = (
        Window.partitionBy("_place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    exclusive_sum = F.col("_start") + F.sum(value).over(local_window) - value
    return (
        partitioned.join(offsets, "_place")
        .withColumn(output_col, exclusive_sum)
        .drop("_place", "_start")
    )
