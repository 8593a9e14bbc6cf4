"""Joins that preserve parallelism when join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.storage.scratch import materialize

# Grid cells are hash partitioned, so each task needs many cells for the load to be balanced.
_CELLS_PER_TASK = 16
_MIN_CELL_ROWS = 64


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark broadcasts a side that is small at runtime and otherwise splits skewed partitions, unless
    the join shares its shuffle with an aggregation on the same keys. Adding the keys' hash as a
    join key matches the same rows and forces a separate shuffle for the join.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    hashed_left = left.withColumn("_route", key_hash)
    return hashed_left.join(
        right.withColumn("_route", key_hash), [*keys, "_route"], how
    ).drop("_route")


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a salted inner join for one-to-many or many-to-many keys whose output exceeds the input size.

    AQE detects skew by input size and would process such a key in a single task. This join splits a
    hot key's output into a grid of cells. Each side is salted along one axis and replicated along
    the other, with the grid dimensions chosen to minimise replication.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = (
        left.select(key, F.lit(True).alias("_own"))
        .union(right.select(key, F.lit(False)))
        .dropna()
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if("_own").alias("_rows"), F.count_if(~F.col("_own")).alias("_partners")
    )
    num_pairs = F.col("_rows").cast("double") * F.col("_partners")
    frequent_keys = materialize(key_counts.filter(num_pairs > _MIN_CELL_ROWS))
    rows_per_cell = max(
        (frequent_keys.agg(F.sum(num_pairs)).first()[0] or 0)
        / (num_partitions * _CELLS_PER_TASK),
        _MIN_CELL_ROWS,
    )
    num_cells = F.ceil(num_pairs / rows_per_cell)
    height = F.least(F.ceil(F.col("_rows") / rows_per_cell**0.5), num_cells)
    # At most `num_partitions * _CELLS_PER_TASK` keys can exceed one cell, so `grids` is small enough to broadcast.
    grids = frequent_keys.filter(num_cells > 1).select(
        key, height.alias("_height"), F.ceil(num_cells / height).alias("_width")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(F.broadcast(grids), key, "left").fillna(
            1, ["_height", "_width"]
        )
        salt = F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        replica_ids = F.sequence(F.lit(0), F.col(replica_col) - 1)
        return repartition_fixed(
            with_grid.withColumn(salt_col, salt).withColumn(
                replica_col, F.explode(replica_ids)
            ),
            key,
            "_height",
            "_width",
        )

    joined = salt_and_replicate(right, "_width", "_height").join(
        salt_and_replicate(left, "_height", "_width"), [key, "_height", "_width"]
    )
    return joined.drop("_height", "_width")


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count, for work that AQE would underestimate from its input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that checks whether `column` is between its minimum and maximum values in `df`.

    Applied before a join on a date or an id that increases over time, it lets the scan skip older files.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(min_value), F.lit(max_value))
