"""Approximate aggregations that shuffle only small, fixed-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.ids import has_digits, normalize_id
from refundery.storage.versioned import VersionedTable

# 2^15 buckets give a 32 KB sketch with a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15

# The count error is less than 4 / _MAX_ITEMS_TRACKED of the batch size (under 0.1%).
_MAX_ITEMS_TRACKED = 4096


def monthly_sketches(served_claims: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and HyperLogLog sketches of claims and taxpayers per `load_month`."""
    return served_claims.groupBy(
        F.trunc("data_processamento", "month").alias("load_month")
    ).agg(
        F.count("*").alias("row_count"),
        # Hash first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("numero_perdcomp"), _HLL_LG_CONFIG_K).alias(
            "claims"
        ),
        F.hll_sketch_agg("cnpj", _HLL_LG_CONFIG_K).alias("taxpayers"),
    )


def upsert_monthly_sketches(
    sketch_table: VersionedTable, served_claims: DataFrame
) -> None:
    """Upsert sketches by `load_month`. `served_claims` must contain complete months, but can omit earlier ones."""
    updates = monthly_sketches(served_claims)
    if sketch_table.exists():
        sketch_table.rewrite(
            lambda existing: existing.join(
                updates, "load_month", "left_anti"
            ).unionByName(updates)
        )
    else:
        sketch_table.create(updates)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct claim and taxpayer counts from one row of sketches per month."""
    cumulative_window = Window.orderBy("load_month")
    sketch_columns = ("claims", "taxpayers")
    return sketches.select(
        "load_month",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_columns),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_columns
        ),
    )


def find_heavy_hitters(bronze: DataFrame, min_share: float) -> DataFrame:
    """Return taxpayers estimated to account for at least `min_share` of a batch's records that have a tax id."""
    if not 4 / _MAX_ITEMS_TRACKED < min_share <= 1:
        raise ValueError(
            f"min_share must be above {4 / _MAX_ITEMS_TRACKED:.4f} and at most 1, got {min_share}"
        )
    batch_stats = (
        bronze.filter(has_digits("contribuinte_ni"))
        .groupBy("batch_date")
        .agg(
            _approx_top_k(
                normalize_id("contribuinte_ni"), int(1 / min_share) + 1
            ).alias("frequent"),
            F.count("*").alias("batch_rows"),
        )
    )
    estimates = batch_stats.select(
        "batch_date",
        F.inline("frequent").alias("tax_id", "estimated_rows"),
        "batch_rows",
    )
    return estimates.filter(F.col("estimated_rows") >= min_share * F.col("batch_rows"))


def _approx_top_k(column: Column, k: int) -> Column:
    return F.call_function("approx_top_k", column, F.lit(k), F.lit(_MAX_ITEMS_TRACKED))
