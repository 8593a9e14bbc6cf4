"""Data quality checks on silver records and batches, using the same parsing rules as the gold transform."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.arrays import collect_findings
from refundery.functions.dates import year_first_date
from refundery.functions.ids import has_digits, plain_integer
from refundery.operators.joins import skew_join, build_range_filter

# Maximum amount by which a batch's invalid rate may exceed the median rate.
INVALID_RATE_TOLERANCE = 0.1


def find_invalid_records(silver: DataFrame) -> DataFrame:
    """Return the full records that gold drops or misparses, with a `problems` array of `(reason, raw_value)`."""
    claim_number = F.col("numero_perdcomp")
    taxpayer_id = F.col("contribuinte_ni")
    filing_date = F.col("data_transmissao")
    checks = {
        "no_number": (claim_number.isNull() | ~has_digits(claim_number), claim_number),
        "cnpj_lost": (
            taxpayer_id.isNotNull() & plain_integer(taxpayer_id).isNull(),
            taxpayer_id,
        ),
        "date_lost": (
            filing_date.isNotNull() & year_first_date(filing_date).isNull(),
            filing_date,
        ),
        "date_in_future": (
            year_first_date(filing_date) > F.col("batch_date"),
            filing_date,
        ),
    }
    is_invalid = reduce(or_, (condition for condition, _ in checks.values()))
    return silver.filter(is_invalid).withColumn(
        "problems", collect_findings("reason", "raw_value", **checks)
    )


def check_batch_quality(
    bronze: DataFrame, tolerance: float = INVALID_RATE_TOLERANCE
) -> DataFrame:
    """Compare the invalid rate of each batch and checked column with the median rate across batches."""
    validity_checks = {
        "numero_perdcomp": has_digits("numero_perdcomp"),
        "contribuinte_ni": plain_integer("contribuinte_ni").isNotNull(),
        "data_transmissao": year_first_date("data_transmissao").isNotNull(),
    }
    batch_counts = bronze.groupBy("batch_date").agg(
        F.count("*").alias("row_count"),
        *(
            (F.count("*") - F.count_if(is_valid)).alias(name)
            for name, is_valid in validity_checks.items()
        ),
    )
    # The median's window partitions stay small because they hold only one row per batch date.
    return (
        batch_counts.unpivot(
            ["batch_date", "row_count"], list(validity_checks), "check_name", "bad_rows"
        )
        .select("batch_date", "check_name", "row_count", "bad_rows")
        .withColumn("bad_share", F.col("bad_rows") / F.col("row_count"))
        .withColumn(
            "usual_share", F.median("bad_share").over(Window.partitionBy("check_name"))
        )
        .withColumn(
            "passed", F.round(F.col("bad_share") - F.col("usual_share"), 9) <= tolerance
        )
    )


def split_by_batch_quality(
    bronze: DataFrame, check_results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into `(passed, quarantined)` by whether their batch passed every check."""
    failed_batches = check_results.filter(~F.col("passed")).select("batch_date")
    passed = skew_join(bronze, failed_batches, ["batch_date"], "left_anti")
    quarantined = skew_join(
        bronze.filter(build_range_filter(failed_batches, "batch_date")),
        failed_batches,
        ["batch_date"],
        "left_semi",
    )
    return passed.select(*bronze.columns), quarantined.select(*bronze.columns)
