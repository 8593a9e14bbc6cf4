"""Suggested repairs for missing or misspelled values. These functions do not modify any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.text import fold_name
from refundery.operators.groups import max_row_per_key
from refundery.operators.joins import skew_join


def infer_missing_taxpayers(served: DataFrame) -> DataFrame:
    """Infer the missing `cnpj` per claim and normalized name, reporting the match type in `evidence`.

    Other rows of the same claim take precedence over rows with the same name.
    """
    name = _normalize_or_null("razao_social").alias("name")
    missing = (
        served.filter(F.col("cnpj").isNull())
        .groupBy("numero_perdcomp", name)
        .agg(F.count("*").alias("lost_rows"))
    )
    known = served.filter(F.col("cnpj").isNotNull())
    by_claim = known.groupBy("numero_perdcomp", "cnpj").count()
    # Pre-aggregate by raw name so normalization runs once per variant rather than once per row.
    by_name = (
        known.groupBy("razao_social", "cnpj")
        .count()
        .groupBy(name, "cnpj")
        .agg(F.sum("count").alias("count"))
    )

    matched = skew_join(
        missing,
        _get_majority_cnpj(by_claim, "numero_perdcomp", "same_claim"),
        ["numero_perdcomp"],
        "left",
    )
    matched = skew_join(
        matched, _get_majority_cnpj(by_name, "name", "same_name"), ["name"], "left"
    )
    suggestions = matched.withColumn("best", F.coalesce("same_claim", "same_name"))
    return suggestions.select("numero_perdcomp", "name", "lost_rows", "best.*")


def find_unknown_statuses(
    observations: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Return statuses missing from `status_codes`, each with the known status it matches after normalization, if any."""
    status_stats = (
        observations.dropna(subset="situacao")
        .groupBy("situacao")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    normalized_status = _normalize_or_null("situacao").alias("folded")
    lookup = status_codes.select(
        normalized_status, F.col("situacao").alias("likely_status"), "phase"
    )
    unknown = status_stats.join(status_codes, "situacao", "left_anti").select(
        "*", normalized_status
    )
    return unknown.join(
        max_row_per_key(lookup, ["folded"], ["likely_status"]), "folded", "left"
    ).drop("folded")


def _normalize_or_null(column: str) -> Column:
    """Normalize a string, mapping empty results to null so values with no Latin letters or digits never match."""
    return F.nullif(fold_name(column), F.lit(""))


def _get_majority_cnpj(counts: DataFrame, key: str, evidence: str) -> DataFrame:
    """Return the `cnpj` found in over half the rows per `key`, as a `(cnpj, evidence)` struct aliased to `evidence`."""
    most_frequent = max_row_per_key(
        counts, [key], ["count"], F.sum("count").alias("total")
    )
    suggestion = F.struct("cnpj", F.lit(evidence).alias("evidence"))
    return most_frequent.filter(2 * F.col("count") > F.col("total")).select(
        key, suggestion.alias(evidence)
    )
