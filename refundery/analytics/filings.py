"""Reports on filings: volumes, offset debts and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.operators.groups import top_n_per_key
from refundery.plans.claims import current_claims, get_latest_records, with_phase


def count_filings_by_month(served_claims: DataFrame) -> DataFrame:
    """Count claims and taxpayers by month, credit type and document type, with subtotals and a grand total."""
    group_keys = ["filing_month", "tipo_credito", "tipo_documento"]
    claims = current_claims(served_claims).withColumn(
        "filing_month", F.trunc("data_transmissao", "month")
    )
    level_name = (
        F.when(F.grouping("filing_month") == 1, "total")
        .when(F.grouping("tipo_credito") == 1, "month")
        .when(F.grouping("tipo_documento") == 1, "credit")
        .otherwise("document")
    )
    rollup_counts = claims.rollup(*group_keys).agg(
        level_name.alias("level_name"),
        F.count("*").alias("claims"),
        F.count_distinct("cnpj").alias("taxpayers"),
    )
    return rollup_counts.select("level_name", *group_keys, "claims", "taxpayers")


def sum_debits_by_code(bronze: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Aggregate the offset debits in each claim's latest record by revenue code and phase."""
    claims = with_phase(get_latest_records(bronze, "situacao", "debitos"), status_codes)
    debits = claims.select(
        "numero_perdcomp", "phase", F.inline(F.array_compact("debitos"))
    )
    # Rows are already partitioned by claim, so pre-aggregating per claim needs no shuffle.
    claim_totals = debits.groupBy("numero_perdcomp", "receita", "phase").agg(
        F.count("*").alias("debits"),
        F.sum("centavos").alias("total_cents"),
        F.max("centavos").alias("max_cents"),
    )
    return claim_totals.groupBy("receita", "phase").agg(
        F.sum("debits").alias("debits"),
        F.count("*").alias("claims"),
        F.coalesce(F.sum("total_cents"), F.lit(0)).alias("total_cents"),
        F.max("max_cents").alias("max_cents"),
    )


def stratified_sample(
    served_claims: DataFrame, status_codes: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample up to `per_stratum` claims for each credit type and phase, with their sampling weights.

    Claims are selected by ordering on a seeded hash of the claim number, so neither row order nor
    duplicate rows affect the sample.
    """
    strata = ["tipo_credito", "phase"]
    claims = with_phase(
        current_claims(served_claims, "tipo_credito", "situacao"), status_codes
    )
    sort_keys = [F.xxhash64(F.lit(seed), "numero_perdcomp"), "numero_perdcomp"]
    sampled_claims = top_n_per_key(
        claims, strata, sort_keys, per_stratum, F.count("*").alias("stratum_claims")
    )
    weight = F.col("stratum_claims") / F.least("stratum_claims", F.lit(per_stratum))
    return sampled_claims.select(
        "numero_perdcomp", *strata, "stratum_claims", weight.alias("weight")
    )
