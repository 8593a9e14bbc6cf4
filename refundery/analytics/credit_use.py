"""Reports on how claims use tax credits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.analytics.amendments import summarize_claim_families
from refundery.functions.ids import group_root, tax_id_or_null
from refundery.plans.claims import with_phase


def find_overdrawn_claims(bronze: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return active claims whose total debits exceed their credit, excluding claims with a null credit."""
    zero = F.lit(0).cast("bigint")
    total_debits = F.aggregate(
        "debitos.centavos", zero, lambda acc, cents: acc + F.coalesce(cents, zero)
    )
    claims = _get_active_claims(bronze, status_codes, debit_cents=total_debits).dropna(
        subset="credit_cents"
    )
    excess = (F.col("debit_cents") - F.greatest("credit_cents", zero)).alias(
        "excess_cents"
    )
    balances = claims.select(
        "numero_perdcomp", "tax_id", "phase", "credit_cents", "debit_cents", excess
    )
    return balances.filter(F.col("excess_cents") > 0)


def aggregate_credit_flows(bronze: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Aggregate active claims that use another company group's credit, by holder group and filer group."""
    holder_group = group_root(tax_id_or_null("credito_detentor_ni"))
    claims = _get_active_claims(
        bronze, status_codes, holder_group=holder_group
    ).withColumn("filer_group", group_root("tax_id"))
    cross_group_claims = claims.filter(
        (F.col("holder_group") != F.col("filer_group")) & (F.col("credit_cents") > 0)
    )
    return cross_group_claims.groupBy("holder_group", "filer_group").agg(
        F.count("*").alias("claims"),
        F.count_if(F.col("phase") == "denied").alias("denied_claims"),
        F.sum("credit_cents").alias("credit_cents"),
    )


def _get_active_claims(
    bronze: DataFrame, status_codes: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return each filing's current document with `tax_id`, `credit_cents` and `phase`, unless cancelled or withdrawn."""
    current_docs = summarize_claim_families(
        bronze,
        tax_id=tax_id_or_null("contribuinte_ni"),
        situacao=F.col("situacao"),
        **extra_columns
    )
    claims = with_phase(
        current_docs.withColumnRenamed("current_number", "numero_perdcomp"),
        status_codes,
    )
    return claims.filter(~F.col("cancelled") & (F.col("phase") != "withdrawn"))
