"""Chains of claims that amend or cancel one another."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.dates import year_first_date
from refundery.functions.ids import digits_or_null
from refundery.operators.graph import resolve_paths, trace_ancestors
from refundery.operators.groups import max_row_per_key
from refundery.plans.claims import get_latest_records
from refundery.storage.scratch import materialize

CANCELLATION_DOCUMENT_TYPE = "Pedido de Cancelamento"


def resolve_amendment_chains(bronze: DataFrame) -> DataFrame:
    """Return each claim's original filing, the number of hops to it, and the state of the amendment chain."""
    return trace_ancestors(_build_claim_links(bronze)).select(
        F.col("node").alias("numero_perdcomp"),
        F.col("root").alias("root_number"),
        "hops",
        F.col("ending").alias("chain_state"),
    )


def summarize_claim_families(bronze: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return the size and the current (most recently filed) document of each family of linked claims.

    `extra_columns` are additional expressions evaluated on that document's latest record. Each claim has
    at most one parent, so two claims are connected if and only if their chains resolve to the same anchor.
    """
    claims = materialize(
        _build_claim_links(
            bronze,
            year_first_date("data_transmissao").alias("filed"),
            F.col("tipo_documento")
            .eqNullSafe(CANCELLATION_DOCUMENT_TYPE)
            .alias("cancelled"),
            "credito_valor_centavos",
            *(column.alias(name) for name, column in extra_columns.items()),
        )
    )
    amendments = resolve_paths(claims.dropna(subset="parent")).select("node", "anchor")
    members = claims.join(amendments, "node", "left").withColumn(
        "anchor", F.coalesce("anchor", "node")
    )
    aggregates = F.min("node").alias("family_number"), F.count("*").alias("documents")
    return max_row_per_key(
        members.drop("parent"), ["anchor"], ["filed", "node"], *aggregates
    ).select(
        "family_number",
        "documents",
        F.col("node").alias("current_number"),
        "cancelled",
        F.when(F.col("cancelled"), 0)
        .otherwise(F.col("credito_valor_centavos"))
        .alias("credit_cents"),
        *extra_columns,
    )


def _build_claim_links(bronze: DataFrame, *columns: Column | str) -> DataFrame:
    claims = get_latest_records(
        bronze, digits_or_null("numero_retificado").alias("parent"), *columns
    )
    return claims.withColumnRenamed("numero_perdcomp", "node")
