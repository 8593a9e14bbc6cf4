"""Jobs that report on claims and taxpayers.

A claim can have many records. Except in history reports, claims are deduplicated to their latest record.
`status_codes` maps each claim's status to a phase: open, granted, denied, withdrawn, or unknown.
"""

from pyspark.sql import DataFrame, SparkSession

from refundery.analytics import (
    amendments,
    credit_use,
    filings,
    lifecycle,
    sketches,
    taxpayers,
)
from refundery.sources.tables import Inputs
from refundery.storage.lake import Lake


def taxpayer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the claims in the serving table by taxpayer.

    Returns one row per `cnpj` with claim counts by phase, the first and last filing dates, and the
    share of decided claims that were granted.
    """
    inputs = Inputs(spark, data_dir)
    return taxpayers.summarize_claims_by_taxpayer(
        inputs["served_claims"], inputs["status_codes"]
    )


def provider_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the claims found for each provider's id list.

    Returns one row per id file with counts of listed ids, ids with claims in the serving table,
    total claims and open claims, plus the latest load date.
    """
    inputs = Inputs(spark, data_dir)
    return taxpayers.summarize_claims_by_provider(
        inputs["id_files"], inputs["served_claims"], inputs["status_codes"]
    )


def taxpayer_directory(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write `serving/taxpayers`, which maps each taxpayer to a canonical name.

    Uses the most frequent spelling in the taxpayer's latest load that has a name. Returns the saved table.
    """
    return Lake(spark, root).save(
        "serving/taxpayers",
        taxpayers.build_taxpayer_directory(Inputs(spark, data_dir)["served_claims"]),
    )


def similar_taxpayer_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy-match company names to link misspellings and rows with a missing taxpayer id.

    Case, accents and punctuation are ignored. Returns every pair of names with a trigram
    similarity of at least `threshold`.
    """
    return taxpayers.find_similar_names(
        Inputs(spark, data_dir)["served_claims"], threshold
    )


def top_company_groups(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank company groups within each credit type by total credit claimed across their branches.

    Excludes withdrawn claims. Returns the top `limit` groups per type with their share of the type's total.
    """
    inputs = Inputs(spark, data_dir)
    return taxpayers.rank_company_groups(
        inputs["bronze_claims"], inputs["status_codes"], limit
    )


def taxpayer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxpayers linked, directly or transitively, by a common company or use of each other's credit.

    Returns one row per tax id with its network id (the smallest tax id in the network) and network size.
    """
    return taxpayers.find_taxpayer_networks(Inputs(spark, data_dir)["bronze_claims"])


def monthly_filings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and filing taxpayers by month, credit type and document type.

    Includes credit type and month subtotals and a grand total; `level_name` identifies the rollup level.
    """
    return filings.count_filings_by_month(Inputs(spark, data_dir)["served_claims"])


def offset_debits_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the debts offset by claims, which are stored as arrays in bronze and omitted from gold.

    Returns the debit count, claim count, total amount and largest debit per revenue code and claim phase.
    """
    inputs = Inputs(spark, data_dir)
    return filings.sum_debits_by_code(inputs["bronze_claims"], inputs["status_codes"])


def overdrawn_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose offset debts exceed their credit, leaving an unpaid balance.

    Uses only each filing's current document, excluding those that are cancelled, withdrawn or have a
    null credit. Returns each overdrawn claim with its credit, total debits and excess.
    """
    inputs = Inputs(spark, data_dir)
    return credit_use.find_overdrawn_claims(
        inputs["bronze_claims"], inputs["status_codes"]
    )


def credit_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit flows between company groups, quantifying the links in `taxpayer_networks`.

    Uses only each filing's current document; superseded, cancelled and withdrawn claims are excluded.
    Returns the claim count, denied claim count and total credit per holder group and filer group.
    """
    inputs = Inputs(spark, data_dir)
    return credit_use.aggregate_credit_flows(
        inputs["bronze_claims"], inputs["status_codes"]
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of claims for manual audit, stratified by credit type and phase.

    Returns the sampled claims, each with a `weight` for extrapolating findings to all claims.
    """
    inputs = Inputs(spark, data_dir)
    return filings.stratified_sample(
        inputs["served_claims"], inputs["status_codes"], per_stratum, seed
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions.

    Returns one row per status pair with the transition count, its share of all transitions from the
    source status, and the mean days spent in that status before the transition.
    """
    return lifecycle.summarize_status_transitions(
        Inputs(spark, data_dir)["served_claims"]
    )


def month_end_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time claim counts by phase for every month end.

    `entered` counts the claims that entered the phase in that month.
    """
    inputs = Inputs(spark, data_dir)
    return lifecycle.compute_monthly_backlog(
        inputs["served_claims"], inputs["status_codes"]
    )


def decision_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of claims still undecided after 30 to 365 days, by credit type.

    Open claims are right-censored at their last observation (Kaplan-Meier) to avoid
    underestimating the time to decision.
    """
    inputs = Inputs(spark, data_dir)
    return lifecycle.estimate_survival_curve(
        inputs["served_claims"], inputs["status_codes"]
    )


def amendment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every claim back through its amendments to the original filing, with no depth limit.

    Returns each claim's root filing and hop count. `chain_state` is 'complete', 'broken' if the
    root amends a missing claim, or 'loop' if the chain contains a cycle.
    """
    return amendments.resolve_amendment_chains(Inputs(spark, data_dir)["bronze_claims"])


def claims_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the current document for each filing to avoid double-counting credit.

    Returns one row per claim family (a filing with its amendments and cancellations) with the most
    recently filed document and its credit, which is 0 if that document is a cancellation.
    """
    return amendments.summarize_claim_families(Inputs(spark, data_dir)["bronze_claims"])


def approx_distinct_claims(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of loaded claims and taxpayers, to about 1%.

    A small sketch per month is stored in `reports/monthly_sketches`, so incremental runs only need
    the rows for the months being added.
    """
    sketch_table = Lake(spark, root).table("reports/monthly_sketches")
    sketches.upsert_monthly_sketches(
        sketch_table, Inputs(spark, data_dir)["served_claims"]
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def heavy_taxpayers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """Find the most frequent taxpayers in each batch using approximate counts.

    Returns taxpayers with an estimated share of at least `min_share`. The error is under 0.1% of the batch size.
    """
    return sketches.find_heavy_hitters(
        Inputs(spark, data_dir)["bronze_claims"], min_share
    )
