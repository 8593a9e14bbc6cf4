"""Reports per taxpayer, provider and company group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.functions.ids import group_root, normalize_id, tax_id_or_null
from refundery.functions.text import fold_name, trigrams
from refundery.operators.graph import connected_components
from refundery.operators.groups import top_n_per_key
from refundery.operators.joins import skew_join
from refundery.operators.similarity import find_similar_pairs
from refundery.plans.claims import (
    PHASES,
    current_claims,
    get_latest_records,
    with_phase,
)
from refundery.sources.id_lists import listed_ids
from refundery.storage.scratch import materialize


def summarize_claims_by_taxpayer(
    served_claims: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Return claim counts by phase, the filing date range and the grant rate for each `cnpj`."""
    summary = (
        with_phase(current_claims(served_claims), status_codes)
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("claims"),
            *(
                F.count_if(F.col("phase") == phase).alias(f"{phase}_claims")
                for phase in PHASES
            ),
            F.min("data_transmissao").alias("first_filed"),
            F.max("data_transmissao").alias("last_filed"),
        )
    )
    granted = F.col("granted_claims")
    denied = F.col("denied_claims")
    return summary.withColumn("grant_rate", F.try_divide(granted, granted + denied))


def summarize_claims_by_provider(
    id_files: DataFrame, served_claims: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Count listed ids, ids with claims, total claims and open claims for each id file.

    Claims are aggregated by taxpayer before the join, so a taxpayer listed in many files adds one row per file.
    """
    taxpayer_totals = (
        with_phase(current_claims(served_claims, "situacao", "cnpj"), status_codes)
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(F.col("phase") == "open").alias("open_claims"),
            F.max("data_processamento").alias("last_loaded"),
        )
    )
    # Ids that differ only in extra leading zeros are counted separately but map to the same taxpayer.
    id_counts = (
        listed_ids(id_files)
        .groupBy("file_name", F.col("tax_id").try_cast("bigint").alias("cnpj"))
        .count()
    )
    portfolios = (
        skew_join(id_counts, taxpayer_totals, ["cnpj"], "left")
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("listed_ids"),
            F.sum(F.when(F.col("claims") > 0, F.col("count"))).alias("ids_with_claims"),
            F.sum("claims").alias("claims"),
            F.sum("open_claims").alias("open_claims"),
            F.max("last_loaded").alias("last_loaded"),
        )
    )
    return id_files.select("file_name").join(portfolios, "file_name", "left").fillna(0)


def build_taxpayer_directory(served_claims: DataFrame) -> DataFrame:
    """Return each taxpayer's distinct spelling count and the most frequent name in its latest load that has one."""
    name = F.nullif(F.trim("razao_social"), F.lit("")).alias("name")
    name_counts = (
        served_claims.dropna(subset="cnpj")
        .groupBy("cnpj", name, "data_processamento")
        .count()
    )
    sort_key = F.struct(-F.unix_date("data_processamento"), -F.col("count"), "name")
    return name_counts.groupBy("cnpj").agg(
        normalize_id(F.col("cnpj").cast("string")).alias("tax_id"),
        F.min(F.when(F.col("name").isNotNull(), sort_key))["name"].alias(
            "current_name"
        ),
        F.count_distinct("name").alias("spellings"),
        F.min("data_processamento").alias("first_seen"),
        F.max("data_processamento").alias("last_seen"),
    )


def find_similar_names(served_claims: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of normalized company names with a trigram similarity of at least `threshold`."""
    names = (
        served_claims.select("razao_social")
        .distinct()
        .select(fold_name("razao_social").alias("id"))
        .distinct()
    )
    name_trigrams = names.select("id", F.explode(trigrams(F.col("id"))).alias("token"))
    # Trigrams have low cardinality, so one alone is not selective; a signature of three of a name's rarest is.
    pairs = find_similar_pairs(name_trigrams, threshold, signature_tokens=3)
    return pairs.select(
        F.col("id_a").alias("name_a"), F.col("id_b").alias("name_b"), "similarity"
    )


def rank_company_groups(
    bronze: DataFrame, status_codes: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` company groups per credit type by total credit claimed across their branches."""
    claims = get_latest_records(
        bronze,
        tax_id_or_null("contribuinte_ni").alias("tax_id"),
        "tipo_credito",
        "credito_valor_centavos",
        "situacao",
    )
    eligible_claims = with_phase(
        claims.dropna(subset=["tax_id", "tipo_credito"]), status_codes
    ).filter((F.col("credito_valor_centavos") > 0) & (F.col("phase") != "withdrawn"))
    group_totals = eligible_claims.groupBy(
        "tipo_credito", group_root("tax_id").alias("group_root")
    ).agg(
        F.count("*").alias("claims"),
        F.count_distinct("tax_id").alias("branches"),
        F.sum("credito_valor_centavos").alias("credit_cents"),
    )
    type_total = (
        F.sum(F.col("credit_cents").cast("decimal(38,0)"))
        .cast("double")
        .alias("type_cents")
    )
    top_groups = top_n_per_key(
        materialize(group_totals),
        ["tipo_credito"],
        [F.desc("credit_cents"), "group_root"],
        limit,
        type_total,
    )
    share = (F.col("credit_cents") / F.col("type_cents")).alias("share")
    return top_groups.select(
        "tipo_credito",
        "place_no",
        "group_root",
        "claims",
        "branches",
        "credit_cents",
        share,
    )


def find_taxpayer_networks(bronze: DataFrame) -> DataFrame:
    """Return each tax id's network id (smallest member id) and size, linking ids by company group and shared credit.

    All branches of a company are connected, so the graph uses company groups as nodes rather than tax ids.
    """
    parties = materialize(
        bronze.select(
            tax_id_or_null("contribuinte_ni").alias("filer"),
            tax_id_or_null("credito_detentor_ni").alias("holder"),
        ).distinct()
    )
    components = connected_components(
        parties.select(group_root("filer").alias("a"), group_root("holder").alias("b"))
    )
    tax_ids = (
        parties.select(F.explode(F.array("filer", "holder")).alias("tax_id"))
        .dropna()
        .distinct()
    )
    ids_with_component = skew_join(
        tax_ids.withColumn("node", group_root("tax_id")), components, ["node"], "left"
    )
    members = materialize(
        ids_with_component.select(
            "tax_id", F.coalesce("component", "node").alias("component")
        )
    )
    networks = members.groupBy("component").agg(
        F.min("tax_id").alias("network_id"), F.count("*").alias("network_size")
    )
    return skew_join(members, networks, ["component"]).drop("component")
