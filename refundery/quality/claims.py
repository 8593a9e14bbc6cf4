"""Data quality checks that compare claim records with each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.dates import year_first_date
from refundery.functions.ids import has_digits, plain_integer
from refundery.operators.groups import with_previous_row
from refundery.plans.claims import current_claims, get_latest_gold, get_latest_records
from refundery.plans.gold import transform_to_gold
from refundery.schemas import CLAIM_ATTRIBUTES

REFILING_WINDOW_DAYS = 30


def find_conflicting_numbers(bronze: DataFrame) -> DataFrame:
    """Return normalized claim numbers that map to multiple taxpayers or filing dates."""
    gold = transform_to_gold(
        bronze, F.col("batch_date"), F.col("numero_perdcomp").alias("spelling")
    )
    counts_by_number = gold.groupBy("numero_perdcomp").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("spelling").alias("spellings"),
        F.count_distinct("cnpj").alias("taxpayers"),
        F.count_distinct("data_transmissao").alias("filing_dates"),
    )
    return counts_by_number.filter(F.greatest("taxpayers", "filing_dates") > 1)


def find_pending_changes(served: DataFrame, bronze: DataFrame) -> DataFrame:
    """Diff served claims against their latest bronze records, returning one row per claim and changed column."""

    def pack_as_strings(claims: DataFrame, alias: str) -> DataFrame:
        values = F.array(*(F.col(column).cast("string") for column in CLAIM_ATTRIBUTES))
        return claims.select("numero_perdcomp", values.alias(alias))

    old = pack_as_strings(current_claims(served), "old_value")
    new = pack_as_strings(get_latest_gold(bronze), "new_value")
    zipped_values = F.arrays_zip(
        F.lit(list(CLAIM_ATTRIBUTES)).alias("column_name"), "old_value", "new_value"
    )
    comparisons = old.join(new, "numero_perdcomp").select(
        "numero_perdcomp", F.inline(zipped_values)
    )
    return comparisons.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def find_refiled_credits(
    bronze: DataFrame, within_days: int = REFILING_WINDOW_DAYS
) -> DataFrame:
    """Return original claims filed up to `within_days` after another with the same taxpayer, credit type and amount."""
    credit_keys = ["cnpj", "tipo_credito", "credito_valor_centavos"]
    claims = get_latest_records(
        bronze,
        plain_integer("contribuinte_ni").alias("cnpj"),
        "tipo_credito",
        "credito_valor_centavos",
        year_first_date("data_transmissao").alias("filed"),
        _is_amendment().alias("amends"),
    )
    originals = (
        claims.dropna()
        .filter((F.col("credito_valor_centavos") > 0) & ~F.col("amends"))
        .drop("amends")
    )
    order_by = ["filed", "numero_perdcomp"]
    filings = with_previous_row(
        originals, credit_keys, order_by, columns=order_by
    ).select(
        "numero_perdcomp",
        F.col("previous.numero_perdcomp").alias("earlier_number"),
        "cnpj",
        "credito_valor_centavos",
        F.datediff("filed", "previous.filed").alias("days_apart"),
    )
    return filings.filter(F.col("days_apart") <= within_days)


def _is_amendment() -> Column:
    return F.coalesce(has_digits("numero_retificado"), F.lit(False))
