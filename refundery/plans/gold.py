"""Gold layer: silver records cleaned, cast and renamed to the nine serving columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.dates import year_first_date
from refundery.functions.ids import digits, has_digits, plain_integer

SILVER_COLUMNS = (
    "numero_perdcomp",
    "tipo_documento",
    "tipo_credito",
    "situacao",
    "descricao_situacao",
    "contribuinte_ni",
    "contribuinte_nome",
    "data_transmissao",
)


class MissingColumnsError(ValueError):
    """Raised when silver is missing columns required to build gold."""


def transform_to_gold(
    silver: DataFrame, processing_date: Column, *extra_columns: Column | str
) -> DataFrame:
    """Transform silver to gold with the given `processing_date`, appending `extra_columns`. Does not shuffle.

    Claim numbers are normalized to digits, and records whose number has none are dropped. Taxpayer ids
    that are not plain integers and filing dates that are not year-first become null. Duplicates are kept.
    """
    require_columns(silver, *SILVER_COLUMNS)
    return silver.filter(has_digits("numero_perdcomp")).select(
        digits("numero_perdcomp").alias("numero_perdcomp"),
        "tipo_documento",
        "tipo_credito",
        "situacao",
        "descricao_situacao",
        plain_integer("contribuinte_ni").alias("cnpj"),
        F.col("contribuinte_nome").alias("razao_social"),
        year_first_date(F.col("data_transmissao").cast("string")).alias(
            "data_transmissao"
        ),
        processing_date.cast("date").alias("data_processamento"),
        *extra_columns,
    )


def require_columns(silver: DataFrame, *names: str) -> None:
    """Raise `MissingColumnsError` if any of `names` are missing from silver, listing all of them."""
    if missing := [name for name in names if name not in silver.columns]:
        raise MissingColumnsError(
            f"silver lacks {', '.join(missing)}; it has {', '.join(silver.columns)}"
        )
