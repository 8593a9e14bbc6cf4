"""Resolve the layers and the serving table that a job uses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.schemas import GOLD
from refundery.sources.tables import Inputs
from refundery.storage.lake import DEFAULT_NAME, Lake, Layer
from refundery.storage.table import MissingTableError
from refundery.storage.versioned import VersionedTable

_INPUT_TABLES = {
    "bronze": "bronze_claims",
    "silver": "bronze_claims",
    "gold": "served_claims",
}


def read_layer(
    inputs: Inputs, lake: Lake, layer: str, name: str = DEFAULT_NAME
) -> DataFrame:
    """Read a committed layer from the lake, falling back to the inputs if it has not been built yet.

    The input folder may itself be a storage root. Plain input tables are only used for layers with
    the default name. Raises `MissingTableError` if the layer is not found.
    """
    for source_lake in (lake, Lake(inputs.spark, inputs.folder)):
        if (
            not source_lake.is_unused()
            and (table := source_lake.layer(layer, name)).exists()
        ):
            return table.read()
    if name != DEFAULT_NAME or _INPUT_TABLES[layer] not in inputs:
        raise MissingTableError(f"{layer}/{name} has not been built")
    return inputs.as_stored(_INPUT_TABLES[layer])


def get_serving_table(inputs: Inputs, lake: Lake) -> VersionedTable:
    """Return the lake's serving table, seeding it from any `served_claims` files if it does not exist yet."""
    table = lake.serving()
    if not table.exists() and "served_claims" in inputs:
        table.create_from_files(inputs.path("served_claims"), GOLD)
    return table


def row_and_claim_counts() -> list[Column]:
    """Return the aggregates `row_count` (including duplicates) and `claims` (distinct claim numbers)."""
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("numero_perdcomp").alias("claims"),
    ]


def snapshot_counts(gold: Layer) -> DataFrame:
    """Count rows and claims per processing date in the 'current' and 'previous' versions of gold."""
    version = gold.version()
    current = gold.read(version).withColumn("snapshot", F.lit("current"))
    previous = gold.read(version - 1).withColumn("snapshot", F.lit("previous"))
    return (
        current.unionByName(previous)
        .groupBy("snapshot", "data_processamento")
        .agg(*row_and_claim_counts())
    )
