"""Maintenance of the serving table, which accumulates duplicate and stale rows from plain appends."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.operators.joins import skew_join
from refundery.plans.claims import current_claims
from refundery.schemas import CLAIM_ATTRIBUTES, GOLD_COLUMNS
from refundery.sources.id_lists import listed_ids
from refundery.storage.scratch import materialize
from refundery.storage.table import LoadId
from refundery.storage.versioned import VersionedTable


def upsert_claims(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert `source` into `target` and add `merge_action`. Both must have one gold row per claim.

    A source row replaces the entire target row, nulls included, unless its load date is earlier.
    """

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("numero_perdcomp", F.struct(*GOLD_COLUMNS[1:]).alias(alias))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new["data_processamento"] >= old["data_processamento"], "updated")
        .otherwise("kept")
    )
    joined = pack_as_struct(target, "old").join(
        pack_as_struct(source, "new"), "numero_perdcomp", "full"
    )
    merged = joined.withColumns(
        {"merge_action": action, "row": F.when(action == "kept", old).otherwise(new)}
    )
    return merged.select("numero_perdcomp", "row.*", "merge_action")


def append_missing_rows(serving: VersionedTable, gold: DataFrame) -> DataFrame:
    """Append the result of `find_missing_rows`, verify that no rows are still missing, and return the appended rows."""
    load_id = LoadId(f"new-only-{uuid.uuid4().hex}")
    serving.append(find_missing_rows(gold, serving.read()), load_id)
    if not find_missing_rows(gold, serving.read()).isEmpty():
        raise RuntimeError(
            f"a second run would append to {serving.path} again; did another job change it?"
        )
    return serving.read_load(load_id)


def find_missing_rows(gold: DataFrame, served: DataFrame) -> DataFrame:
    """Return the distinct `gold` rows missing from `served`, each with its earliest load date.

    Rows are compared with null-safe equality on every column except the load date. Grouping the
    union takes a single shuffle, with duplicates already collapsed by partial aggregation.
    """
    combined = gold.withColumn("served", F.lit(False)).unionByName(
        served.withColumn("served", F.lit(True))
    )
    deduplicated = combined.groupBy("numero_perdcomp", *CLAIM_ATTRIBUTES).agg(
        F.min("data_processamento").alias("data_processamento"),
        F.bool_or("served").alias("served"),
    )
    return deduplicated.filter(~F.col("served")).drop("served")


def deduplicate_claims(served: DataFrame) -> DataFrame:
    """Return each claim's current row, with its row count (`copies`) and earliest load date (`first_loaded`)."""
    aggregates = [
        F.count("*").alias("copies"),
        F.min("data_processamento").alias("first_loaded"),
    ]
    return current_claims(served, totals=aggregates)


def purge_unlisted_taxpayers(serving: VersionedTable, id_files: DataFrame) -> None:
    """Delete rows whose taxpayer is not in any id file. Rows with a null `cnpj` are retained.

    The taxpayers to delete are identified first by scanning only `cnpj`. There are usually few,
    in which case Spark broadcasts them and rewrites the table without a shuffle.
    """
    listed = (
        listed_ids(id_files)
        .select(F.col("tax_id").try_cast("bigint").alias("cnpj"))
        .distinct()
    )
    taxpayers = serving.read().select("cnpj").dropna().distinct()
    unlisted = materialize(taxpayers.join(listed, "cnpj", "left_anti"))
    if not unlisted.isEmpty():
        serving.rewrite(
            lambda df: skew_join(df, unlisted, ["cnpj"], "left_anti").select(
                *df.columns
            )
        )
