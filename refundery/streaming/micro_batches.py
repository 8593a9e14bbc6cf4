"""Idempotent micro-batch writes: each batch is applied to a table exactly once, even when replayed."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refundery.operators.joins import skew_join, build_range_filter
from refundery.session import empty_dataframe
from refundery.storage.compaction import limit_folders
from refundery.storage.files import Location
from refundery.storage.table import LoadId
from refundery.storage.versioned import VersionedTable

MAX_FOLDERS = 16
DEFAULT_NUM_PARTITIONS = 16

# Retain the last few table versions so that in-flight reads can finish.
RETAINED_VERSIONS = 4

Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    rows: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, LoadId], None],
    interval: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch of `rows` and the load id that its writes must use.

    By default, the query stops after processing all available files, and the next run resumes from the checkpoint.
    If a trigger `interval` such as '10 minutes' is given, the query keeps running instead.
    """
    metadata = Location(rows.sparkSession, f"{checkpoint_dir}/metadata")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, LoadId(json.loads(metadata.read_text())["id"], batch_id)
        )

    writer = rows.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def read_or_empty(table: VersionedTable, schema: StructType) -> DataFrame:
    """Read the table, or return an empty DataFrame with `schema` if it does not exist yet."""
    return table.read() if table.exists() else empty_dataframe(table.spark, schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch(table: VersionedTable, rows: DataFrame, load: LoadId) -> DataFrame:
    """Idempotently append a micro-batch and return its stored rows, compacting to stay within `MAX_FOLDERS`."""
    if table.version_of(load) is None:
        limit_folders(table, MAX_FOLDERS)
        table.append(rows, load)
        table.remove_own_leftovers(RETAINED_VERSIONS)
    return table.read_load(load)


def filter_new_responses(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Deduplicate the batch by response id and drop ids that are already in the table.

    Ids increase over time, so the lookup scans only one column of the table's recent files, unless
    the batch contains a very late duplicate.
    """
    deduplicated_df = batch_df.dropDuplicates(["response_id"])
    if not table.exists():
        return deduplicated_df
    existing_ids_df = (
        table.read()
        .filter(build_range_filter(batch_df, "response_id"))
        .select("response_id")
        .distinct()
    )
    return deduplicated_df.join(existing_ids_df, "response_id", "left_anti")


class AffectedKeys:
    """The distinct `key` values of a micro-batch, used to merge it into tables hash-partitioned by that key.

    Only partitions that contain an affected key are read or written. The partition count, `parts`,
    cannot change once a table has been created.
    """

    def __init__(self, batch_df: DataFrame, key: str, parts: int):
        if parts < 1:
            raise ValueError(f"parts must be at least 1, got {parts}")
        self._key = key
        self._keys = batch_df.select(key).distinct()
        self._suffix = f"-of-{parts}"
        self._part = F.concat(
            F.pmod(F.xxhash64(key), F.lit(parts)).cast("string"), F.lit(self._suffix)
        )
        self._touched = {
            part for (part,) in batch_df.select(self._part).distinct().collect()
        }

    def rows_in(self, table: VersionedTable, schema: StructType) -> DataFrame:
        """Return the table's rows for the affected keys."""
        return self._stored(table, schema, "left_semi")

    def replace_in(self, table: VersionedTable, rows: DataFrame, load: LoadId) -> None:
        """Replace all rows for the affected keys with `rows`, applying inserts, updates and deletes in one commit."""
        merged_df = rows.unionByName(self._stored(table, rows.schema, "left_anti"))
        table.replace_parts(merged_df, self._part, self._is_touched, load)
        table.remove_own_leftovers(RETAINED_VERSIONS)

    def upsert(
        self, table: VersionedTable, rows: DataFrame, merge_fn: Transform, load: LoadId
    ) -> None:
        """Union `rows` with the existing rows for the affected keys, apply `merge_fn` and write the result."""
        self.replace_in(
            table, merge_fn(rows.unionByName(self.rows_in(table, rows.schema))), load
        )

    def store_whole(self, table: VersionedTable, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may have any keys, partitioned for lookups by `rows_in`."""
        table.replace_parts(rows, self._part, lambda part: True)
        table.remove_own_leftovers(keep_versions=1)

    def _stored(self, table: VersionedTable, schema: StructType, how: str) -> DataFrame:
        if not table.exists():
            return empty_dataframe(table.spark, schema)
        return skew_join(
            table.read_parts(self._is_touched), self._keys, [self._key], how
        )

    def _is_touched(self, part: str) -> bool:
        if not part.endswith(self._suffix):
            raise ValueError(
                f"the stream's tables were started with {part.rpartition('-')[2]} parts"
            )
        return part in self._touched
