"""The storage root for medallion layers, reports, models and streaming checkpoints."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from refundery.session import has_delta
from refundery.storage.delta import DeltaTable
from refundery.storage.files import Location, OwnFolder
from refundery.storage.scratch import scratch_folder
from refundery.storage.versioned import PARQUET, FileFormat, VersionedTable

LAYERS = ("bronze", "silver", "gold")
DEFAULT_NAME = "claims"

Layer = VersionedTable | DeltaTable


class Lake:
    """Tables under `root`, which defaults to a lazily allocated folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._given_root = root

    @cached_property
    def root(self) -> str:
        return (
            self._given_root.rstrip("/")
            if self._given_root
            else scratch_folder(self.spark).path
        )

    def is_unused(self) -> bool:
        """Return whether the lake is known to be empty without any I/O: no root was given or allocated yet."""
        return not self._given_root and "root" not in vars(self)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def layer(self, layer: str, name: str = DEFAULT_NAME) -> Layer:
        """Return the table at `<root>/<layer>/<name>`. Silver and gold use Delta if the session supports it."""
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, got {layer!r}")
        table_cls = (
            DeltaTable
            if layer != "bronze" and has_delta(self.spark)
            else VersionedTable
        )
        return table_cls(self.spark, self.path(f"{layer}/{name}"))

    def serving(self) -> VersionedTable:
        """Return the serving table used by loads that have no database configured."""
        return self.table("serving/claims")

    def table(self, name: str, file_format: FileFormat = PARQUET) -> VersionedTable:
        """Return the table at `<root>/<name>`."""
        return VersionedTable(self.spark, self.path(name), file_format)

    def save_layer(
        self, layer: str, df: DataFrame, name: str = DEFAULT_NAME
    ) -> DataFrame:
        """Overwrite a layer and return its committed rows."""
        table = self.layer(layer, name)
        table.overwrite(df)
        return table.read()

    def save(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Overwrite a table and return its committed rows."""
        table = self.table(name, file_format)
        table.overwrite(df)
        return table.read()

    def export(
        self, category: str, name: str, df: DataFrame, file_format: FileFormat
    ) -> DataFrame:
        """Export `df` to `<root>/<category>/<name>` as plain files for external tools, and read it back.

        The files are written to a sibling staging folder, which then replaces the target. Any previous
        export is archived under `<root>/<category>/_replaced`.
        """
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(
                f"the name must be that of one visible folder, got {name!r}"
            )
        parent = Location(self.spark, self.path(category))
        staging = OwnFolder(parent, "_draft-")
        target = parent / name
        try:
            file_format.writer(df).save(staging.path)
            if target.exists():
                target.move_to(parent / f"_replaced/{name}-{uuid.uuid4().hex}")
            staging.move_to(target)
        finally:
            staging.remove()
        return file_format.read(self.spark, df.schema, [target.path])
