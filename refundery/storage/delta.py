"""Delta-backed silver and gold tables, for sessions with Delta Lake enabled."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundery.storage.files import Location
from refundery.storage.table import LoadId, MissingTableError, TableExistsError


class DeltaTable:
    """A `Table` stored at a Delta path. Uses Delta's version numbers, which start at 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Location(spark, path).uri()

    def exists(self) -> bool:
        return any(
            name.endswith(".json")
            for name in Location(self.spark, f"{self.path}/_delta_log").names()
        )

    def version(self) -> int:
        return self._history().agg(F.max("version")).first()[0]

    def version_of(self, load: LoadId) -> int | None:
        """Return the version written by the load's latest step, or `None` if `load` is not committed."""
        step, version = self._latest_of(load.name)
        return version if step is not None and step >= load.step else None

    def last_step(self, load_name: str) -> int | None:
        return self._latest_of(load_name)[0]

    def read(self, version: int | None = None) -> DataFrame:
        if not self.exists():
            raise MissingTableError(self.path)
        options = {} if version is None else {"versionAsOf": version}
        return self.spark.read.format("delta").options(**options).load(self.path)

    def create(self, df: DataFrame, load: LoadId | None = None) -> None:
        if not self.exists():
            self._write(df, "errorifexists", load)
        elif load is None or self.version_of(load) is None:
            raise TableExistsError(self.path)

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        self._write(df, "append", load)

    def overwrite(self, df: DataFrame, load: LoadId | None = None) -> None:
        self._write(df, "overwrite", load, overwriteSchema="true")

    def _write(
        self, df: DataFrame, mode: str, load: LoadId | None, **options: str
    ) -> None:
        if load is not None:
            options.update(
                txnAppId=load.name,
                txnVersion=str(load.step),
                userMetadata=json.dumps(load._asdict()),
            )
        df.write.format("delta").mode(mode).options(**options).save(self.path)

    def _latest_of(self, load_name: str) -> tuple[int | None, int | None]:
        if not self.exists():
            return None, None
        load_metadata = F.from_json("userMetadata", "name string, step bigint")
        commits = self._history().filter(load_metadata["name"] == load_name)
        return tuple(
            commits.agg(F.max(load_metadata["step"]), F.max("version")).first()
        )

    def _history(self) -> DataFrame:
        return self.spark.sql(
            f"DESCRIBE HISTORY delta.`{self.path.replace('`', '``')}`"
        )
