"""The input tables that jobs read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refundery import schemas
from refundery.session import empty_dataframe
from refundery.storage.files import Location
from refundery.storage.lake import Lake
from refundery.storage.table import MissingTableError

SCHEMAS = {
    "id_files": schemas.ID_FILES,
    "crawl_runs": schemas.CRAWL_RUNS,
    "responses": schemas.RESPONSES,
    "recorded_replies": schemas.RECORDED_REPLIES,
    "bronze_claims": schemas.BRONZE_CLAIMS,
    "served_claims": schemas.GOLD,
    "status_codes": schemas.STATUS_CODES,
}

_STREAM_OPTIONS = {
    # Cap the micro-batch size so a stream does not process a large backlog all at once.
    "maxFilesPerTrigger": "10000",
    # By default, Spark ignores files more than a week older than the newest one seen.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each table as `<name>.parquet`, either a single file or a directory of files.

    A storage root is also a valid input directory. Crawls write their runs and responses to it, and the
    bronze layer and serving table built there are used as `bronze_claims` and `served_claims`.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared columns."""
        lake = Lake(self.spark, self.folder)
        if name == "bronze_claims" and (bronze := lake.layer("bronze")).exists():
            return bronze.read()
        if name == "served_claims" and (serving := lake.serving()).exists():
            return serving.read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __contains__(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def so_far(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or return an empty DataFrame if it does not exist yet."""
        return (
            self[name] if name in self else empty_dataframe(self.spark, SCHEMAS[name])
        )

    def land(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table as new Parquet files."""
        df.select(*SCHEMAS[name].names).write.mode("append").parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        if name not in self:
            raise MissingTableError(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        path = self.path(name)
        if Location(self.spark, path).is_file():
            # The file stream source accepts only directories and globs, so match the single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**_STREAM_OPTIONS)
            .parquet(path)
        )
