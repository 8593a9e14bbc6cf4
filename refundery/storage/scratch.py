"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from refundery.storage.files import Location, OwnFolder


def scratch_folder(spark: SparkSession) -> OwnFolder:
    """Return a new scratch folder that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="refundery-"))
        checkpoint_dir = sc.getCheckpointDir()
    return OwnFolder(Location(spark, f"{checkpoint_dir.rstrip('/')}/refundery"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space and read it back. The files are deleted when the application exits.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for deciding whether to broadcast the result in later joins.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder.path)
    folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)
