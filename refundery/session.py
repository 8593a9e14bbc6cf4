"""Spark session configuration. Every job takes an existing session and leaves it running."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DELTA_EXTENSION = "io.delta.sql.DeltaSparkSessionExtension"
_DELTA_CATALOG = "org.apache.spark.sql.delta.catalog.DeltaCatalog"


def session_options(
    *, delta: bool = False, shuffle_partitions: int | None = None
) -> dict[str, str]:
    """Return the recommended Spark settings. They affect speed and memory use, not results.

    `delta` stores silver and gold as Delta tables. `start_session` fetches the jars that match an
    installed `delta-spark` package; without that package they must be on the classpath.
    """
    options = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A response body can reach a megabyte, and the vectorized reader holds a full batch in memory.
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        "spark.sql.session.timeZone": "UTC",
        # Jobs run many short stages. These settings avoid repeating codegen and explain output for the same plans.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        options["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if delta:
        options["spark.sql.extensions"] = _DELTA_EXTENSION
        options["spark.sql.catalog.spark_catalog"] = _DELTA_CATALOG
    return options


def start_session(
    app_name: str = "refundery",
    options: Mapping[str, str] | None = None,
    log_level: str = "ERROR",
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `options`."""
    settings = {**session_options(), **(options or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    if _DELTA_EXTENSION in settings.get("spark.sql.extensions", "") and find_spec(
        "delta"
    ):
        packages = [
            name for name in settings.get("spark.jars.packages", "").split(",") if name
        ]
        builder = import_module("delta").configure_spark_with_delta_pip(
            builder, packages
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def has_delta(spark: SparkSession) -> bool:
    """Return whether the session was started with the Delta Lake extension."""
    return _DELTA_EXTENSION in (spark.conf.get("spark.sql.extensions", None) or "")


def make_importable(spark: SparkSession) -> None:
    """Add this package's parent directory to the workers' `PYTHONPATH` so a checkout runs without installation.

    Remote executors still need the package installed or passed via `--py-files`.
    """
    environment = spark.sparkContext.environment
    source_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if source_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, source_root])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to queries planned and run inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)
