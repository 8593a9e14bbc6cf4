"""Company id lists from providers: text files with one id per line.

Lists from a directory, the `id_files` table or the caller all share the `(file_name, content)`
schema, so downstream code handles them uniformly. A file may span multiple rows.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundery.functions.ids import normalize_id
from refundery.functions.text import has_content, strip
from refundery.schemas import ID_FILES
from refundery.sources.tables import Inputs
from refundery.storage.scratch import materialize

_BOM = "\N{BYTE ORDER MARK}"


def find_id_files(
    inputs: Inputs, id_paths: Sequence[str] = (), ids: Sequence[str] = ()
) -> DataFrame:
    """Union the text files at `id_paths` with `ids`, falling back to the `id_files` table if neither is given."""
    sources = []
    if id_paths:
        sources.append(read_id_files(inputs.spark, id_paths))
    if ids:
        sources.append(create_id_file(inputs.spark, ids))
    return reduce(DataFrame.unionByName, sources) if sources else inputs["id_files"]


def read_id_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read id lists from UTF-8 files, directories or glob patterns on any file system.

    Files are read line by line, so large files are split across tasks. Spark's text reader strips the
    byte order mark (BOM), so it is restored when the file size exceeds the bytes read by the BOM's length.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    text = spark.read.text(paths, lineSep="\n")
    lines = materialize(
        text.select(
            file_name,
            "_metadata.file_path",
            "_metadata.file_size",
            line_position,
            "value",
        )
    )
    # Counting one newline per line overcounts by a byte if the file has no trailing newline.
    missing_bytes = F.max("file_size") - F.sum(F.octet_length("value") + 1)
    bom_size = len(_BOM.encode())
    file_stats = lines.groupBy("file_path").agg(
        F.min("place").alias("place"), missing_bytes.alias("dropped")
    )
    boms = file_stats.filter(
        F.col("dropped").between(bom_size - 1, bom_size)
    ).withColumn("mark", F.lit(_BOM))
    restored = lines.join(boms, "place", "left").select(
        "file_name", F.concat_ws("", "mark", "value").alias("content")
    )
    # The text reader returns no rows for a file that contains only a BOM.
    bom_sized_files = (
        spark.read.format("binaryFile").load(paths).filter(F.col("length") == bom_size)
    )
    return restored.union(
        bom_sized_files.filter(F.col("content") == _BOM.encode()).select(
            file_name, F.lit(_BOM)
        )
    )


def create_id_file(
    spark: SparkSession, ids: Iterable[str], file_name: str = "caller"
) -> DataFrame:
    """Create a single id list from caller-supplied ids."""
    return spark.createDataFrame([(file_name, "\n".join(ids))], ID_FILES)


def provider() -> Column:
    """Derive the provider tag from `file_name`."""
    return F.upper("file_name").alias("provider")


def parse_id_lines(id_files: DataFrame) -> DataFrame:
    """Return `(file_name, provider, raw_id)` for each non-blank line, trimmed but not normalized."""
    return _explode_non_blank_lines(id_files).select(
        "file_name", provider(), strip("line").alias("raw_id")
    )


def listed_ids(id_files: DataFrame) -> DataFrame:
    """Return each file's distinct normalized ids and their line counts as `(file_name, tax_id, listings)`."""
    by_id = _explode_non_blank_lines(id_files).groupBy(
        "file_name", normalize_id("line").alias("tax_id")
    )
    return by_id.agg(F.count("*").alias("listings"))


def _explode_non_blank_lines(id_files: DataFrame) -> DataFrame:
    return id_files.select(
        "file_name", F.explode(F.split("content", "\n")).alias("line")
    ).filter(has_content("line"))
