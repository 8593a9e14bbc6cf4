"""Bronze schema inference: capture every field the service returned, at any nesting depth.

A leaf is a value in a record that is neither null nor an object; arrays are not flattened. Its
source path is its keys joined by dots.

Records with the same shape (keys and types) have the same leaves, so records are first counted by
shape and only one example of each shape is traversed.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from refundery.functions.arrays import let
from refundery.functions.payload import parse_elements, parse_json_strict
from refundery.functions.text import snake_case_value
from refundery.operators.flatten import (
    NameCollisionError,
    Path,
    column_at,
    column_name,
    leaf_paths,
    find_name_collisions,
)
from refundery.operators.joins import repartition_fixed
from refundery.plans.bronze import (
    LINEAGE_COLUMNS,
    select_batch_bodies,
    build_declared_bronze,
    parsed_body,
    with_record_id,
)
from refundery.schemas import BRONZE_CLAIMS, SERVICE_RECORD
from refundery.session import temporary_settings
from refundery.storage.scratch import materialize
from refundery.storage.table import LoadId, Table

# Treat keys as case-sensitive, use the last value of a duplicate key, and preserve variant types on write.
_RAW_JSON_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.writeShredding.enabled": "false",
}

# The recursion limit exceeds the maximum nesting depth that Spark's JSON parser accepts.
_ALL_MEMBERS_SQL = """
    WITH RECURSIVE members MAX RECURSION LEVEL 1024 AS (
        SELECT shape, records, first_day, last_day, CAST(array() AS ARRAY<STRING>) AS keys, example AS value
        FROM {shapes}
        UNION ALL
        SELECT shape, records, first_day, last_day, array_append(keys, member_key), member_value
        FROM members LATERAL VIEW explode(TRY_CAST(value AS MAP<STRING, VARIANT>)) AS member_key, member_value
    )
    SELECT * FROM members LIMIT ALL
"""

_log = logging.getLogger(__name__)


def build_inferred_bronze(bodies: DataFrame, bronze: Table) -> DataFrame:
    """Overwrite `bronze` with one row per record and one column per source path, and return the column mapping.

    `bodies` is the materialized output of `select_batch_bodies`. Paths with mixed types are stored as
    strings. If paths collide on a column name, `bronze` is left unchanged and the mapping flags them
    in `collides`. The `LINEAGE_COLUMNS` come first, except for any shadowed by an inferred column.
    """
    with temporary_settings(bodies.sparkSession, _RAW_JSON_CONF):
        columns = materialize(_infer_column_layout(_extract_leaves_by_shape(bodies)))
        layout = sorted(columns.collect())
        if colliding_paths := [
            column.source_path for column in layout if column.collides
        ]:
            _log.error(
                "bronze was left as it was, because these paths share column names: %s",
                colliding_paths,
            )
        else:
            bronze.overwrite(
                _parse_typed_records(bodies, layout)
                if layout
                else build_declared_bronze(bodies)
            )
    return columns.select("source_path", "column_name", "filled_rows", "collides")


def build_complete_bronze(
    bodies: DataFrame, bronze: Table, load: LoadId | None = None
) -> None:
    """Overwrite `bronze` with the output of `build_declared_bronze` plus one column per undeclared source path.

    `bodies` is the materialized output of `select_batch_bodies`. Undeclared values are stored as
    strings, with numbers and arrays as JSON. This is lossless and keeps column types stable across
    loads. Raises `NameCollisionError` without writing if two columns would share a name.
    """
    declared_paths = {".".join(path) for path in leaf_paths(SERVICE_RECORD)}
    with temporary_settings(bodies.sparkSession, _RAW_JSON_CONF):
        layout = sorted(
            _infer_column_layout(_extract_leaves_by_shape(bodies))
            .filter(~F.col("source_path").isin(*declared_paths))
            .collect()
        )
        if collisions := find_name_collisions(
            [
                *LINEAGE_COLUMNS,
                *declared_paths,
                *(column.source_path for column in layout),
            ]
        ):
            raise NameCollisionError(f"fields share a column name: {collisions}")
        bronze.overwrite(
            (
                _parse_with_undeclared_fields(bodies, layout)
                if layout
                else build_declared_bronze(bodies)
            ),
            load,
        )


def unpivot_undeclared_columns(layer: DataFrame) -> DataFrame:
    """Unpivot a layer's undeclared columns to `(response_id, record_no, column_name, field_value)`, dropping nulls."""
    names = [
        name
        for name in layer.columns
        if name not in (*LINEAGE_COLUMNS, *BRONZE_CLAIMS.names)
    ]
    values = F.map_from_arrays(F.lit(names), F.array(*map(column_at, names))).cast(
        "map<string, string>"
    )
    unpivoted = layer.select(
        "response_id",
        "record_no",
        F.explode(values).alias("column_name", "field_value"),
    )
    return unpivoted.dropna(subset="field_value")


def get_field_history(responses: DataFrame) -> DataFrame:
    """Return the record count and the first and last day seen for each `source_path` and `json_type`.

    An extra row with a null path has the same statistics for all records, including those with no fields.
    """
    with temporary_settings(responses.sparkSession, _RAW_JSON_CONF):
        # Repartition first: deduplication sorts each task's bodies, which are many times their on-disk size.
        leaves = _extract_leaves_by_shape(
            select_batch_bodies(repartition_fixed(responses, "response_id"))
        )
    typed_leaves = (
        leaves.withColumn("json_type", _json_type(F.col("value")))
        .drop("keys", "value")
        .distinct()
    )
    return materialize(
        typed_leaves.groupBy("source_path", "json_type").agg(
            F.sum("records").alias("records"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def _extract_leaves_by_shape(bodies: DataFrame) -> DataFrame:
    """Return one row per leaf of each shape, plus a row with a null path for the shape itself.

    Each row has an example `value` and the shape's record count and date range.
    """
    members = bodies.sparkSession.sql(
        _ALL_MEMBERS_SQL, shapes=_aggregate_shapes(bodies)
    )
    is_root = F.size("keys") == 0
    value = F.col("value")
    leaves = members.filter(is_root | ~(_is_object(value) | F.is_variant_null(value)))
    return leaves.withColumn("source_path", F.when(~is_root, F.array_join("keys", ".")))


def _aggregate_shapes(bodies: DataFrame) -> DataFrame:
    """Return the record count, date range and one `example` record for each `shape`.

    Selecting a record in the aggregation would sort the entire input. Instead, the aggregation keeps
    only the first response id per shape, and those responses are reparsed to get the examples.
    """
    records = _parse_records_with_shape(bodies)
    shape_hash = F.sha2("shape", 256)
    shape_stats = records.groupBy("shape").agg(
        F.count("*").alias("records"),
        F.min("batch_date").alias("first_day"),
        F.max("batch_date").alias("last_day"),
        F.min("response_id").alias("first_response"),
    )
    shapes = materialize(shape_stats.withColumn("shape", shape_hash))
    is_first_response = F.col("response_id").eqNullSafe(F.col("first_response"))
    candidates = _parse_records_with_shape(
        bodies.join(shapes, is_first_response, "left_semi")
    ).withColumn("shape", shape_hash)
    examples = (
        candidates.join(shapes, "shape")
        .filter(is_first_response)
        .dropDuplicates(["shape"])
    )
    return materialize(
        examples.select(
            "shape",
            "records",
            "first_day",
            "last_day",
            F.col("record").alias("example"),
        )
    )


def _parse_records_with_shape(bodies: DataFrame) -> DataFrame:
    """Parse each `record` in the bodies as a variant and add its schema string as `shape`."""
    element = F.explode(parse_elements(F.col("body")))
    records = bodies.select(
        "response_id", "batch_date", element.alias("record")
    ).filter(_is_object(F.col("record")))
    return records.withColumn("shape", F.schema_of_variant("record"))


def _infer_column_layout(leaves: DataFrame) -> DataFrame:
    """Infer each source path's column name and type, and collect the key sequences that map to it.

    A key containing a dot maps to the same path as the equivalent nested keys. A record with both counts once.
    """
    is_first_key_path = (
        F.row_number().over(Window.partitionBy("source_path", "shape").orderBy("keys"))
        == 1
    )
    leaf_counts = leaves.dropna(subset="source_path").withColumn(
        "records", F.when(is_first_key_path, F.col("records"))
    )
    paths = leaf_counts.groupBy("source_path").agg(
        snake_case_value(F.translate("source_path", ".", "_")).alias("column_name"),
        F.sum("records").alias("filled_rows"),
        F.schema_of_variant_agg("value").alias("value_type"),
        F.sort_array(F.collect_set("keys")).alias("spellings"),
    )
    return paths.withColumn(
        "collides", F.count("*").over(Window.partitionBy("column_name")) > 1
    )


def _parse_typed_records(bodies: DataFrame, layout: Sequence[Row]) -> DataFrame:
    """Reparse the bodies into the columns in `layout`, using a merged schema that covers every record."""
    leaf_types = {
        tuple(keys): _column_type(column.value_type)
        for column in layout
        for keys in column.spellings
    }
    record_type = _build_nested_type(leaf_types)
    elements = bodies.select(
        "response_id",
        "batch_date",
        F.posexplode(_parse_body_elements(record_type)).alias("place", "record"),
    )
    records = with_record_id(
        elements.dropna(subset="record").withColumn("record_no", F.col("place") + 1)
    )
    inferred_names = {column.column_name for column in layout}
    lineage_columns = [name for name in LINEAGE_COLUMNS if name not in inferred_names]
    return records.select(
        *lineage_columns,
        *_extract_columns(F.col("record"), record_type, layout, leaf_types),
    )


def _parse_with_undeclared_fields(
    bodies: DataFrame, layout: Sequence[Row]
) -> DataFrame:
    paths = [tuple(keys) for column in layout for keys in column.spellings]
    undeclared_type = _build_nested_type(dict.fromkeys(paths, VariantType()))
    declared_records = parsed_body(bodies.sparkSession.sparkContext, SERVICE_RECORD)

    def attach_undeclared(elements: Column) -> Column:
        return F.transform(
            declared_records,
            lambda record: record.withField(
                "further", F.get(elements, record["record_no"] - 1)
            ),
        )

    records = with_record_id(
        bodies.select(
            "response_id",
            "batch_date",
            F.inline(let(_parse_body_elements(undeclared_type), attach_undeclared)),
        )
    )
    declared_columns = [
        column_at("record", *path).alias(column_name(".".join(path)))
        for path in leaf_paths(SERVICE_RECORD)
    ]
    undeclared_columns = _extract_columns(
        F.col("further"), undeclared_type, layout, dict.fromkeys(paths, StringType())
    )
    return records.select(*LINEAGE_COLUMNS, *declared_columns, *undeclared_columns)


def _parse_body_elements(record_type: DataType) -> Column:
    """Parse the body into an array of records, preserving positions. Non-object elements become null."""
    body = F.col("body")
    array_type = ArrayType(record_type)
    # Parsing via variants is slower, so it is only a fallback for bodies that are not a plain array of objects.
    parsed_array = F.when(body.startswith("["), parse_json_strict(body, array_type))
    return F.coalesce(parsed_array, parse_elements(body).try_cast(array_type))


def _extract_columns(
    record: Column,
    record_type: DataType,
    layout: Sequence[Row],
    leaf_types: Mapping[Path, DataType],
) -> Iterator[Column]:
    for column in layout:
        candidates = (
            _extract_leaf(record, record_type, keys, leaf_types[tuple(keys)])
            for keys in column.spellings
        )
        yield reduce(F.coalesce, candidates).alias(column.column_name)


def _build_nested_type(leaf_types: Mapping[Path, DataType]) -> DataType:
    """Build a nested struct type from `leaf_types`, using a variant where a path is both a leaf and an object."""
    if () in leaf_types:
        return leaf_types[()] if len(leaf_types) == 1 else VariantType()
    children = defaultdict(dict)
    for keys, leaf_type in leaf_types.items():
        children[keys[0]][keys[1:]] = leaf_type
    return StructType(
        [
            StructField(key, _build_nested_type(leaves))
            for key, leaves in children.items()
        ]
    )


def _extract_leaf(
    value: Column, value_type: DataType, keys: Sequence[str], leaf_type: DataType
) -> Column:
    """Extract the leaf at `keys` from a value whose type was built by `_build_nested_type`."""
    if isinstance(value_type, VariantType):
        if not keys:
            return F.when(~_is_object(value), value.try_cast(leaf_type))
        value_type = StructType().add(keys[0], value_type)
        value = value.try_cast(value_type)
    return (
        _extract_leaf(value[keys[0]], value_type[keys[0]].dataType, keys[1:], leaf_type)
        if keys
        else value
    )


def _is_object(variant: Column) -> Column:
    return variant.try_cast(StructType()).isNotNull()


def _json_type(value: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(
        type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(type_name)
    ).otherwise("number")


@cache
def _column_type(variant_schema: str) -> DataType:
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _to_parquet_type(DataType.fromDDL(ddl))


def _to_parquet_type(data_type: DataType) -> DataType:
    """Recursively replace mixed types, null types and structs that Parquet cannot store with strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if isinstance(data_type, StructType):
        if not 0 < len({name.lower() for name in data_type.names}) == len(data_type):
            return StringType()
        return StructType(
            [
                StructField(field.name, _to_parquet_type(field.dataType))
                for field in data_type
            ]
        )
    return StringType() if isinstance(data_type, VariantType | NullType) else data_type
