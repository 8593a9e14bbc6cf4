"""Flatten nested records into tables with snake_case column names."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refundery.functions.text import snake_case

Path = tuple[str, ...]


class NameCollisionError(ValueError):
    """Raised when multiple fields flatten to the same column name."""


def column_name(source_path: str) -> str:
    """Convert a dotted path to a column name: `credito.valorCentavos` becomes `credito_valor_centavos`."""
    return snake_case(source_path.replace(".", "_"))


def find_name_collisions(source_paths: Iterable[str]) -> dict[str, list[str]]:
    """Return a mapping from each colliding column name to its source paths."""
    paths_by_name = defaultdict(list)
    for path in source_paths:
        paths_by_name[column_name(path)].append(path)
    return {name: paths for name, paths in paths_by_name.items() if len(paths) > 1}


def column_at(*keys: str) -> Column:
    """Return the possibly nested column at path `keys`, escaping dots and backticks in field names."""
    return F.col(".".join("`" + key.replace("`", "``") + "`" for key in keys))


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs to one snake_case column per leaf field in a single projection. Arrays are not exploded."""
    paths = list(leaf_paths(df.schema))
    collisions = find_name_collisions(".".join(path) for path in paths)
    if collisions:
        raise NameCollisionError(f"fields share a column name: {collisions}")
    return df.select(
        *(column_at(*path).alias(column_name(".".join(path))) for path in paths)
    )


def prune_schema(
    schema: StructType, columns: Collection[str], parent_path: Path = ()
) -> StructType:
    """Prune a nested schema to the fields that `flatten` maps to `columns`."""
    pruned_schema = StructType()
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            if nested_schema := prune_schema(field.dataType, columns, path):
                pruned_schema.add(field.name, nested_schema)
        elif column_name(".".join(path)) in columns:
            pruned_schema.add(field)
    return pruned_schema


def leaf_paths(schema: StructType, parent_path: Path = ()) -> Iterator[Path]:
    """Yield the path to each non-struct field in a nested schema."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)
