"""Helpers for nested schema traversal and schema evolution."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from daymend.errors import SchemaMismatchError

Path = tuple[str, ...]


def walk_fields(
    schema: StructType, parent_path: Path = ()
) -> Iterator[tuple[Path, StructField]]:
    """Yield ``(path, field)`` pairs depth-first, with each struct before its nested fields."""
    for field in schema:
        path = (*parent_path, field.name)
        yield path, field
        if isinstance(field.dataType, StructType):
            yield from walk_fields(field.dataType, path)


def union_with_schema_evolution(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union two DataFrames by name, keeping the columns and nested fields of both.

    Raises ``SchemaMismatchError`` if the union would change an existing field's type. Spark would
    otherwise coerce the existing values, e.g. turning the postcode "007" into 7.
    """
    union_df = existing_df.unionByName(new_df, allowMissingColumns=True)
    existing_types = _get_leaf_types(existing_df.schema)
    union_types = _get_leaf_types(union_df.schema)
    if changed_fields := [
        ".".join(path)
        for path, data_type in existing_types.items()
        if union_types.get(path) != data_type
    ]:
        raise SchemaMismatchError(
            f"the new rows would change the type of {', '.join(changed_fields)}"
        )
    return union_df


def _get_leaf_types(schema: StructType) -> dict[Path, str]:
    return {
        path: field.dataType.simpleString()
        for path, field in walk_fields(schema)
        if not isinstance(field.dataType, StructType)
    }
