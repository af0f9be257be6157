"""Helpers for referencing and comparing columns with arbitrary names and data types."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def quoted(name: str) -> str:
    """Quote an identifier for Spark SQL so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.expr(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all of the given columns are non-null."""
    return all_of(column(name).isNotNull() for name in col_names)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching the condition, returning 0 if none match."""
    value = column(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], F.lit(name)) for name in sorted(conditions)))
    )


def differs(left: Column, right: Column) -> Column:
    """Check null-safe inequality, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can group and sort by this type, i.e. it contains no maps or variants."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a representation that Spark can group and sort by.

    Maps are converted to sorted entry arrays, so insertion order does not affect comparisons.
    """
    if is_comparable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, v: to_comparable(v, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    field_cols = (
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*field_cols))
