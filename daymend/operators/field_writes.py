"""Represent a batch's field-level writes to documents in a form that can be aggregated.

Each write is wrapped in a write struct (a "box"), which is null in rows that do not write the field.
This distinguishes writing null from not writing, and makes a field's latest write its last non-null
write struct. Fields that every row overwrites entirely share one write struct. Every other top-level
or nested field has its own.

Maps are merged entry by entry, so a map's write struct holds the entries to upsert, plus an ``afresh``
flag that discards the stored entries if one of the writes set the map to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from daymend.functions.columns import any_of, column, quoted
from daymend.functions.fields import Path, walk_fields

_SHARED_WRITE_STRUCT = "_whole"


class FieldWrites:
    """Build and apply the write structs for a batch with ``batch_schema`` and a target with schema ``stored``.

    ``stored`` must include every field in ``batch_schema``. ``supplied_fields_column`` names the batch's
    optional array column that lists the field paths each row supplies.
    """

    def __init__(
        self,
        stored: StructType,
        batch_schema: StructType,
        supplied_fields_column: str | None,
    ):
        self._stored = stored
        self._supplied = supplied_fields_column
        self._carried = {
            path: field.dataType.simpleString()
            for path, field in walk_fields(batch_schema)
        }
        written_fields = [field for field in stored if (field.name,) in self._carried]
        self._whole = [
            field.name for field in written_fields if self._is_written_whole(field)
        ]
        self._partial = dict(
            walk_fields(
                StructType(
                    [field for field in written_fields if field.name not in self._whole]
                )
            )
        )
        self._box_names = {
            path: f"_box_{index}" for index, path in enumerate(self._partial)
        }
        map_paths = (
            path
            for path, field in self._partial.items()
            if isinstance(field.dataType, MapType)
        )
        self._map_boxes = [self._box_names[path] for path in map_paths]

    def reduced(self, batch: DataFrame, key: str, seq: Column) -> DataFrame:
        """Return one row per key: its first row's writes (``_first``), merged writes (``_last``) and count (``_rows``)."""
        write_structs = self._boxes()
        writes_df = batch.withColumns(write_structs)
        latest_writes = (
            F.max_by(name, F.when(F.isnotnull(name), seq)).alias(name)
            for name in write_structs
        )
        cleared_seqs = (
            F.max(F.when(F.col(name)["afresh"], seq)).alias(f"{name}_cleared")
            for name in self._map_boxes
        )
        reduced_df = writes_df.groupBy(column(key)).agg(
            F.struct(*latest_writes).alias("_last"),
            F.min_by(F.struct(*write_structs), seq).alias("_first"),
            F.count("*").alias("_rows"),
            *cleared_seqs,
        )
        for struct_name in self._map_boxes:
            reduced_df = _merge_map_entries(
                reduced_df, writes_df, key, seq, struct_name
            )
        return reduced_df

    def applied(self, writes_column: str) -> list[Column]:
        """Return the document's columns after applying the writes in the nullable struct ``writes_column``."""
        return [
            self._value(writes_column, (field.name,), field).alias(field.name)
            for field in self._stored
        ]

    def _boxes(self) -> dict[str, Column]:
        per_field_structs = {
            self._box_names[path]: self._box(path, field)
            for path, field in self._partial.items()
        }
        return per_field_structs | {
            _SHARED_WRITE_STRUCT: F.struct(
                F.lit(True).alias("_present"), *map(quoted, self._whole)
            )
        }

    def _is_written_whole(self, field: StructField) -> bool:
        has_map = any(
            isinstance(nested.dataType, MapType)
            for _, nested in walk_fields(StructType([field]))
        )
        return (
            not has_map
            and self._supplied is None
            and self._carried[(field.name,)] == field.dataType.simpleString()
        )

    def _box(self, path: Path, field: StructField) -> Column:
        """Build the write struct for ``path``. It holds the value or, for a struct field, whether it is non-null."""
        is_struct = isinstance(field.dataType, StructType)
        ancestors = [
            path[:length]
            for length in range(1, len(path))
            if path[:length] in self._carried
        ]
        write_conditions = [
            self._is_supplied(ancestor) & F.isnull(_column_at_path(ancestor))
            for ancestor in ancestors
        ]
        if path in self._carried:
            value = _column_at_path(path)
            write_conditions.append(self._is_supplied(path))
            if is_struct and self._supplied is not None:
                write_conditions.append(
                    F.exists(
                        column(self._supplied),
                        lambda name: name.startswith(".".join(path) + "."),
                    )
                )
        else:
            value = F.lit(None).cast(field.dataType)
        reset_flag = (
            [F.isnull(value).alias("afresh")]
            if isinstance(field.dataType, MapType)
            else []
        )
        return F.when(
            any_of(write_conditions),
            F.struct(
                (F.isnotnull(value) if is_struct else value).alias("value"), *reset_flag
            ),
        )

    def _is_supplied(self, path: Path) -> Column:
        if self._supplied is None:
            return F.lit(True)
        path_prefixes = [".".join(path[:length]) for length in range(1, len(path) + 1)]
        return F.arrays_overlap(column(self._supplied), F.lit(path_prefixes))

    def _value(self, writes_column: str, path: Path, field: StructField) -> Column:
        stored = _column_at_path(path)
        if path[0] in self._whole:
            return F.when(F.isnull(writes_column), stored).otherwise(
                _column_at_path((writes_column, _SHARED_WRITE_STRUCT, *path))
            )
        if path not in self._box_names:
            return stored
        write = _column_at_path((writes_column, self._box_names[path]))
        if isinstance(field.dataType, MapType):
            unchanged_entries = F.map_filter(
                stored, lambda map_key, _: ~F.map_contains_key(write["value"], map_key)
            )
            merged_map = F.when(
                write["afresh"] | F.isnull(stored), write["value"]
            ).otherwise(F.map_concat(unchanged_entries, write["value"]))
            return F.when(F.isnull(write), stored).otherwise(merged_map)
        if not isinstance(field.dataType, StructType):
            return F.when(F.isnull(write), stored).otherwise(write["value"])
        nested_cols = (
            self._value(writes_column, (*path, nested.name), nested).alias(nested.name)
            for nested in field.dataType
        )
        return F.when(
            F.coalesce(write["value"], F.isnotnull(stored)), F.struct(*nested_cols)
        )


def _merge_map_entries(
    reduced_df: DataFrame, writes_df: DataFrame, key: str, seq: Column, struct_name: str
) -> DataFrame:
    """Set a map's write struct in ``_last`` to the latest value of each map key written since it was last cleared."""
    entries_df = (
        writes_df.select(
            column(key),
            seq.alias("_at"),
            F.explode(F.col(struct_name)["value"]).alias("_name", "_value"),
        )
        .groupBy(column(key), "_name")
        .agg(F.max_by("_value", "_at").alias("_value"), F.max("_at").alias("_at"))
        .groupBy(column(key))
        .agg(F.collect_list(F.struct("_name", "_value", "_at")).alias("_entries"))
    )
    cleared_seq = F.col(f"{struct_name}_cleared")
    latest_write = F.col("_last")[struct_name]
    current_entries = F.filter(
        "_entries", lambda entry: cleared_seq.isNull() | (entry["_at"] > cleared_seq)
    )
    merged_map = F.coalesce(
        F.map_from_arrays(current_entries["_name"], current_entries["_value"]),
        latest_write["value"],
    )
    merged_write = F.struct(
        F.when(~latest_write["afresh"], merged_map).alias("value"),
        cleared_seq.isNotNull().alias("afresh"),
    )
    joined_df = reduced_df.join(entries_df, key, "left")
    return joined_df.withColumn(
        "_last",
        F.col("_last").withField(
            struct_name, F.when(latest_write.isNotNull(), merged_write)
        ),
    ).drop("_entries")


def _column_at_path(path: Path) -> Column:
    return F.expr(".".join(map(quoted, path)))
