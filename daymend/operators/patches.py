"""Validate sparse JSON documents against a schema and convert them to typed rows.

A patch is a row with a ``seq`` and a ``doc`` string, which should be a JSON object with an
``id`` and a subset of the schema's fields. A missing field is distinct from an explicit null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.functions.columns import names_where
from daymend.functions.json_values import (
    OVER_LIMIT,
    exceeds_parser_limits,
    has_type,
    json_type,
    restore_long_numbers,
    get_object_members,
    once,
    cast_variant_strict,
    with_json_object,
)
from daymend.schemas import PATCH_FIELDS_SCHEMA, SUPPLIED

VALID = "valid"


def parse_patches(patches_df: DataFrame) -> DataFrame:
    """Parse ``doc`` into ``members`` (null unless it is a JSON object) and ``id`` (null unless valid).

    A valid id is a string or an integer. Ids are cast to string, so 7 and "7" are the same id.
    """
    raw_id = F.col("members")["id"]
    id_string = (
        F.when(
            F.schema_of_variant(raw_id).isin("STRING", "BIGINT"), raw_id.cast("string")
        )
        # Re-read integers wider than 64 bits from the raw JSON to avoid losing precision.
        .when(json_type(raw_id) == "integer", F.get_json_object("doc", "$.id"))
    )
    return once(with_json_object(patches_df, "doc", "members"), "id", id_string)


def classify_patches(
    patches_df: DataFrame, schema: StructType = PATCH_FIELDS_SCHEMA
) -> DataFrame:
    """Run :func:`parse_patches` and add a ``verdict`` and the names of invalid and unknown fields.

    The verdict is ``not_object``, ``bad_id``, ``bad_field`` or ``valid``. A schema field is invalid if it
    is non-null and has the wrong type; values are not coerced. Unknown fields are allowed. Documents too
    long or too deeply nested to parse are also ``not_object``, and are flagged as ``over_limit``.
    """
    members = F.col("members")
    bad_fields = names_where(
        {field.name: ~has_type(members[field.name], field.dataType) for field in schema}
    )
    unknown_fields = F.sort_array(
        F.array_except(F.map_keys(members), F.lit(["id", *schema.names]))
    )
    verdict = (
        F.when(members.isNull(), "not_object")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.size("bad_fields") > 0, "bad_field")
        .otherwise(VALID)
    )
    checked_df = once(
        parse_patches(patches_df), "bad_fields", F.when(members.isNotNull(), bad_fields)
    )
    over_limit = members.isNull() & exceeds_parser_limits(F.col("doc"))
    return checked_df.withColumns(
        {"unknown_fields": unknown_fields, "verdict": verdict, OVER_LIMIT: over_limit}
    )


def patch_values(schema: StructType = PATCH_FIELDS_SCHEMA) -> list[Column]:
    """Return a typed column per schema field for the output of :func:`parse_patches`, followed by ``SUPPLIED``.

    ``SUPPLIED`` lists the fields that are present and correctly typed, in the format expected by
    the ``fields`` argument of the update and upsert operators.
    """
    members = F.col("members")
    exact_members = restore_long_numbers(F.col("doc"), members)
    values = [
        cast_variant_strict(
            members[field.name], field.dataType, exact_members[field.name]
        ).alias(field.name)
        for field in schema
    ]
    return [
        *values,
        F.array_compact(F.array(*_supplied(members, schema, ""))).alias(SUPPLIED),
    ]


def _supplied(members: Column, schema: StructType, prefix: str) -> list[Column]:
    field_paths = []
    for field in schema:
        value = members[field.name]
        path = prefix + field.name
        if isinstance(field.dataType, StructType):
            nested_members = get_object_members(value)
            field_paths.append(
                F.when(F.is_variant_null(value), path).when(
                    nested_members.isNotNull(), f"{path}."
                )
            )
            field_paths += _supplied(nested_members, field.dataType, f"{path}.")
        else:
            field_paths.append(
                F.when(value.isNotNull() & has_type(value, field.dataType), path)
            )
    return field_paths
