"""Schema profiling and field-level lineage for raw JSON patches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.json_values import (
    json_type,
    get_object_members,
    to_json_pointer_segment,
    with_json_object,
)
from daymend.operators.patches import parse_patches


def profile_json_fields(patches: DataFrame) -> DataFrame:
    """Count the occurrences of each member path and JSON type, at any depth outside arrays.

    Documents are first grouped by schema, as there are usually few distinct schemas, and only one
    document per schema is flattened. Text that :func:`classify_patches` labels ``not_object`` is ignored.
    """
    parsed = with_json_object(patches, "doc", "value", "variant").withColumn(
        "shape", F.schema_of_variant("value")
    )
    schema_groups = (
        parsed.filter(F.col("shape").startswith("OBJECT"))
        .groupBy("shape")
        .agg(
            F.any_value("value").alias("value"),
            F.count("*").alias("patches"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    # The number of objects in a document is an upper bound on its nesting depth.
    max_depth = F.regexp_count("shape", F.lit("OBJECT<"))
    return (
        schema_groups.select(
            F.inline(_flatten_members(F.col("value"), max_depth)),
            "patches",
            "first_seq",
            "last_seq",
        )
        .groupBy(
            F.col("path").alias("member_path"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.sum("patches").alias("patches"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def compute_field_lineage(patches: DataFrame) -> DataFrame:
    """Count the writes and null writes per id and top-level field, with the first and last patch to write it."""
    writes = (
        parse_patches(patches)
        .filter(F.col("id").isNotNull())
        .select("id", "seq", F.explode("members").alias("field_name", "value"))
        .filter(F.col("field_name") != "id")
        .withColumn("clears", F.is_variant_null("value"))
    )
    return writes.groupBy("id", "field_name").agg(
        F.count("*").alias("times_supplied"),
        F.count_if("clears").alias("times_cleared"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("clears", "seq").alias("ends_null"),
    )


def _flatten_members(document: Column, max_depth: Column) -> Column:
    """Flatten the members of an object and its nested objects into an array of ``(path, level, value)``."""

    def get_children(path: Column, level: Column, value: Column) -> Column:
        return F.transform(
            F.map_entries(get_object_members(value)),
            lambda member: F.struct(
                F.concat(path, to_json_pointer_segment(member["key"])).alias("path"),
                level.alias("level"),
                member["value"].alias("value"),
            ),
        )

    def expand_level(acc: Column, level: Column) -> Column:
        parents = F.filter(acc, lambda member: member["level"] == level)
        children = F.transform(
            parents,
            lambda member: get_children(member["path"], level + 1, member["value"]),
        )
        return F.concat(acc, F.flatten(F.array_compact(children)))

    return F.aggregate(
        F.sequence(F.lit(1), max_depth),
        get_children(F.lit(""), F.lit(1), document),
        expand_level,
    )
