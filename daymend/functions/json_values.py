"""Strict JSON parsing based on Spark's variant type.

``from_json`` coerces values of the wrong type and cannot distinguish a missing member from a null
one. Here an object is a map from member name to variant: a missing member is SQL null, a null
member is a variant that holds JSON null, and no values are coerced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from daymend.errors import InvalidArgument
from daymend.functions.columns import all_of

JSON_OBJECT_TYPE = "map<string,variant>"

# A variant loses the literal type of very long numbers: 39 digits parse as a double, and 20 digits
# with ".0" as an integer. Truncating digits outside strings keeps the two types distinguishable.
_LONG_NUMBER_PATTERN = "[0-9]{19}"
_EXCESS_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+")|(?<![0-9.])[1-9][0-9]{17,}(?=[0-9]\.)|(?<=[0-9]{38})[0-9]++'
_WIDE_INTEGER_PATTERN = r"\ADECIMAL\((19|[23][0-9]),0\)"

# The parser rejects deeper nesting and longer strings, even if the JSON is well formed.
MAX_DEPTH, MAX_CHARS = 998, 20_000_000
# Column that flags text over these limits in a job's rejected records.
OVER_LIMIT = "over_limit"
_NON_BRACKET_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^\[\]{}"]++|"'

_VARIANT_TYPES = {
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
    IntegerType(): ("BIGINT",),
    LongType(): ("BIGINT",),
}


def with_json_object(
    df: DataFrame, text_col: str, output_col: str, target_type: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Parse ``text_col`` into ``output_col``, which is null unless the text is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is parsed as the first element of an array whose second element must match the text's hash.
    """
    raw_text = F.col(text_col)
    truncated = F.when(
        raw_text.rlike(_LONG_NUMBER_PATTERN),
        F.regexp_replace(raw_text, _EXCESS_DIGITS_PATTERN, "$1"),
    ).otherwise(raw_text)
    checksum = F.xxhash64(raw_text)
    wrapped = F.concat(
        F.lit("["), truncated, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_fully_parsed = F.try_variant_get(output_col, "$[1]", "long") == checksum
    return once(
        df.withColumn(output_col, F.try_parse_json(wrapped)),
        output_col,
        F.when(is_fully_parsed, F.try_variant_get(output_col, "$[0]", target_type)),
    )


def restore_long_numbers(text: Column, members: Column) -> Column:
    """Return the members from :func:`with_json_object` with very long numbers restored.

    That function truncates such numbers to detect their type, so use it for types and this one for values.
    """
    return F.when(
        members.isNotNull() & text.rlike(_LONG_NUMBER_PATTERN),
        get_object_members(F.try_parse_json(text)),
    ).otherwise(members)


def exceeds_parser_limits(text: Column) -> Column:
    """Return whether brace-enclosed text is too long or too deeply nested for the parser to validate."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    brackets = F.split(F.regexp_replace(text, _NON_BRACKET_PATTERN, ""), "")
    too_deep = (
        F.aggregate(brackets, F.array(F.lit(0), F.lit(0)), track_depth)[1] > MAX_DEPTH
    )
    may_exceed = (F.length(text) > 2 * MAX_DEPTH) & text.rlike(
        r"(?s)\A\s*+\{.*\}\s*+\z"
    )
    return F.when(may_exceed, (F.length(text) > MAX_CHARS) | too_deep).otherwise(False)


def once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown moves a later filter below a plain projection and inlines the expression at
    every reference. The filter cannot be pushed below a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def get_object_members(value: Column) -> Column:
    """Return the members of a variant, or null if it is not an object."""
    return value.try_cast(JSON_OBJECT_TYPE)


def get_array_elements(value: Column) -> Column:
    """Return the elements of a variant, or null if it is not an array."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type: object, array, string, integer, number, boolean or null; SQL null if missing.

    An integer is a number of any length written without a fraction or exponent.
    """

    def to_json_type(variant_schema: Column) -> Column:
        return (
            F.when(variant_schema == "STRING", "string")
            .when(variant_schema == "BIGINT", "integer")
            .when(variant_schema == "VOID", "null")
            .when(variant_schema == "BOOLEAN", "boolean")
            .when(variant_schema.startswith("OBJECT"), "object")
            .when(variant_schema.startswith("ARRAY"), "array")
            .when(variant_schema.rlike(_WIDE_INTEGER_PATTERN), "integer")
            .when(variant_schema.isNotNull(), "number")
        )

    return F.transform(F.array(F.schema_of_variant(value)), to_json_type)[0]


def has_type(value: Column, data_type: DataType) -> Column:
    """Return whether a variant is missing, null or matches the given Spark type without coercion.

    Object members that are not fields of the struct type are ignored.
    """
    if isinstance(data_type, StructType):
        members = get_object_members(value)
        type_matches = members.isNotNull() & all_of(
            has_type(members[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        elements_match = F.forall(
            get_array_elements(value),
            lambda element: has_type(element, data_type.elementType),
        )
        type_matches = F.coalesce(elements_match, F.lit(False))
    elif isinstance(data_type, DoubleType):
        type_matches = json_type(value).isin("integer", "number")
    elif data_type in _VARIANT_TYPES:
        type_matches = F.schema_of_variant(value).isin(*_VARIANT_TYPES[data_type])
        if isinstance(data_type, IntegerType):
            type_matches &= value.try_cast(data_type).isNotNull()
    else:
        raise InvalidArgument(f"JSON has no counterpart of {data_type.simpleString()}")
    return value.isNull() | F.is_variant_null(value) | type_matches


def cast_variant_strict(
    value: Column, data_type: DataType, original_value: Column | None = None
) -> Column:
    """Cast a variant to the given Spark type; return null if it is missing, null or of another type.

    If the type contains doubles, the value is taken from ``original_value`` when provided.
    """
    exact_value = (
        original_value
        if original_value is not None and "double" in data_type.simpleString()
        else value
    )
    return F.when(has_type(value, data_type), exact_value.try_cast(data_type))


def to_json_pointer_segment(name: Column) -> Column:
    """Escape a member name as a JSON Pointer (RFC 6901) segment, including the leading slash."""
    tildes_escaped = F.replace(name, F.lit("~"), F.lit("~0"))
    return F.concat(F.lit("/"), F.replace(tildes_escaped, F.lit("/"), F.lit("~1")))
