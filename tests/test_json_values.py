"""Tests for strict JSON parsing, using Python's parser as the reference. All malformed JSON is synthetic."""

import json
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.audits.patches import profile_json_fields
from daymend.operators.patches import classify_patches, patch_values, parse_patches
from daymend.plans.bulk import read_responses
from daymend.schemas import BULK_RESPONSES_SCHEMA
from tests.support import bag, make_df

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

names = st.text(alphabet='aA./~` <>:,"é😀', max_size=3)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | names
)
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(names, inner, max_size=3),
)


def patches(spark, json_strings):
    return make_df(spark, "seq long, doc string", list(enumerate(json_strings)))


def reference_census(json_strings):
    seqs_by_path_and_type = defaultdict(list)

    def visit(seq, path, fields):
        for name, value in fields.items():
            pointer = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            seqs_by_path_and_type[pointer, TYPE_NAMES[type(value)]].append(seq)
            if isinstance(value, dict):
                visit(seq, pointer, value)

    for seq, text in enumerate(json_strings):
        if isinstance(document := json.loads(text), dict):
            visit(seq, "", document)
    return [
        (*key, len(seqs), min(seqs), max(seqs))
        for key, seqs in seqs_by_path_and_type.items()
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(names, values, max_size=4) | values, min_size=40, max_size=40
    )
)
def test_field_profile_matches_python_reference(spark, documents):
    json_strings = [
        json.dumps(document, ensure_ascii=seq % 2 == 0)
        for seq, document in enumerate(documents)
    ]
    assert bag(profile_json_fields(patches(spark, json_strings))) == bag(
        reference_census(json_strings)
    )


def test_field_profile_handles_deep_nesting_and_numeric_edge_cases(spark):
    numbers = [
        "-0",
        "1.0",
        "1e2",
        "1E400",
        "9" * 19,
        "-" + "9" * 50,
        "1" + "0" * 25 + ".0",
        "0." + "1" * 50,
    ]
    json_strings = [
        f'{{"n{seq}": {number}, "{"7" * 45}.0": "\\""}}'
        for seq, number in enumerate(numbers)
    ]
    json_strings.append('{"a":' * 60 + "{}" + "}" * 60)
    assert bag(profile_json_fields(patches(spark, json_strings))) == bag(
        reference_census(json_strings)
    )


def test_only_single_well_formed_object_is_valid(spark):
    malformed = [
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},2',
        '{"id":1}]',
        '{"id":1,}',
        "{'id':1}",
        '{"id":01}',
        '{"id":NaN}',
        '{"id":"raw\nbreak"}',
        '{"id":[1',
        '{"id":1 /* remark */}',
    ]
    classified_df = classify_patches(
        patches(spark, [' \r\n{"id":1}\t', *malformed])
    ).select("seq", "verdict")
    assert dict(classified_df.collect()) == {0: "valid"} | dict.fromkeys(
        range(1, len(malformed) + 1), "not_object"
    )


def test_id_must_be_string_or_integer_of_any_length(spark):
    expected_ids = {
        "7": "7",
        '"7"': "7",
        "-0": "0",
        "9" * 25: "9" * 25,
        "9" * 60: "9" * 60,
        '"\\u00e9"': "é",
    }
    expected_ids |= dict.fromkeys(
        ["7.0", "7e0", "1" + "0" * 25 + ".0", "null", "true", "[7]"]
    )
    parsed_df = parse_patches(
        patches(spark, [f'{{"ID": "other", "id": {text}}}' for text in expected_ids])
    )
    assert [
        row.id for row in parsed_df.select("seq", "id").orderBy("seq").collect()
    ] == list(expected_ids.values())


def test_double_field_preserves_large_numbers(spark):
    schema = StructType.fromDDL("rate double, part struct<rate:double>")
    numbers = ["12345678901234567890.5", "1" + "0" * 45, "0.25"]
    json_strings = [
        f'{{"id":1,"rate":{number},"part":{{"rate":{number}}}}}' for number in numbers
    ]
    classified_df = classify_patches(
        make_df(spark, "seq long, doc string", enumerate(json_strings)), schema
    )
    result_df = classified_df.select("verdict", *patch_values(schema)).drop("_supplied")
    assert bag(result_df) == bag(
        ("valid", rate, (rate,)) for rate in (1.2345678901234567e19, 1e45, 0.25)
    )


def test_distinguishes_json_over_parser_limits_from_malformed_json(spark, tmp_path):
    def make_nested_json(depth):
        return '{"id":1,"x":' + "[" * depth + "]" * depth + "}"

    json_strings = [
        make_nested_json(900),
        make_nested_json(1100),
        '{"id":1,"x":[' + '["[["],' * 1100 + "}",
        '{"id":"' + "x" * 21_000_000 + '"}',
    ]
    json_strings.append('{"a":' + "[" * 2100 + "}")
    patches_df = make_df(spark, "seq long, doc string", enumerate(json_strings))
    expected = [
        ("valid", False),
        ("not_object", True),
        ("not_object", False),
        ("not_object", True),
        ("not_object", True),
    ]
    assert bag(
        classify_patches(patches_df).select("seq", F.struct("verdict", "over_limit"))
    ) == bag(enumerate(expected))
    assert profile_json_fields(patches_df.filter("seq in (1, 2, 4)")).isEmpty()

    responses = make_df(
        spark, BULK_RESPONSES_SCHEMA, [(1, None, json_strings[4]), (2, None, "<html>")]
    )
    outcomes = read_responses(responses, str(tmp_path))
    assert bag(outcomes) == bag(
        (response_id, 0, None, None, None, None, None, False) for response_id in (1, 2)
    )
    assert bag(
        spark.read.parquet(str(tmp_path)).select("response_id", "over_limit")
    ) == bag([(1, True), (2, False)])
