"""Tests for day validation, limit parsing, hashing and attribute parsing."""

import pytest
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions import days
from daymend.functions.attributes import parse_attributes
from daymend.functions.counters import parse_limit, try_parse_limit, volume_bytes
from daymend.functions.hashing import hashed_id, readable_id, row_hash
from tests.odd_export import GREATEST, LEAST
from tests.support import make_df, frozen, readings

VALID_DAYS = ["20240229", "00010101", "99991231"]
NONEXISTENT_DATES = ["20230229", "20241301", "00000101"]
INVALID_DAYS = [
    *NONEXISTENT_DATES,
    "",
    "2024-11-08",
    "2024118",
    " 20241108",
    "20241108\n",
    "２０２４１１０８",
]
VALID_LIMITS = {"900": 900, "0900": 900, "-1": -1, "-0": 0, "9" * 18: 10**18 - 1}
INVALID_LIMITS = ["", "-", "+9", "9e2", "9.0", " 9", "9\n", "9" * 19, "٩"]


@pytest.mark.parametrize("day", [*INVALID_DAYS, 20241108, None])
def test_rejects_malformed_day(day):
    with pytest.raises(InvalidArgument):
        days.validate_days([day])


def test_days_are_split_sorted_and_deduplicated():
    assert days.validate_days(" 20241109\t20241108 20241109") == [
        "20241108",
        "20241109",
    ]
    assert days.days_between("20240228", "20240301") == [
        "20240228",
        "20240229",
        "20240301",
    ]


def test_is_valid_day_matches_validate_days(spark):
    df = make_df(spark, "text string", [(text,) for text in VALID_DAYS + INVALID_DAYS])
    assert days.validate_days(VALID_DAYS)
    assert [
        row.text for row in df.filter(days.is_valid_day(F.col("text"))).collect()
    ] == VALID_DAYS


@pytest.mark.parametrize("limit", [*INVALID_LIMITS, 9.5, True, None])
def test_rejects_malformed_limit(limit):
    with pytest.raises(InvalidArgument):
        parse_limit(limit)


def test_try_parse_limit_matches_parse_limit(spark):
    df = make_df(
        spark, "text string", [(text,) for text in [*VALID_LIMITS, *INVALID_LIMITS]]
    )
    assert {text: parse_limit(text) for text in VALID_LIMITS} == VALID_LIMITS
    assert dict(
        df.select("text", try_parse_limit(F.col("text"))).collect()
    ) == VALID_LIMITS | dict.fromkeys(INVALID_LIMITS)


def test_to_epoch_period_matches_floor_division(spark):
    timestamps = [LEAST, -901, -900, -1, 0, 899, 900, GREATEST]
    df = make_df(spark, "time long", [(timestamp,) for timestamp in timestamps])
    result_df = df.select("time", days.to_epoch_period(F.col("time"), 900))
    assert dict(result_df.collect()) == {
        timestamp: timestamp // 900 for timestamp in timestamps
    }


def test_volume_bytes_is_exact_beyond_64_bits(spark):
    row = dict.fromkeys(["input_counter", "output_counter", "input_octets"], GREATEST)
    assert (
        readings(spark, [row]).select(volume_bytes()).first()[0]
        == 2 * GREATEST * 2**32 + GREATEST
    )


def test_hashes_and_ids_do_not_collide_for_similar_keys(spark):
    keys = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', "b"),
        ("a", '","b'),
        (None, None),
    ]
    df = make_df(spark, "`left.part` string, right string", keys)
    actual = df.select(row_hash(df.schema), hashed_id(df.columns)).collect()
    assert [len(set(values)) for values in zip(*actual)] == [len(keys), len(keys)]


def test_row_hash_depends_on_array_order_but_not_map_order(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (array(1, null), map('a', 1, 'b', 2)), (array(null, 1), map('a', 1, 'b', 2)),"
        " (array(1, null), map('b', 2, 'a', 1)) AS t(list, attributes)"
    )
    base_hash, moved_null_hash, reordered_map_hash = (
        row[0] for row in df.select(row_hash(df.schema)).collect()
    )
    assert base_hash == reordered_map_hash != moved_null_hash


def test_readable_id_is_null_if_any_key_column_is_null(spark):
    df = make_df(spark, "device long, handle string", [(-1, "a:b"), (None, "a")])
    assert [row[0] for row in df.select(readable_id(df.columns)).collect()] == [
        "-1:a:b",
        None,
    ]


def test_parse_attributes_returns_sorted_entries(spark):
    expected = {
        None: None,
        ";;": (),
        "b=2;a=1": (("a", "1"), ("b", "2")),
        "a=2;b;a=1=x;": (("a", "1=x"), ("b", None)),
        "=1; a=": (("", "1"), (" a", "")),
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    actual = df.select("text", parse_attributes(F.col("text"))).collect()
    assert {text: frozen(entries) for text, entries in actual} == expected
