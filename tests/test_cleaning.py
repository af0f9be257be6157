"""Tests for counter filtering, deduplication, probe queries and sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from daymend.audits.counters import sample_failing_rows, tightened_limits
from daymend.errors import InvalidArgument
from daymend.functions.counters import fails_limit
from daymend.operators.cleaning import filter_counters, probe_rows, get_rejected_rows
from daymend.operators.dedup import dedup_by_key, dedup_rows
from daymend.sources.exports import read_export
from tests.support import bag, make_df, readings

COUNTER_CASES = [
    ("a", 899, 899),
    ("a", 899, 899),
    ("b", 900, 0),
    ("c", 0, 900),
    ("d", None, None),
    ("e", None, 901),
    ("f", -1, -5),
    ("g", 4294967295, 900),
]


@pytest.fixture
def cases(spark):
    return make_df(
        spark, "name string, input_counter long, output_counter long", COUNTER_CASES
    )


@pytest.mark.parametrize(
    "limit, kept", [(900, "adf"), ("900", "adf"), (1, "df"), (0, "f"), (-1, "")]
)
def test_limit_is_exclusive_and_null_is_treated_as_zero(cases, limit, kept):
    expected = bag(row for row in COUNTER_CASES if row[0] in kept)
    assert bag(filter_counters(cases, limit=limit)) == expected
    assert bag(filter_counters(cases, limit=F.lit(int(limit)))) == expected


def test_rejected_rows_complement_valid_rows_and_report_failing_counter(cases):
    rejected_df = get_rejected_rows(cases)
    reasons = dict(rejected_df.select("name", "reason").collect())
    assert reasons == {"b": "input", "c": "output", "e": "output", "g": "both"}
    assert bag(rejected_df.drop("reason")) + bag(filter_counters(cases)) == bag(
        COUNTER_CASES
    )


def test_rejects_string_counter_columns(cases):
    with pytest.raises(InvalidArgument, match="input_counter"):
        filter_counters(
            cases.withColumn("input_counter", F.col("input_counter").cast("string"))
        )


def test_filter_and_dedup_commute_and_are_idempotent(spark, odd_export):
    df = read_export(spark, odd_export, "readings")
    cleaned_df = dedup_rows(filter_counters(df))
    assert (
        bag(cleaned_df)
        == bag(filter_counters(dedup_rows(df)))
        == bag(dedup_rows(filter_counters(cleaned_df)))
    )


def test_signed_zeros_nans_and_reordered_maps_are_duplicates(spark):
    df = spark.sql(
        """SELECT x AS `x.y`, m, struct(array(m)) AS nested, parse_json('[1]') AS v FROM VALUES
            (0.0D, map('a', 1, 'b', 2)), (-0.0D, map('b', 2, 'a', 1)),
            (double('NaN'), null), (double('NaN'), null), (double('NaN'), map()) AS t(x, m)"""
    )
    for deduped_df in (dedup_rows(df), dedup_by_key(df, ["x.y"])):
        assert deduped_df.schema.simpleString() == df.schema.simpleString()
    assert bag(dedup_rows(df).select("m")) == bag([({"a": 1, "b": 2},), (None,), ({},)])
    assert bag(dedup_by_key(df, ["x.y"]).select("m")) == bag(
        [({"a": 1, "b": 2},), (None,)]
    )


def test_dedup_by_key_keeps_same_complete_row_regardless_of_input_order(spark):
    rows = [
        (None, 2, "a"),
        (None, 1, "z"),
        (None, 1, "y"),
        ("k", None, "z"),
        ("k", 0, "a"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = make_df(spark, "key string, rank long, text string", input_rows)
        assert bag(dedup_by_key(df, ["key"])) == bag([(None, 1, "y"), ("k", None, "z")])
        assert bag(dedup_by_key(df, ["key"], ["text"])) == bag(
            [(None, 2, "a"), ("k", 0, "a")]
        )
        assert bag(dedup_by_key(df, ["key"], ["text"], keep_last=True)) == bag(
            [(None, 1, "z"), ("k", None, "z")]
        )


def test_probe_sorts_nulls_first_and_breaks_ties(spark):
    df = make_df(
        spark,
        "n long, name string",
        [(2, "a"), (1, "a"), (3, None), (0, "b"), (9, None)],
    )
    probe_df = probe_rows(df, F.col("n") < 9, ["name"], n=3)
    assert [tuple(row) for row in probe_df.collect()] == [
        (1, 3, None),
        (2, 1, "a"),
        (3, 2, "a"),
    ]


def test_sample_has_expected_size_and_ignores_row_order(spark, odd_export):
    df = read_export(spark, odd_export, "readings")
    failing_rows = set(bag(df.filter(fails_limit())))
    population_by_day = Counter(row[-1] for row in failing_rows)
    sample_df = sample_failing_rows(df, per_day=20)
    sampled_rows = sample_df.collect()

    assert len({row[1:-1] for row in sampled_rows} & failing_rows) == len(sampled_rows)
    assert bag(
        (row.partition_day, row.sample_no, row.day_population) for row in sampled_rows
    ) == bag(
        (day, sample_no, size)
        for day, size in population_by_day.items()
        for sample_no in range(1, min(size, 20) + 1)
    )
    assert bag(sample_failing_rows(df.union(df).repartition(5), per_day=20)) == bag(
        sampled_rows
    )


def test_sampling_is_uniform_across_seeds_regardless_of_duplicates(spark):
    days = [
        f"2024{month:02d}{day:02d}" for month in range(1, 13) for day in range(1, 26)
    ]
    timestamps = [0] * 20 + [1, 2, 3]
    failing_rows = (
        {"partition_day": day, "timestamp_s": ts, "input_counter": 900}
        for day in days
        for ts in timestamps
    )
    df = readings(spark, failing_rows)
    sample_counts = Counter(
        row.timestamp_s
        for seed in range(4)
        for row in sample_failing_rows(df, 1, seed).collect()
    )
    assert sorted(sample_counts) == [0, 1, 2, 3]
    assert all(240 < count < 360 for count in sample_counts.values())


def test_limit_is_tightened_until_convergence(spark):
    values = [1] * 400 + [2**power for power in range(3, 10) for _ in range(10 - power)]
    limit, iterations = 900, 0
    while (
        next_limit := 10
        * sum(below_limit := [v for v in values if v < limit])
        // len(below_limit)
    ) < limit:
        limit, iterations = next_limit, iterations + 1
    df = readings(
        spark,
        (
            {"timestamp_s": ts, "output_counter": value}
            for ts, value in enumerate(values)
        ),
    )
    assert iterations > 2
    assert bag(tightened_limits(df)) == bag(
        [(1, limit, iterations, len(below_limit), len(values) - len(below_limit))]
    )
