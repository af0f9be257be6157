"""Tests that estimates stay within their error bounds, on edge-case data and on data large enough to be approximated."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daymend.errors import TableNotFoundError
from daymend.queries import estimates
from daymend.sketches.counters import UPPER_QUANTILES
from daymend.sketches.distinct import SessionSketchStore
from daymend.sketches.membership import IdBloomFilter
from daymend.sources.exports import read_export
from tests.support import bag, connect_duckdb, get_file_mtimes, make_df, readings

FAILURE_PREDICATE = "coalesce(greatest(input_counter, output_counter), 0) >= 900"


@pytest.fixture(scope="module")
def crowded_export(tmp_path_factory, odd_export):
    """Build a skewed export of two days with 150,000 rows each, a third of them duplicates of one device's row."""
    folder = tmp_path_factory.mktemp("crowded")
    conn = connect_duckdb(odd_export)
    for table in conn.sql(
        "SELECT view_name FROM duckdb_views() WHERE NOT internal"
    ).fetchall():
        conn.table(table[0]).write_parquet(str(folder / f"{table[0]}.parquet"))
    conn.sql(
        """WITH numbers AS (SELECT if(range % 3 = 0, 0, range) AS n, range AS position FROM range(300000))
        FROM readings WHERE false UNION ALL BY NAME
        SELECT n::VARCHAR AS acct_session_id, if(n % 5 = 1, 1 + hash(n) % 70, n)::BIGINT AS device_id,
            n // 4 AS timestamp_s, if(n = 0, 900, hash(n) // 4)::BIGINT AS input_counter, n % 1000 AS output_counter,
            (20241108 + position % 2)::VARCHAR AS partition_day
        FROM numbers"""
    ).write_parquet(str(folder / "readings.parquet"))
    return str(folder)


@pytest.fixture(params=["odd_export", "crowded_export"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 2 if exact else 0)


def test_duplicate_rates(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT partition_day, count(*), count(DISTINCT readings),
            count(DISTINCT (device_id, session_key, timestamp_s))
        FROM readings GROUP BY 1 ORDER BY 1"""
    )
    actual = sorted(estimates.approx_duplicate_rate_by_day(spark, data_dir).collect())
    for row, (day, row_count, distinct_rows, distinct_keys) in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert (row.partition_day, row.row_count) == (day, row_count)
        assert close(row.distinct_rows, distinct_rows) and close(
            row.distinct_keys, distinct_keys
        )
        assert row.duplicate_share == 1 - row.distinct_rows / row_count >= 0


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    counter_rows = connect_duckdb(data_dir).sql(
        "SELECT partition_day, input_counter, output_counter FROM readings"
    )
    for day, *counters in counter_rows.fetchall():
        for name, value in zip(("input", "output"), counters):
            values[day, name] += [] if value is None else [value]
    values = {
        key: sorted(group_values)
        for key, group_values in values.items()
        if group_values
    }

    actual = sorted(estimates.approx_counter_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        (*key, quantile) for key in sorted(values) for quantile in UPPER_QUANTILES
    ]
    for day, name, per_mille, value, count in actual:
        group_values = values[day, name]
        min_rank = bisect_left(group_values, value) + 1
        max_rank = bisect_right(group_values, value)
        tolerance = count / 1000 + 1
        assert count == len(group_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_top_devices_include_heavy_hitters_and_exclude_infrequent_devices(
    spark, data_dir
):
    exact = dict(
        connect_duckdb(data_dir)
        .sql(
            f"SELECT device_id, count(*) FROM readings WHERE {FAILURE_PREDICATE} AND device_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    total = sum(exact.values())
    actual = estimates.approx_top_fault_devices(spark, data_dir).collect()
    assert len({row.device_id for row in actual}) == len(actual)
    assert {device for device, count in exact.items() if count >= total / 500} <= {
        row.device_id for row in actual
    }
    for device, estimated_count, total_failing in actual:
        assert total_failing == total and exact[device] >= total / 1000 >= abs(
            estimated_count - exact[device]
        )


def test_rolling_sessions(spark, data_dir):
    rows = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT DISTINCT strptime(partition_day, '%Y%m%d'), device_id, acct_session_id, {FAILURE_PREDICATE} FROM readings"
        )
        .fetchall()
    )
    actual = estimates.approx_rolling_sessions(spark, data_dir).collect()
    assert len(actual) == len({row[0] for row in rows})
    for day, days_present, sessions_before, sessions_after in actual:
        window_rows = [
            row
            for row in rows
            if 0 <= (dt.datetime.strptime(day, "%Y%m%d") - row[0]).days < 7
        ]
        sessions = [(row[1:3], row[3]) for row in window_rows if None not in row]
        assert days_present == len({row[0] for row in window_rows})
        assert close(sessions_before, len({key for key, _ in sessions}))
        assert close(
            sessions_after, len({key for key, is_failing in sessions if not is_failing})
        )


def test_updating_one_sketch_leaves_other_partitions_unchanged(spark, tmp_path):
    store = SessionSketchStore(spark, str(tmp_path))
    days = ["20241108", "20241109"]
    store.update(
        readings(
            spark, [{"partition_day": day, "acct_session_id": day} for day in days]
        ),
        days,
    )
    first_day_mtimes = get_file_mtimes(tmp_path / "partition_day=20241108")
    store.update(
        readings(spark, [{"partition_day": days[1], "device_id": None}]), days[1:]
    )
    assert bag(store.rolling()) == bag([(days[0], 1, 1, 1), (days[1], 2, 1, 1)])
    assert get_file_mtimes(tmp_path / "partition_day=20241108") == first_day_mtimes


def test_id_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    ids_df = spark.range(200_000).select(
        F.col("id").alias("n"), F.concat(F.lit("INV-"), "id").alias("id")
    )
    with pytest.raises(TableNotFoundError):
        IdBloomFilter(spark, str(tmp_path / "ids")).probe(ids_df)
    IdBloomFilter(spark, str(tmp_path / "ids")).build(ids_df.filter("n < 100000"))
    candidates_df = (
        IdBloomFilter(spark, str(tmp_path / "ids")).probe(ids_df).filter("maybe_stored")
    )
    assert candidates_df.filter("n < 100000").count() == 100_000
    assert candidates_df.filter("n >= 100000").count() < 300
    assert sum(path.stat().st_size for path in get_file_mtimes(tmp_path)) < 3 * 100_000


def test_known_id_screen_reports_every_batch_id(spark, odd_export):
    batch_df = read_export(spark, odd_export, "invoice_batch").filter(
        F.col("id").isNotNull()
    )
    stored_ids = [
        row.id for row in read_export(spark, odd_export, "invoice_index").collect()
    ]
    expected_df = batch_df.groupBy("id").agg(
        F.count("*"), F.min("seq"), F.col("id").isin(stored_ids)
    )
    assert bag(estimates.approx_known_id_screen(spark, odd_export)) == bag(expected_df)


def test_empty_bloom_filter_matches_no_ids(spark, tmp_path):
    bloom_filter = IdBloomFilter(spark, str(tmp_path / "ids"))
    bloom_filter.build(make_df(spark, "id string", []))
    assert bag(bloom_filter.probe(make_df(spark, "id string", [("",)]))) == bag(
        [("", False)]
    )
