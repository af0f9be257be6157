"""Tests that, with broadcast joins disabled, shuffle size scales with the matching rows rather than the table size."""

import pytest
from pyspark.sql import functions as F
from daymend.operators.documents import update_documents, upsert_documents
from daymend.operators.screening import matching_rows, may_match, exclude_matching_rows
from daymend.session import scoped_settings
from daymend.sources.keyed import KeyedTable
from tests.support import bag, get_final_plan, make_df, get_plan_metric

STORED_ROW_COUNT = 40_000


@pytest.fixture
def no_broadcasts(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def documents(spark, stop, step=1, total=0):
    return spark.range(0, stop, step, 4).select(
        F.col("id").cast("string"), F.lit(total).alias("total")
    )


def count_shuffled_records(df) -> int:
    return sum(get_plan_metric(df, "Exchange", "shuffleRecordsWritten"))


@pytest.mark.parametrize("merge", [update_documents, upsert_documents])
def test_prefiltered_merge_gives_same_result_and_shuffles_only_matching_rows(
    spark, no_broadcasts, merge
):
    target_df = documents(spark, STORED_ROW_COUNT)
    batch_df = documents(spark, STORED_ROW_COUNT + 5000, 100, total=1).withColumn(
        "seq", F.col("id").cast("long")
    )
    options = {"count_as": "updates"} if merge is update_documents else {}
    baseline_df, prefiltered_df = (
        merge(target_df, batch_df, screen=screen, **options) for screen in (False, True)
    )
    assert (prefiltered_df.schema.simpleString(), bag(prefiltered_df)) == (
        baseline_df.schema.simpleString(),
        bag(baseline_df),
    )
    assert (
        count_shuffled_records(prefiltered_df)
        < 1000
        < STORED_ROW_COUNT
        < count_shuffled_records(baseline_df)
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(3_600_000)
    keys_df = spark.range(0, 3_600_000, 3)
    candidates_df = df.filter(may_match(df, keys_df, ["id"]))
    is_match = F.col("id") % 3 == 0
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_match), F.count_if(~is_match)
    ).first()
    assert true_positives == 1_200_000 and false_positives < 0.01 * 2_400_000


@pytest.mark.parametrize(("max_bytes", "most_passing"), [(8000, 15_000), (800, 30_000)])
def test_size_capped_bloom_filter_allows_more_false_positives_but_no_false_negatives(
    spark, max_bytes, most_passing
):
    df = spark.range(30_000)
    keys_df = spark.range(10_000)
    candidates_df = df.filter(may_match(df, keys_df, ["id"], max_bytes))
    assert (
        candidates_df.filter("id < 10000").count() == 10_000
        and candidates_df.count() <= most_passing
    )


@pytest.mark.parametrize("threshold", ["-1", "1m"])
def test_null_duplicate_and_narrower_typed_keys_match_with_and_without_broadcast(
    spark, threshold
):
    matched = [(1, "a", 0), (1, "a", 1), (None, "a", 2), (None, None, 3)]
    unmatched = [(1, None, 4), (2, "a", 5)]
    df = make_df(spark, "`a.b` long, name string, n int", matched + unmatched)
    join_keys = ["a.b", "name"]
    keys_df = make_df(
        spark,
        "`a.b` int, name string",
        [(1, "a"), (1, "a"), (None, "a"), (None, None), (7, "z")],
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            bag(matching_rows(df, keys_df, join_keys)),
            bag(exclude_matching_rows(df, keys_df, join_keys)),
        ) == (bag(matched), bag(unmatched))
        assert (
            "Broadcast" in get_final_plan(matching_rows(df, keys_df, join_keys))
        ) == (threshold != "-1")
        assert bag(exclude_matching_rows(df, keys_df.limit(0), join_keys)) == bag(df)


def test_keyed_table_read_and_lookup_do_not_shuffle_snapshot(
    spark, no_broadcasts, tmp_path
):
    table = KeyedTable(spark, str(tmp_path))
    table.publish(documents(spark, STORED_ROW_COUNT))
    table.put(documents(spark, STORED_ROW_COUNT, 200, total=1))
    result_df = table.lookup(documents(spark, STORED_ROW_COUNT, 100).select("id"))
    assert bag(result_df) == bag(
        (str(key), int(key % 200 == 0)) for key in range(0, STORED_ROW_COUNT, 100)
    )
    assert tuple(table.read().agg(F.count("*"), F.sum("total")).first()) == (
        STORED_ROW_COUNT,
        200,
    )
    assert (
        max(count_shuffled_records(result_df), count_shuffled_records(table.read()))
        < 2000
    )


def test_compaction_merges_small_change_sets_and_rewrites_snapshot_only_for_large_ones(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), max_change_sets=1)
    table.publish(documents(spark, 100))
    table.put(
        documents(spark, 3, total=1), deleted=documents(spark, 100).filter("id = '50'")
    )
    for total in (2, 3):
        table.put(documents(spark, 4 - total, total=total))
    expected = {str(key): max(3 - key, 0) for key in range(100) if key != 50}
    assert (bag(table.read()), len(list(tmp_path.glob("*snapshot*")))) == (
        bag(expected.items()),
        1,
    )

    table.put(documents(spark, 30, total=9))
    expected |= {str(key): 9 for key in range(30)}
    assert (bag(table.read()), len(list(tmp_path.glob("*snapshot*")))) == (
        bag(expected.items()),
        2,
    )
