"""Tests for document replace, update, insert and upsert operations, and for loading the stored index."""

import json
import random

import pytest
from pyspark.sql import functions as F

from daymend.errors import (
    BatchOutOfOrderError,
    ConcurrentWriteError,
    TableNotFoundError,
    SchemaMismatchError,
)
from daymend.operators import documents
from daymend.plans import index_load
from daymend.plans.index_load import LoadReport, ReadingsReport
from daymend.schemas import INVOICE_INDEX_SCHEMA, INVOICE_PATCHES_SCHEMA
from daymend.sources.journal import Journal
from daymend.sources.keyed import KeyedTable
from tests.support import bag, get_file_mtimes, make_df, readings

TARGET_SCHEMA = "id string, status string, total long, priority string"
BATCH_SCHEMA = "seq long, id string, status string, total long"
STORED_ROWS = [("1", "A", 10, "hi"), ("2", "B", 20, "lo")]
BATCH_ROWS = [
    (2, "1", None, 12),
    (1, "1", "U", 11),
    (3, "3", "N", 30),
    (4, "3", "M", 31),
    (5, None, "X", 0),
]
REPLACED_ROWS = [("1", None, 12, None), STORED_ROWS[1], ("3", "M", 31, None)]
UPSERTED_ROWS = [("1", None, 12, "hi"), STORED_ROWS[1], ("3", "N", 30, None)]


@pytest.fixture
def target(spark):
    return make_df(spark, TARGET_SCHEMA, STORED_ROWS)


@pytest.fixture
def batch(spark):
    return make_df(spark, BATCH_SCHEMA, BATCH_ROWS)


@pytest.fixture
def index(spark, tmp_path, target):
    table = KeyedTable(spark, str(tmp_path / "index"))
    table.publish(target)
    return table


def test_replace_update_insert_and_upsert(target, batch):
    assert bag(documents.replace_documents(target, batch)) == bag(REPLACED_ROWS)
    assert bag(documents.update_documents(target, batch)) == bag(UPSERTED_ROWS[:2])
    assert bag(documents.insert_missing_documents(target, batch)) == bag(
        [("3", 3, "N", 30, 2)]
    )
    assert bag(documents.upsert_documents(target, batch)) == bag(UPSERTED_ROWS)


def test_empty_batch_is_noop(target, batch):
    for load in (
        documents.replace_documents,
        documents.update_documents,
        documents.upsert_documents,
    ):
        assert bag(load(target, batch.limit(0))) == bag(STORED_ROWS)


def test_upsert_preserves_omitted_fields(target, batch):
    supplied_fields = F.when(F.col("seq").isin(2, 3), F.lit(["total"])).otherwise(
        F.lit(["status", "total"])
    )
    merged_df = documents.upsert_documents(
        target, batch.withColumn("fields", supplied_fields), fields="fields"
    )
    assert bag(merged_df) == bag(
        [("1", "U", 12, "hi"), STORED_ROWS[1], ("3", None, 30, None)]
    )


def test_structs_merge_by_field_and_null_clears_them(spark):
    target = make_df(
        spark,
        "id string, at struct<city:string,zip:string>",
        [(doc_id, ("old", "0")) for doc_id in "abc"],
    )
    rows = [
        (1, "a", ("new", 5)),
        (2, "b", None),
        (3, "c", None),
        (4, "c", ("new", None)),
    ]
    updates_df = make_df(
        spark, "seq long, id string, at struct<city:string,floor:int>", rows
    )
    merged_df = documents.update_documents(target, updates_df)
    assert bag(merged_df) == bag(
        [("a", ("new", "0", 5)), ("b", None), ("c", ("new", None, None))]
    )


def test_load_patches_matches_sequential_application(spark, tmp_path):
    rng = random.Random(0)
    billing_fields = ["city", "postcode", "tariff"]

    def sample_fields(names, make_value):
        return {
            name: rng.choice([None, make_value(name)])
            for name in names
            if rng.random() < 0.5
        }

    def make_random_value(name):
        text = str(rng.random())
        return {
            "billing": sample_fields(billing_fields, lambda _: text),
            "tags": [text, None],
        }.get(name, text)

    stored_docs = {
        str(i): {
            "status": "old",
            "billing": rng.choice([None, dict.fromkeys(billing_fields, "old")]),
        }
        for i in range(40)
    }
    patches = [
        sample_fields(["status", "billing", "tags"], make_random_value)
        | {"id": rng.randrange(60)}
        for _ in range(200)
    ]
    index = KeyedTable(spark, str(tmp_path / "index"))
    index.publish(
        make_df(
            spark,
            INVOICE_INDEX_SCHEMA,
            [document | {"id": key} for key, document in stored_docs.items()],
        )
    )

    created_docs = {}
    for patch in patches:
        key = str(patch["id"])
        if key not in created_docs:
            document = (
                stored_docs[key]
                if key in stored_docs
                else created_docs.setdefault(key, {})
            )
            for name, value in patch.items():
                document[name] = (
                    (document.get(name) or {}) | value
                    if isinstance(value, dict)
                    else value
                )

    patches_df = make_df(
        spark,
        INVOICE_PATCHES_SCHEMA,
        [*enumerate(map(json.dumps, patches)), (-1, '{"id": 1, "status": 5}')],
    )
    report = index_load.load_patches(index, patches_df, str(tmp_path / "rejects"))
    expected = [
        document | {"id": key} for key, document in (stored_docs | created_docs).items()
    ]
    assert bag(index.read()) == bag(make_df(spark, INVOICE_INDEX_SCHEMA, expected))
    assert (report, spark.read.parquet(str(tmp_path / "rejects")).first().verdict) == (
        LoadReport(200, 1),
        "bad_field",
    )


@pytest.mark.parametrize("incremental", [False, True])
@pytest.mark.parametrize(
    "load, result",
    [
        (index_load.load_by_replacement, REPLACED_ROWS),
        (index_load.load_by_upsert, UPSERTED_ROWS),
    ],
)
def test_load_counts_actions_and_writes_null_ids_to_rejects(
    spark, tmp_path, index, batch, load, result, incremental
):
    report = load(
        index,
        batch.withColumn("id", F.col("id").cast("int")),
        str(tmp_path / "rejects"),
        incremental,
    )
    assert (report, report.error_occurred) == (LoadReport(succeeded=4, failed=1), True)
    assert bag(index.read()) == bag(result)
    assert [
        row.seq for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    ] == [5]


@pytest.mark.parametrize("incremental", [False, True])
@pytest.mark.parametrize(
    "load", [index_load.load_by_replacement, index_load.load_by_upsert]
)
def test_load_preserves_stored_field_types(spark, tmp_path, load, incremental):
    stored_rows = [("1", 5, ("007",))]
    index = KeyedTable(spark, str(tmp_path / "index"))
    rejects_path = str(tmp_path / "rejects")
    index.publish(
        make_df(
            spark, "id string, total long, billing struct<postcode:string>", stored_rows
        )
    )
    for incompatible_field, value in (
        ("total double", 0.5),
        ("billing struct<postcode:long>", (8,)),
    ):
        with pytest.raises(SchemaMismatchError):
            load(
                index,
                make_df(
                    spark,
                    f"seq long, id string, {incompatible_field}",
                    [(1, "2", value)],
                ),
                rejects_path,
                incremental,
            )
    assert bag(index.read()) == bag(stored_rows)

    load(
        index,
        make_df(spark, "seq long, id string, total int", [(1, "2", 6)]),
        rejects_path,
        incremental,
    )
    assert bag(index.read()) == bag([*stored_rows, ("2", 6, None)])


@pytest.mark.parametrize(
    "load", [index_load.load_by_replacement, index_load.load_by_upsert]
)
def test_only_large_batch_rewrites_index(spark, tmp_path, load):
    index = KeyedTable(spark, str(tmp_path / "index"))
    rejects_path = str(tmp_path / "rejects")
    index.publish(
        spark.range(20).select(F.col("id").cast("string"), F.lit(0).alias("version"))
    )
    for size, expect_rewrite in ((2, False), (10, True)):
        load(
            index,
            spark.range(size).select(
                "id", F.col("id").alias("seq"), F.lit(size).alias("version")
            ),
            rejects_path,
        )
        assert bool(index.unused_folders()) == expect_rewrite
        assert bag(index.read().select("version")) == bag(
            [(size,)] * size + [(0,)] * (20 - size)
        )


def test_only_replacement_creates_missing_index(spark, tmp_path, batch):
    index = KeyedTable(spark, str(tmp_path / "index"))
    rejects_path = str(tmp_path / "rejects")
    for load in (
        index_load.load_by_upsert,
        index_load.load_patches,
        index_load.load_batch_series,
    ):
        with pytest.raises(TableNotFoundError):
            load(index, batch, rejects_path)
    assert get_file_mtimes(tmp_path) == {}
    index_load.load_by_replacement(index, batch, rejects_path)
    assert bag(index.read()) == bag([("1", None, 12), ("3", "M", 31)])


def test_interrupted_series_applies_each_batch_exactly_once(
    spark, tmp_path, index, monkeypatch
):
    rows = [
        (1, "1", "U", 11, 1),
        (2, "3", "first", 30, 2),
        (3, "3", "second", 31, 2),
        (4, None, "X", 0, 2),
        (5, "2", "V", 0, 3),
    ]
    batches = make_df(spark, f"{BATCH_SCHEMA}, batch_no int", rows)
    rejects_path = str(tmp_path / "rejects")
    original_append = index.journal.append

    def interrupt_second_commit(entry, position):
        if entry["progress"] == {"batches": 2}:
            raise KeyboardInterrupt
        original_append(entry, position)

    monkeypatch.setattr(index.journal, "append", interrupt_second_commit)
    with pytest.raises(KeyboardInterrupt):
        index_load.load_batch_series(index, batches, rejects_path)

    reopened_index = KeyedTable(spark, index.folder.location)
    assert index_load.load_batch_series(reopened_index, batches, rejects_path) == {
        2: LoadReport(2, 1),
        3: LoadReport(1, 0),
    }
    assert bag(reopened_index.read()) == bag(
        [("1", "U", 11, "hi", 1), ("2", "V", 0, "lo", 3), ("3", "first", 30, None, 2)]
    )
    assert spark.read.parquet(rejects_path).count() == 1
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        index_load.load_batch_series(reopened_index, batches, rejects_path),
        get_file_mtimes(tmp_path),
    ) == ({}, mtimes_before)


def test_load_readings_report_accounts_for_every_row(spark, tmp_path):
    df = readings(
        spark,
        [
            {"timestamp_s": 1},
            {"timestamp_s": 1},
            {"timestamp_s": 2, "input_counter": 900},
            {},
        ],
    )
    index = KeyedTable(spark, str(tmp_path / "index"))
    report = index_load.load_readings(index, df, str(tmp_path / "rejects"))
    assert (report, index.read().first().id) == (
        ReadingsReport(read=4, removed=1, rejected=1, stored=1),
        "1:1:k",
    )


def test_keyed_table_compacts_changes_and_preserves_earlier_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    expected_state = {}
    snapshots = []
    for load_id, keys in enumerate([[None, 1, 2], [None, 3], [None, 1], [4], [1]]):
        table.put(
            make_df(spark, "key long, load long", [(key, load_id) for key in keys])
        )
        expected_state |= dict.fromkeys(keys, load_id)
        snapshots.append((table.read(), bag(expected_state.items())))
    assert all(bag(snapshot_df) == expected for snapshot_df, expected in snapshots)
    assert bag(
        table.lookup(make_df(spark, "key long", [(None,), (None,), (4,), (9,)]))
    ) == bag([(None, 2), (4, 3)])

    table.compact()
    assert (bag(table.read()), len(table.unused_folders())) == (
        bag(expected_state.items()),
        6,
    )


def test_journal_rejects_concurrent_write_at_same_position(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"}, position=0)
    with pytest.raises(ConcurrentWriteError):
        second_writer.append({"by": "second"}, position=0)
    assert second_writer.entries() == [{"by": "first"}]


def test_maps_merge_by_key_and_null_clears_them(spark):
    schema = "id string, m map<string,int>, s struct<m:map<string,int>>"
    target = make_df(
        spark, schema, [(key, {"x": 1}, {"m": {"x": 1}}) for key in "abcd"]
    )
    updates_by_id = {
        "a": [{"y": 2}, {"y": None, "z": 3}],
        "b": [{"y": 2}, None],
        "c": [{"y": 2}, None, {"z": 3}, {}],
    }
    rows = [
        (key, entries)
        for key, maps in (updates_by_id | {"new": [{"y": 2}, {"z": 3}]}).items()
        for entries in maps
    ]
    batch = make_df(
        spark,
        f"seq long, {schema}",
        [(seq, key, m, {"m": m}) for seq, (key, m) in enumerate(rows)],
    )
    expected = {
        "a": {"x": 1, "y": None, "z": 3},
        "b": None,
        "c": {"z": 3},
        "d": {"x": 1},
        "new": {"y": 2},
    }
    actual = documents.upsert_documents(target, batch).collect()
    assert (
        {row.id: row.m for row in actual}
        == {row.id: row.s.m for row in actual}
        == expected
    )


def test_series_rejects_late_batch_and_reused_batch_number(spark, tmp_path):
    index = KeyedTable(spark, str(tmp_path / "index"))
    index.publish(make_df(spark, TARGET_SCHEMA, STORED_ROWS))

    def load(*rows):
        batches = make_df(
            spark, "batch_no int, seq long, id string, status string", rows
        )
        return list(
            index_load.load_batch_series(index, batches, str(tmp_path / "rejects"))
        )

    first_batch = (1, 1, "1", "one")
    third_batch = (3, 3, "1", "three")
    assert load(first_batch, third_batch) == [1, 3]
    for late_batch in ((2, 2, "2", "two"), (1, 1, "2", "another export")):
        with pytest.raises(BatchOutOfOrderError):
            load(late_batch, (4, 4, "2", "four"))
    assert load(first_batch, third_batch) == []
    assert bag(index.read().select("id", "status")) == bag([("1", "three"), ("2", "B")])
