"""Test writing, dropping, copying and fingerprinting daily partitions in folders and catalog tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from daymend.audits.partitions import compare_copies
from daymend.errors import (
    BackupExistsError,
    InvalidArgument,
    TableNotFoundError,
    SchemaMismatchError,
)
from daymend.operators import partitions
from daymend.queries.partitions import verify_partition_copies
from daymend.sources.partitioned import CatalogTable, ParquetFolder
from tests.support import (
    DAY_TABLE_SCHEMA,
    bag,
    make_day_table,
    connect_duckdb,
    get_file_mtimes,
    make_df,
)

ONE = "20240101"
TWO = "20240102"
THREE = "20240103"
EXISTING_ROWS = [("old", 1, None, ONE), ("old", 1, None, ONE), ("kept", 2, 2, TWO)]

parametrize_table_kinds = pytest.mark.parametrize("kind", ["folder", "catalog"])


@parametrize_table_kinds
def test_overwrite_matches_columns_by_name_and_replaces_only_listed_partitions(
    spark, tmp_path, kind
):
    table = make_day_table(spark, kind, tmp_path, EXISTING_ROWS)
    df = make_df(
        spark,
        DAY_TABLE_SCHEMA,
        [("new", 3, 4, ONE), ("unlisted", 0, 0, TWO), ("new", None, 5, THREE)],
    )
    partitions.overwrite_partitions(df.select(df.columns[::-1]), table, [ONE, THREE])
    assert bag(table.read()) == bag(
        [("new", 3, 4, ONE), EXISTING_ROWS[2], ("new", None, 5, THREE)]
    )
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_threads_sharing_a_session_replace_only_their_own_partition(spark, tmp_path):
    tables = [
        make_day_table(spark, "catalog", tmp_path / str(i), EXISTING_ROWS)
        for i in range(6)
    ]
    new_rows = [("new", 3, 4, ONE)]
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda table: table.replace(make_df(spark, DAY_TABLE_SCHEMA, new_rows)),
                tables,
            )
        )
    assert [bag(table.read()) for table in tables] == [
        bag([*new_rows, EXISTING_ROWS[2]])
    ] * len(tables)
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@parametrize_table_kinds
def test_overwrite_without_rows_leaves_listed_partitions_present_but_empty(
    spark, tmp_path, kind
):
    table = make_day_table(spark, kind, tmp_path, EXISTING_ROWS)
    partitions.overwrite_partitions(
        make_df(spark, DAY_TABLE_SCHEMA, []), table, [ONE, THREE]
    )
    table.refresh()
    assert (table.days(), bag(table.read())) == (
        [ONE, TWO, THREE],
        bag(EXISTING_ROWS[2:]),
    )


@parametrize_table_kinds
def test_overwrite_rejects_schema_mismatch_and_invalid_days_before_writing(
    spark, tmp_path, kind
):
    table = make_day_table(spark, kind, tmp_path, EXISTING_ROWS)
    df = make_df(spark, DAY_TABLE_SCHEMA, EXISTING_ROWS)
    mtimes_before = get_file_mtimes(tmp_path)
    for mismatched_df in (
        df.drop("name"),
        df.withColumn("extra", F.lit(1)),
        df.withColumn("name", F.lit(1)),
    ):
        with pytest.raises(SchemaMismatchError):
            partitions.overwrite_partitions(mismatched_df, table, [ONE])
    for day in ("..", f"{ONE}') --"):
        with pytest.raises(InvalidArgument):
            partitions.overwrite_partitions(df, table, [ONE, day])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_clones_keep_day_as_string_and_preserve_unknown_columns(spark, tmp_path):
    df = make_df(
        spark,
        "load_day string, `a.b` array<string>",
        [("00010101", [None]), (TWO, None)],
    )
    partitions.write_partition_clones(df, str(tmp_path), ["00010101", TWO], "load_day")
    cloned_df = ParquetFolder(spark, str(tmp_path), day_column="load_day").read()
    assert bag(cloned_df.select("load_day", "`a.b`")) == bag(df)


def test_dropped_partitions_are_deleted_from_storage_and_not_recovered(spark, tmp_path):
    table = make_day_table(spark, "catalog", tmp_path, EXISTING_ROWS)
    make_day_table(spark, "folder", tmp_path, [("unregistered", 0, 0, THREE)])
    assert partitions.drop_partitions(table, [ONE, ONE, THREE, "20990101"]) == [
        ONE,
        THREE,
    ]
    assert (
        partitions.recover_partitions(table)
        == partitions.drop_partitions(table, [ONE])
        == []
    )
    assert (table.days(), bag(table.read())) == ([TWO], bag(EXISTING_ROWS[2:]))
    assert [path.name for path in tmp_path.glob("partition_day=*")] == [
        f"partition_day={TWO}"
    ]


def test_supports_managed_table_with_custom_partition_column(spark):
    df = make_df(spark, DAY_TABLE_SCHEMA, EXISTING_ROWS).withColumnRenamed(
        "partition_day", "partition"
    )
    df.write.partitionBy("partition").saveAsTable("managed_readings")
    table = CatalogTable(spark, "managed_readings")
    partitions.overwrite_partitions(df.withColumn("name", F.lit("new")), table, [TWO])
    partitions.drop_partitions(table, [ONE])
    assert (partitions.recover_partitions(table), bag(table.read())) == (
        [],
        bag([("new", 2, 2, TWO)]),
    )


def test_rejects_missing_and_unpartitioned_tables(spark, tmp_path):
    make_df(spark, DAY_TABLE_SCHEMA, EXISTING_ROWS).write.saveAsTable("flat_readings")
    with pytest.raises(InvalidArgument):
        CatalogTable(spark, "flat_readings")
    with pytest.raises(TableNotFoundError):
        CatalogTable(spark, "no_such_table")
    with pytest.raises(TableNotFoundError):
        ParquetFolder(spark, str(tmp_path / "nothing"))


def test_recovery_exposes_new_partitions_to_existing_readers_without_rewriting(
    spark, tmp_path
):
    table = make_day_table(spark, "catalog", tmp_path, EXISTING_ROWS)
    existing_df = table.read()
    make_day_table(spark, "folder", tmp_path, [("late", 0, 0, THREE)])
    assert existing_df.count() == 3
    mtimes_before = get_file_mtimes(tmp_path)
    assert partitions.recover_partitions(table) == [THREE]
    assert (
        existing_df.count(),
        partitions.recover_partitions(table),
        get_file_mtimes(tmp_path),
    ) == (4, [], mtimes_before)


@parametrize_table_kinds
def test_backup_is_verified_journaled_and_never_overwritten(spark, tmp_path, kind):
    live = make_day_table(spark, "folder", tmp_path / "live", EXISTING_ROWS)
    backup = make_day_table(spark, kind, tmp_path / "backup")
    fingerprints = partitions.backup_partitions(live, backup, [ONE, THREE])
    assert partitions.backup_journal(backup).last()["days"] == {
        ONE: [2, fingerprints[ONE].digest]
    }
    with pytest.raises(BackupExistsError) as exc_info:
        partitions.backup_partitions(live, backup, [ONE, TWO])
    assert (exc_info.value.days, bag(backup.read())) == ([ONE], bag(EXISTING_ROWS[:2]))


def test_restore_skips_partitions_without_backup(spark, tmp_path):
    live = make_day_table(spark, "catalog", tmp_path / "live", EXISTING_ROWS)
    backup = make_day_table(
        spark, "folder", tmp_path / "backup", [("original", 0, 0, ONE)]
    )
    assert partitions.restore_partitions(backup, live, [ONE, TWO]) == [ONE]
    assert bag(live.read()) == bag([("original", 0, 0, ONE), EXISTING_ROWS[2]])


def test_fingerprints_depend_only_on_row_content(spark):
    def make_partition_df(*rows):
        return make_df(
            spark,
            "a string, b string, partition_day string",
            [(*row, ONE) for row in rows],
        )

    base_rows = [("x", None), ("y", "y")]
    copies = {
        "reordered": make_partition_df(*base_rows[::-1])
        .select("b", "partition_day", "a")
        .repartition(3),
        "two_more": make_partition_df(*base_rows, base_rows[0], base_rows[0]),
        "emptied": make_partition_df(("x", ""), base_rows[1]),
        "moved": make_partition_df((None, "x"), base_rows[1]),
        "exchanged": make_partition_df(("x", "y"), ("y", None)),
        "absent": make_partition_df(),
    }
    (comparison,) = compare_copies(make_partition_df(*base_rows), **copies).collect()
    assert [name for name in copies if comparison[f"{name}_matches"]] == ["reordered"]
    assert (comparison.absent_rows, comparison.absent_print) == (0, None)


def test_copy_verification_agrees_with_row_level_comparison(spark, odd_export):
    conn = connect_duckdb(odd_export)
    live_rows, staged_rows = (
        conn.table(name).fetchall() for name in ("readings", "staged_readings")
    )
    report = verify_partition_copies(spark, odd_export).collect()
    assert {row.partition_day for row in report} == {
        row[-1] for row in live_rows + staged_rows
    }
    for row in report:
        live_partition, staged_partition = (
            bag(r for r in rows if r[-1] == row.partition_day)
            for rows in (live_rows, staged_rows)
        )
        assert (row.live_rows, row.backup_rows, row.staged_rows) == (
            live_partition.total(),
        ) * 2 + (staged_partition.total(),)
        assert (row.backup_matches, row.staged_matches) == (
            True,
            live_partition == staged_partition,
        )
