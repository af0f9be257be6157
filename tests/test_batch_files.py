"""Tests that mixed-schema batches retain every field and distinguish missing fields from explicit nulls."""

import json

import pytest

from daymend.cli import main
from daymend.errors import TableNotFoundError, SchemaMismatchError
from daymend.operators.actions import to_bulk_actions
from daymend.plans.index_load import upsert_files
from daymend.sources.batch_files import read_batch
from daymend.sources.keyed import KeyedTable
from tests.support import bag, get_file_mtimes, make_df

ROWS_BY_SCHEMA = {
    "seq long, id string, note string, billing struct<city: string, tariff: string>": [
        (1, "a", None, ("Lyon", "night")),
        (2, "b", 'say "x"', None),
    ],
    "seq long, id string, channel string, billing struct<city: string>": [
        (3, "a", "web", ("Porto",)),
        (4, "b", None, (None,)),
        (5, "c", "post", ("Graz",)),
    ],
    "seq long, id string": [(6, "a"), (7, "new")],
}


@pytest.fixture
def folder(spark, tmp_path):
    for batch_no, (schema, rows) in enumerate(ROWS_BY_SCHEMA.items()):
        make_df(spark, schema, rows).coalesce(1).write.parquet(
            str(tmp_path / "in 100%" / f"batch_no={batch_no}")
        )
    return str(tmp_path / "in 100%")


@pytest.mark.parametrize("command", [["load-index", "upsert"], ["load-series"]])
def test_upsert_writes_only_fields_present_in_source_file(
    spark, folder, tmp_path, command
):
    index = KeyedTable(spark, str(tmp_path / "invoices"))
    schema = "id string, note string, billing struct<city: string, tariff: string>"
    index.publish(
        make_df(spark, schema, [(key, "kept", ("Rome", "day")) for key in "abc"])
    )
    assert main([*command, folder, "--root", str(tmp_path)]) == 0
    assert bag(index.read().select("id", "note", "billing", "channel")) == bag(
        [
            ("a", None, ("Porto", "night"), "web"),
            ("b", 'say "x"', (None, None), None),
            ("c", "kept", ("Graz", "day"), "post"),
            ("new", None, None, None),
        ]
    )


def test_bulk_actions_omit_missing_fields_and_preserve_nulls(spark, folder):
    documents = {
        row.seq: json.loads(row.document)
        for row in to_bulk_actions(read_batch(spark, folder)).collect()
    }
    assert [documents[seq] for seq in (1, 2, 4, 6)] == [
        {
            "id": "a",
            "note": None,
            "billing": {"city": "Lyon", "tariff": "night"},
            "batch_no": 0,
        },
        {"id": "b", "note": 'say "x"', "billing": None, "batch_no": 0},
        {"id": "b", "channel": None, "billing": {"city": None}, "batch_no": 1},
        {"id": "a", "batch_no": 2},
    ]


def test_files_without_seq_support_only_unversioned_export(spark, tmp_path):
    for schema, row in (
        ("id string, note string", ("a", None)),
        ("id string, channel string", ("b", "web")),
    ):
        make_df(spark, schema, [row]).write.parquet(str(tmp_path / "in"), mode="append")
    command = ["export-bulk", str(tmp_path / "in"), str(tmp_path / "out")]
    assert (main([*command, "--versioned"]), main(command)) == (2, 0)
    bodies = [
        line
        for path in (tmp_path / "out").glob("part-*")
        for line in path.read_text().splitlines()[1::2]
    ]
    assert sorted(bodies) == ['{"id":"a","note":null}', '{"id":"b","channel":"web"}']


def test_read_batch_adds_no_columns_for_uniform_schema_and_rejects_type_conflicts_or_missing_path(
    spark, folder, tmp_path
):
    assert read_batch(spark, f"{folder}/batch_no=2").columns == ["seq", "id"]
    make_df(spark, "seq long, id long", [(9, 9)]).write.parquet(f"{folder}/batch_no=9")
    with pytest.raises(SchemaMismatchError):
        read_batch(spark, folder)
    with pytest.raises(TableNotFoundError):
        read_batch(spark, str(tmp_path / "absent"))


def test_upsert_into_missing_index_writes_nothing(spark, folder, tmp_path):
    before = get_file_mtimes(tmp_path)
    with pytest.raises(TableNotFoundError):
        upsert_files(
            KeyedTable(spark, str(tmp_path / "invoices")),
            folder,
            str(tmp_path / "rejects"),
        )
    assert get_file_mtimes(tmp_path) == before
