"""Tests for exact deduplication across incremental runs and restarts, with digest matches verified byte for byte."""

import pytest
from pyspark.errors import StreamingQueryException

from daymend.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from daymend.llm.jaccard import drop_near_duplicates
from daymend.llm.stored import materialize_as_parquet
from daymend.session import scoped_settings
from tests.llm.corpus import documents, words_of
from tests.support import bag

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_then_lowest_id_and_handles_edge_cases(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, "a b"), (2, "a\t\r\nb"), (3, "ab"), (4, "A b"), (5, "a b")],
        *[(6, None), (7, ""), (8, " ")],
        *[(9, "twice"), (9, "twice"), (None, "twice")],
        *[(10, long_text + "x"), (11, long_text + "y"), (12, long_text + "x")],
    ]
    docs = documents(spark, rows, clashing=["digest", "locator", "kept", "_metadata"])
    assert bag(find_exact_duplicates(docs).select(*DECISION_COLUMNS)) == bag(
        [
            *[
                (1, 2, 3, False),
                (2, 2, 3, True),
                (3, 2, 3, False),
                (4, 4, 1, True),
                (5, 5, 1, True),
            ],
            *[(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)],
            *[(9, 9, 3, True), (9, 9, 3, False), (None, 9, 3, False)],
            *[(10, 10, 2, True), (11, 11, 1, True), (12, 10, 2, False)],
        ]
    )


def test_recovers_state_after_restart_and_resolves_hash_collisions(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "in box, [a]")
    schema = documents(spark, []).schema

    def make_deduplicator():
        return ExactDeduplicator(
            spark,
            input_dir,
            schema,
            f"{tmp_path}/state",
            digest=lambda text: text.substr(1, 1),
        )

    documents(spark, [(5, "apple"), (6, "apricot"), (7, "berry")]).write.parquet(
        input_dir
    )
    make_deduplicator().ingest()
    documents(spark, [(1, "a pple"), (2, "apricot"), (3, "cherry")]).write.parquet(
        input_dir, mode="append"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDeduplicator, "_compare", lambda *_: 1 / 0)
        make_deduplicator().ingest()
    make_deduplicator().ingest()
    assert bag(
        make_deduplicator().decisions().select(*DECISION_COLUMNS, "first_id")
    ) == bag(
        [
            *[
                (5, 1, 2, False, 5),
                (1, 1, 2, True, 5),
                (6, 2, 2, False, 5),
                (2, 2, 2, True, 5),
            ],
            *[(7, 7, 1, True, 7), (3, 3, 1, True, 3)],
        ]
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "state" / "progress")
    )
    assert sorted(row.key.digest for row in state_df.collect()) == ["a", "b", "c"]


def test_drop_duplicates_preserves_columns_and_respects_source_filter(spark, tmp_path):
    rows = [(1, "x"), (2, "x"), (2, "x"), (3, "y")]
    documents(spark, rows, clashing=["locator"]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).filter("doc_id > 1")
    assert bag(drop_exact_duplicates(docs)) == bag(
        [(2, "x", "extra"), (3, "y", "extra")]
    )


def test_materialize_is_noop_for_direct_parquet_scan(spark, tmp_path):
    documents(spark, [(1, "x")]).write.parquet(str(tmp_path / "docs"))
    for location in (f"{tmp_path}/docs", f"file:{tmp_path}/docs"):
        assert materialize_as_parquet(docs := spark.read.parquet(location)) is docs


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_ignores_other_files_in_source_directory(spark, tmp_path, drop):
    source_dir = str(tmp_path / "en,de")
    rows = [(5, "five"), (6, "six"), (7, "seven"), (8, "seven")]
    documents(spark, rows).write.parquet(source_dir)
    documents(spark, [(1, "five")]).write.parquet(f"{source_dir}/old")
    docs = spark.read.parquet(source_dir)
    documents(spark, [(2, "six")]).write.parquet(source_dir, mode="append")
    expected_by_text = {
        "".join(words_of(text)): (doc_id, text) for doc_id, text in reversed(rows)
    }
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert bag(drop(docs)) == bag(expected_by_text.values())


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
