"""Tests that results are unchanged when tasks fail after producing output and Spark retries them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from daymend.llm import queries
from daymend.llm.conversation_trie import build_conversation_trie
from daymend.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids_of, generate_documents
from tests.support import bag, make_df


@contextmanager
def losing_first_attempts(spark: SparkSession) -> Iterator[None]:
    """Make the first task attempt of each mapInArrow function and batch UDF fail after yielding its output."""
    df_class, patched_funcs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow
    arrow_udf = F.arrow_udf

    def inject_failure(func: Callable) -> Callable:
        @wraps(func)
        def run_then_fail(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        patched_funcs.append(func)
        return run_then_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "mapInArrow",
            lambda df, func, schema: map_in_arrow(df, inject_failure(func), schema),
        )
        patch.setattr(
            F,
            "arrow_udf",
            lambda func, *schema: arrow_udf(
                inject_failure(func) if schema else func, *schema
            ),
        )
        yield
    assert patched_funcs, "the job has no step that could be made to die"


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.phrase_collocations,
        queries.benchmark_contamination,
    ],
)
def test_query_results_are_unchanged_by_task_retries(spark, tmp_path, query):
    rows = generate_documents(60)
    near_duplicates = [(100 + doc_id, f"{text} more") for doc_id, text in rows[:20]]
    docs = documents(
        spark,
        [*rows, *near_duplicates, (200, "so often. " * 100), *EDGE_CASE_ROWS],
        clashing=["lang"],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "item_id long, text string", rows[:3]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected = bag(query(spark, str(tmp_path)))
    with losing_first_attempts(spark):
        assert bag(query(spark, str(tmp_path))) == expected


def test_trie_digests_are_unchanged_by_task_retries(spark):
    # The conversation turns are synthetic test data.
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in range(30)
        for turn in range(conv_id % 4)
    ]
    trie = build_conversation_trie(
        make_df(spark, "conv_id long, turn int, role string, text string", rows),
        list_span=7,
    )
    expected = bag(trie.with_end_digests())
    with losing_first_attempts(spark):
        assert bag(trie.with_end_digests()) == expected


def test_token_files_from_failed_attempts_are_ignored(
    spark, tmp_path, tokenizer, library_ids
):
    rows = generate_documents(40)
    with losing_first_attempts(spark):
        manifest = write_token_files(
            documents(spark, rows), str(tmp_path), tokenizer, sequence_length=64
        )
        actual = read_token_files(spark, str(tmp_path)).collect()

    assert len(list(tmp_path.glob("*.arrow"))) == 2 * manifest.count()
    in_file_order = sorted(actual, key=lambda row: row.start)
    assert [(row.doc_id, ids_of(row.ids)) for row in in_file_order] == [
        (n, library_ids(text)) for n, text in rows
    ]
