"""Tests that compare the built-in queries, including their digests, with reference SQL or Python implementations."""

import hashlib
import re
import struct
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from daymend.llm import queries
from daymend.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from daymend.llm.tokenizing import tokenizer_file
from daymend.queries import expected_sql
from tests.llm.test_repetition import reference_counts
from tests.support import bag, make_df


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.phrase_collocations,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    actual = query(spark, folder)
    expected = connection.sql(expected_sql(query))
    assert (actual.columns, bag(actual)) == (expected.columns, bag(expected.fetchall()))


def test_byte_bpe_digests(spark, folder, texts):
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids = {n: encoding.encode_ordinary(text) for n, text in texts.items()}
    expected = (
        (n, len(ids[n]), sha256(packed(ids[n])), sha256(text.encode()))
        for n, text in texts.items()
    )
    assert bag(queries.byte_bpe_round_trip(spark, folder)) == bag(expected)


def test_token_file_checksums(spark, folder, texts, library_ids):
    ids = list(map(library_ids, texts.values()))
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(packed, ids)),
    )
    assert bag(queries.token_file_contents(spark, folder)) == bag(expected)


def test_secret_counts_and_digests(spark, folder, texts):
    rules = {
        "assign": (
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }

    def reference_findings(text):
        matches = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        }
        spans = sorted(
            ((kind, *span) for kind in rules for span in matches[kind]),
            key=lambda span: span[1],
        )
        return *map(len, matches.values()), sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        )

    expected = [(n, *reference_findings(text)) for n, text in texts.items()]
    assert any(any(row[1:4]) for row in expected)
    assert bag(queries.secret_findings(spark, folder).drop("spans")) == bag(expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # All keys, tokens and passwords here are fake test data.
    cases = [
        (
            "🙂 Token\" = '0f1e2d3c4b5a69788796a5b4'",
            (1, 0, 1),
            "assign:2:36,hex:12:36",
            "",
        ),
        ("api_key=AKIA" + "C" * 16, (1, 1, 0), "assign:0:28,access:8:28", ""),
        (
            "password=short db_passwd: q7Vx2LmZ9pRt4KwB8nYc",
            (1, 0, 0),
            "assign:18:46",
            "",
        ),
        (
            "secret=abcdef Bearer q7Vx2LmZ9pRt4KwB8nYc",
            (1, 0, 0),
            "assign:0:13",
            ",novel:21:41",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    make_df(spark, "doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert bag(queries.secret_findings(spark, str(tmp_path))) == bag(
        (doc_id, *counts, sha256(base.encode()), base + novel)
        for doc_id, (_, counts, base, novel) in enumerate(cases)
    )


def test_repetition_counts(spark, folder, texts):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def expected_values(counts):
        return (
            *map(counts.get, columns),
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"],
        )

    actual = queries.repetition_verdicts(spark, folder).select(
        "doc_id", *columns, "base_failed"
    )
    assert bag(actual) == bag(
        (n, *expected_values(reference_counts(text))) for n, text in texts.items()
    )
