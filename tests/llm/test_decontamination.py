"""Tests for the FM-index and benchmark decontamination against a brute-force search."""

import random
import re
from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymend.llm import decontamination
from daymend.llm.decontamination import (
    SearchSizeConfig,
    find_contamination,
    index_documents,
    remove_contamination,
    search_index,
)
from daymend.llm.fm_index import END_SENTINEL, FmIndex, WaveletTree, build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, make_df

ITEM_SCHEMA = "item_id long, text string"
TEXTS = st.lists(st.lists(st.integers(1, 5), max_size=70), min_size=1, max_size=4).map(
    lambda docs: [symbol for doc in docs for symbol in (*doc, END_SENTINEL)]
)


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_search(rows, items, width):
    windows = {}
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            windows.setdefault(tuple(words[start : start + width]), set()).add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = reference_words(text), set(), set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(words), len(hit_positions), bool(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), spans


@given(TEXTS)
@settings(deadline=None)
def test_suffix_array_is_sorted(text):
    sort_keys = [
        (symbol, 0 if symbol else position) for position, symbol in enumerate(text)
    ]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: sort_keys[start:]
    )


@given(st.lists(st.integers(0, 300), min_size=1, max_size=200))
@settings(deadline=None)
def test_wavelet_tree_sorted_rank_matches_stable_sort(symbols):
    ranks = WaveletTree.of(np.array(symbols)).sorted_rank(np.arange(len(symbols)))
    assert np.argsort(ranks).tolist() == np.argsort(symbols, kind="stable").tolist()


@given(TEXTS, st.lists(st.integers(1, 5), min_size=1, max_size=4), st.integers(1, 40))
@settings(deadline=None, max_examples=300)
def test_fm_index_locates_all_occurrences(text, phrase, sample_every):
    index = FmIndex.of(np.array(text), sample_every)
    query = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first,), (stop,) = index.search(
        query, np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, stop))) == expected


@pytest.mark.parametrize(
    ("width", "sizes"), [(10, SearchSizeConfig()), (4, SearchSizeConfig(900, 400, 3))]
)
def test_hits_match_reference_regardless_of_shard_and_block_size(spark, width, sizes):
    rng = random.Random(width)
    items = [
        (item_id, generate_text(rng, rng.randint(1, 25), 12))
        for item_id in range(8, 24)
    ]
    items += [
        (1, None),
        (2, " ?! "),
        (3, "ZOË naïve"),
        (4, "Zoë, NAÏVE"),
        (5, "日本語のテキスト"),
        (None, "without an ID"),
    ]
    items += [items[0], (8, "same row"), (100, items[1][1]), (6, "twice over one")]
    excerpts = (rng.choice(items[:16])[1][rng.randrange(9) :] for _ in range(60))
    rows = [
        *(
            (n, generate_text(rng, 40, 12) + excerpt + generate_text(rng, n % 5))
            for n, excerpt in enumerate(excerpts)
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, clashing=["row", "spans", "n_words", "item_id"])
    result_df = find_contamination(
        docs, make_df(spark, ITEM_SCHEMA, items), width, sizes
    )
    assert bag(result_df) == bag(reference_search(rows, items, width))


def test_saved_index_supports_multiple_benchmarks_and_long_texts(spark, tmp_path):
    rows = [
        (1, "again and " * 300_000 + "the very end"),
        (2, "the very"),
        (3, "end and again"),
    ]
    index_documents(documents(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    for items in ([(1, "the very end")], [(7, "and again " * 6)], []):
        assert bag(search_index(index_df, make_df(spark, ITEM_SCHEMA, items))) == bag(
            reference_search(rows, items, 10)
        )


def test_oversized_item_is_split_across_blocks_without_losing_windows(
    spark, monkeypatch
):
    words = [f"Wörd\U0001f600{i}" for i in range(1000)]
    rows = [(start, " ".join(words[start : start + 10])) for start in range(len(words))]
    items = [(1, ", ".join(words))]
    search_spy = Mock(wraps=decontamination._search_block)
    monkeypatch.setattr(decontamination, "_search_block", search_spy)
    result_df = find_contamination(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        sizes=SearchSizeConfig(block_bytes=6000),
    )
    assert bag(result_df) == bag(reference_search(rows, items, 10))
    block_sizes = [
        len("".join(call.args[1]["text"].to_pylist()).encode())
        for call in search_spy.call_args_list
    ]
    assert len(block_sizes) > 2 and max(block_sizes) <= 6000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")]])
def test_documents_without_words_have_no_hits(spark, rows):
    items = [(1, "some words")]
    result_df = find_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    )
    assert bag(result_df) == bag(reference_search(rows, items, 10))


def test_removes_merged_spans_and_preserves_all_rows(spark):
    contaminated_text = "Keep é. One, two THREE four! Keep; three four five"
    rows = [(1, contaminated_text), (1, "one two"), (None, "one two three"), (2, None)]
    docs = documents(spark, rows, clashing=["spans", "locator"])
    cleaned_df = remove_contamination(
        docs,
        make_df(spark, ITEM_SCHEMA, [(1, "one two three four five")]),
        window_words=3,
    )
    assert cleaned_df.columns == docs.columns
    assert bag(cleaned_df.select("doc_id", "text")) == bag(
        [(1, "Keep é. ! Keep; "), rows[1], (None, ""), rows[3]]
    )


def test_removes_new_matches_created_by_span_removal(spark):
    items = [(1, "one two three"), (2, "red green blue"), (3, "open close")]
    nested = "keep " * 9 + "open " * 5 + "close " * 5 + "keep"
    rows = [
        (1, "Keep: one two RED GREEN BLUE three. Keep"),
        (2, nested),
        (3, "one two keep three"),
        (4, None),
    ]
    cleaned_rows = remove_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    ).collect()
    assert not any(
        contaminated
        for _, _, _, contaminated, *_ in reference_search(cleaned_rows, items, 10)
    )
    assert bag(cleaned_rows) == bag(
        [(1, "Keep: . Keep"), (2, "keep " * 9 + " keep"), *rows[2:]]
    )
