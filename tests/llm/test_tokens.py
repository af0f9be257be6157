"""Tests that tokenization, packing and token files preserve the exact token IDs from the tokenizers library."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daymend.errors import InvalidArgument
from daymend.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from daymend.llm.packing_plan import plan_sequences
from daymend.llm.token_files import TokenFile, read_token_files, write_token_files
from daymend.llm.tokenizing import DocumentTokenizer, pack_ids, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids_of, generate_documents
from tests.support import bag, make_df

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aAéÉßÿµİΣ'sST.,!#<|>1 \t\n\x0b\x1c\x85 ́日🙂", "<|endoftext|>", "'ll", "the"]
)


def test_per_word_encoding_matches_library(tokenizer, library_ids):
    encode = tokenizer.encoder()

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS).map("".join) | st.text(),
            min_size=1,
            max_size=3,
        )
    )
    def assert_ids_match(texts):
        assert list(map(ids_of, encode(pa.array(texts)).to_pylist())) == list(
            map(library_ids, texts)
        )

    assert tokenizer.by_word
    assert_ids_match()


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  blanks,\nand a line."
    ids = ids_of(DocumentTokenizer(path, 50256).encoder()(pa.array([text]))[0].as_py())
    assert ids == [*Tokenizer.from_file(str(path)).encode(text).ids, 50256]


@pytest.mark.parametrize("added", ["zorblax", "new york", "ZORB-1"])
def test_tokenizer_with_added_tokens_matches_library(tmp_path, added):
    reference = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    text = "Zorblax, zorb-1 in new york"
    reference.add_tokens([added])
    reference.save(str(tmp_path / "tokenizer.json"))
    ids = ids_of(
        DocumentTokenizer(tmp_path / "tokenizer.json", 1)
        .encoder()(pa.array([text]))[0]
        .as_py()
    )
    assert ids == [*reference.encode(text, add_special_tokens=False).ids, 1]


def reference_best_fit(counts, capacity):
    free_space = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30)))
def test_plan_uses_no_more_sequences_than_best_fit(counts):
    assert sum(
        n_sequences for _, n_sequences in plan_sequences(counts, 60)
    ) <= reference_best_fit(counts, 60)


def test_short_chunks_are_packed_with_long_chunks():
    assert plan_sequences({3000: 1000, 1024: 1000}, 4096) == [
        (((3000, 1), (1024, 1)), 1000)
    ]


def get_packed_lengths(plan):
    lengths = Counter()
    for pattern, n_sequences in plan:
        lengths.update({length: count * n_sequences for length, count in pattern})
    return lengths


@settings(deadline=None, max_examples=150)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    plan = plan_sequences(counts, 60)
    assert get_packed_lengths(plan) == counts
    assert all(
        n_sequences > 0 and sum(a * b for a, b in pattern) <= 60
        for pattern, n_sequences in plan
    )


def test_exact_fit_packing_outperforms_best_fit():
    # Best-fit decreasing needs 11 sequences for these chunks.
    assert (
        sum(
            n_sequences
            for _, n_sequences in plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
        )
        == 9
    )


def test_lognormal_lengths_are_packed_with_minimal_padding():
    rng = random.Random(0)
    lengths = [min(1024, 1 + int(rng.lognormvariate(5, 1))) for _ in range(5000)]
    assert (
        sum(n_sequences for _, n_sequences in plan_sequences(Counter(lengths), 1024))
        <= 1.002 * sum(lengths) / 1024 + 1
    )


def test_packing_preserves_documents_and_splits_only_at_max_length(
    spark, tokenizer, library_ids
):
    rows = [
        *generate_documents(40, words=12),
        (50, "long " * 5000),
        (51, "a " * 63),
        (52, "a " * 64),
        *EDGE_CASE_ROWS,
    ]
    chunks = chunk_documents(
        documents(spark, rows, clashing=["ids", "length", "piece"]), tokenizer, 64
    )
    packed = pack_pieces(chunks, 64).cache()
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            ids[start : start + 64],
        )
        for doc_id, ids in ((doc_id, library_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    actual = packed.orderBy("offset").collect()
    assert bag((*row[:4], ids_of(row.ids)) for row in actual) == bag(expected)
    sequences = defaultdict(list)
    for row in actual:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += ids_of(row.ids)
    assert max(map(len, sequences.values())) == 64
    assert {
        row.sequence_id: ids_of(row.ids) for row in assemble_sequences(packed).collect()
    } == sequences
    packed.unpersist()


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert pack_pieces(chunk_documents(documents(spark, []), tokenizer)).count() == 0
    with pytest.raises(InvalidArgument, match="2 pieces"):
        pack_pieces(
            make_df(
                spark, "length long, rank string", [(9, "a"), (None, "b"), (8, "c")]
            ),
            8,
        )


def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, library_ids
):
    rows = [*generate_documents(60)[::-1], *EDGE_CASE_ROWS]
    expected = [(doc_id, library_ids(text)) for doc_id, text in rows]
    # This document spans an entire record batch in the file.
    rows.append((30, "a " * 2_200_000))
    expected.append((30, library_ids("a")[:1] * 2_200_000 + [1]))
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        documents(spark, rows, clashing=["start", "ids"]), output_dir, tokenizer, 50
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert bag((row.doc_id, row.ids) for row in actual) == bag(
        (doc_id, pack_ids(ids)) for doc_id, ids in expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: -1 if n is None else n
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    stream = ids_of(b"".join(row.ids for row in actual))
    for entry in manifest.collect():
        file = TokenFile(f"{output_dir}/{entry.name}")
        assert len(file) == entry.n_sequences
        for index in (0, len(file) // 2, len(file) - 1):
            ids, mask = file[index]
            unpadded = stream[
                entry.start
                + 50 * index : entry.start
                + min(50 * (index + 1), entry.n_tokens)
            ]
            assert ids.tolist() == unpadded + [0] * (50 - len(unpadded))
            assert mask.to_pylist() == [i < len(unpadded) for i in range(50)]
            assert not ids.flags.owndata and not ids.flags.writeable


def test_empty_input_writes_no_token_files_and_completed_output_is_not_overwritten(
    spark, tmp_path, tokenizer
):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(InvalidArgument):
        write_token_files(documents(spark, EDGE_CASE_ROWS), str(tmp_path), tokenizer)
