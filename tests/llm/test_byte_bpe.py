"""Tests that tree-based BPE encoding produces the same token IDs as encoding the whole text with tiktoken."""

import random
from itertools import batched

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daymend.llm.byte_bpe import (
    SPLIT_PATTERN,
    PieceEncoder,
    PieceSplitter,
    TreeEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from daymend.llm.tokenizing import pack_ids, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_documents
from tests.support import bag, make_df

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aaeé'sl1.!    \n\t\x1c\x85  　あ日🙂", "'ll", " the", "tion", "00", "=="]
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def at_once(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_are_independent_of_chunk_boundaries(ranks, at_once):
    encoders = [TreeEncoder(ranks, leaf_bytes) for leaf_bytes in (8, 21)]

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(EDGE_CASE_FRAGMENTS, min_size=5, max_size=120).map("".join) | st.text()
    )
    def assert_ids_match(text):
        assert [encoder.encode(text.encode()) for encoder in encoders] == [
            at_once(text)
        ] * 2

    assert_ids_match()


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "ab", "0123456789", "etaoinshr", "日本語のテキスト", "=-"]
)
def test_long_piece_encoding_matches_tiktoken(ranks, at_once, alphabet):
    text = "x y " + "".join(random.Random(0).choices(alphabet, k=5001)) + " z"
    assert TreeEncoder(ranks).encode(text.encode()) == at_once(text)


def test_splitter_matches_tiktoken_for_all_code_points():
    # With these ranks, a character's last byte merges with a letter or digit if and only if they are in the same piece.
    tokens = [
        bytes([byte]) + suffix for suffix in (b"", b"x", b"0") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encode_reference, encode_delimited = (
        tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        for pattern in (SPLIT_PATTERN, "[^|]+")
    )
    characters = (
        chr(code)
        for code in range(0x110000)
        if not 0xD800 <= code < 0xE000 and code != ord("|")
    )
    for batch in batched(characters, 100_000):
        text = "".join(f"{character}x{character}0" for character in batch)
        assert encode_delimited(
            "|".join(PieceSplitter().split(text))
        ) == encode_reference(text)


@pytest.mark.parametrize("times", [10, 400])
def test_recently_added_unicode_letter_matches_tiktoken_in_short_and_long_texts(
    ranks, at_once, times
):
    text = "\U0003fc3f's" * times
    assert TreeEncoder(ranks).encode(text.encode()) == at_once(text)


def test_piece_join_is_independent_of_split_position(ranks):
    encoder = PieceEncoder(ranks)
    data = b"internationalisationsabstimmungaaaaaaaaa"
    assert {
        encoder.join(encoder.merge(data[:i]), encoder.merge(data[i:]))
        for i in range(1, len(data))
    } == {encoder.merge(data)}


def test_encode_texts_round_trips_all_rows(spark, ranks, at_once):
    rows = [
        *generate_documents(10),
        *generate_documents(1, words=30_000),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = encode_texts(
        documents(spark, rows, clashing=["ids", "a.b"]), ranks, decode=True
    )
    assert encoded_df.columns == ["doc_id", "text", "ids", "a.b", "decoded"]
    assert bag(
        (row.doc_id, bytes(row.ids), bytes(row.decoded)) for row in encoded_df.collect()
    ) == bag(
        (doc_id, pack_ids(at_once(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert encode_texts(documents(spark, []), ranks).count() == 0


def test_decode_returns_null_for_unknown_token_id(spark, ranks, at_once):
    ids_df = make_df(
        spark,
        "ids binary",
        [(pack_ids(at_once("so far")),), (pack_ids([5, 10**6]),), (None,)],
    )
    assert [row.decoded for row in decode_ids(ids_df, ranks).collect()] == [
        b"so far",
        None,
        b"",
    ]
