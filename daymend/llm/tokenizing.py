"""Encode documents as token ids using a Hugging Face ``tokenizers`` file.

Throughout the package, token ids are packed into one binary value of little-endian unsigned 32-bit
integers, which Spark can measure, slice, concatenate and hash without unpacking.
"""

import json
import os
import struct
from collections.abc import Callable, Sequence
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from daymend.errors import InvalidArgument
from daymend.llm.arrays import lengths_to_offsets
from daymend.llm.texts import (
    to_bytes_array,
    split_words,
    text_or_empty,
    with_computed_columns,
)

ID_BYTES = 4
# Larger slices have a lower proportion of distinct words, so deduplication saves more work.
ENCODE_BYTES = 8 * 2**20

Encoder = Callable[[pa.Array], pa.Array]

_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100))))
)
_PUNCTUATION = "!#$%&*,.:;?"

# Tokenizer pipeline that lowercases text, drops whitespace and encodes each word independently.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise InvalidArgument(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def pack_id_sequences(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array of token ids by ``lengths`` and pack each sequence as one binary value."""
    buffers = [
        (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32),
        np.ascontiguousarray(ids, "<u4"),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


class DocumentTokenizer:
    """A tokenizer that appends ``end_id`` to every document and adds no other special tokens.

    The tokenizer file is read on the driver and serialized with the tasks. The library spends most of
    its time normalizing and splitting repeated words, so if the definition shows that words are
    tokenized independently, only distinct words are encoded. Any other tokenizer falls back to
    encoding full texts.
    """

    def __init__(self, path: str | Path, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_limit = max(end_id, *self._load().get_vocab().values()) + 1
        self.by_word = _supports_word_level_encoding(json.loads(self._definition))

    def encoder(self) -> Encoder:
        """Build a function that encodes non-null texts as packed token ids. Call this once per task."""
        encode = (_make_word_encoder if self.by_word else _make_text_encoder)(
            self._load()
        )
        return lambda texts: pc.binary_join_element_wise(
            encode(texts), pack_ids([self.end_id]), b""
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def with_token_ids(
    docs: DataFrame, tokenizer: DocumentTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column without a shuffle. A null or empty text produces only the end id."""

    def make_encode_fn():
        encode = tokenizer.encoder()
        return lambda texts: {"ids": encode(texts)}

    return with_computed_columns(
        docs, text_or_empty(text_col), make_encode_fn, "ids binary", ENCODE_BYTES
    )


def _supports_word_level_encoding(definition: dict) -> bool:
    """Check whether the tokenizer can safely encode each word independently.

    The pipeline must match ``_WORD_LEVEL_PIPELINE``, dropout must be off, and no added token may
    span words or occur inside a plain word.
    """

    def is_safe_token(token: dict) -> bool:
        content = token["content"]
        return (
            not token["normalized"]
            and content.split() == [content]
            and bool(content.strip(_PLAIN_LETTERS + _PUNCTUATION))
        )

    has_known_steps = all(
        definition.get(step) == expected
        for step, expected in _WORD_LEVEL_PIPELINE.items()
    )
    is_deterministic = not definition["model"].get("dropout")
    return (
        has_known_steps
        and is_deterministic
        and all(map(is_safe_token, definition.get("added_tokens", ())))
    )


def _make_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
            for text in to_bytes_array(texts)
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    return encode


def _make_word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that tokenizes each distinct word once per slice.

    Words of plain letters are mapped to the model's input alphabet and passed directly to the model.
    Their trailing punctuation is encoded separately by the full pipeline, as are all other words.
    """
    encode_text = _make_text_encoder(tokenizer)
    tokenize = tokenizer.model.tokenize
    char_map = [
        _as_model_input(tokenizer, letter) if letter in _PLAIN_LETTERS else letter
        for letter in map(chr, range(256))
    ]

    def encode_stems(stems: pa.Array) -> pa.Array:
        model_inputs = (
            " ".join(stems.to_numpy(zero_copy_only=False))
            .translate(char_map)
            .split(" ")
        )
        ids, lengths = [], []
        for batch in batched(model_inputs[: len(stems)], 1000):
            tokens = list(map(tokenize, batch))
            lengths += map(len, tokens)
            ids += map(attrgetter("id"), chain.from_iterable(tokens))
        return pack_id_sequences(np.array(ids), np.array(lengths, np.int64))

    def encode_distinct(encode_fn: Encoder, values: pa.Array) -> pa.Array:
        dict_array = values.dictionary_encode()
        return encode_fn(dict_array.dictionary).take(dict_array.indices)

    def encode(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        is_plain = pc.match_substring_regex(
            words.vocabulary, f"^[{_PLAIN_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        plain_words = pc.if_else(is_plain, words.vocabulary, "")
        stem_ids = encode_distinct(
            encode_stems, pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION))
        )
        remainder_ids = encode_distinct(
            encode_text,
            pc.if_else(
                is_plain, pc.utf8_ltrim(plain_words, _PLAIN_LETTERS), words.vocabulary
            ),
        )
        word_ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            words.codes
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(words.lengths).astype(np.int32), word_ids
            ),
            b"",
        )

    return encode


def _as_model_input(tokenizer: Tokenizer, letter: str) -> str:
    normalized = (
        tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
    )
    if not tokenizer.pre_tokenizer:
        return normalized
    return "".join(
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )
