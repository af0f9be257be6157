"""Detect and mask credentials in text.

Three regexes detect well-known secret formats. In addition, any value assigned to a sensitive name
or used as a URL password gets a novelty score: the bytes it adds to a Zstandard frame whose
dictionary contains common identifiers and the surrounding code. Identifiers and placeholders
compress well, while a random key adds nearly its full length.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column
from daymend.llm.texts import (
    make_temp_column_name,
    text_or_empty,
    with_computed_columns,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Maps each well-known format to (regex, capture group of the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Keywords that mark a name as sensitive.
_SENSITIVE_KEYWORD_PATTERN = "api_?key|auth|bearer|credential|key|pass|private|pwd|secret|session|signature|token"
_NAMED_VALUE_PATTERN = (
    rf"(?i:(?:{_SENSITIVE_KEYWORD_PATTERN})[a-z0-9_.-]{{0,32}}[\"'\]]{{0,2}}(?: *(?:=>|:=|[:=(,]) *| +is +| +)(?:basic +|bearer +)?)"
    r"[\"'`]?(?=([A-Za-z0-9+/_.=~!@#$%^&*-]+))"
)
_URL_PASSWORD_PATTERN = r"://[^\s/:@]{1,64}:([^\s/@]+)@"
_PLAIN_WORD_PATTERN = r"(?<![a-z0-9])[a-z]{3,15}(?![a-z0-9])"
_PREFILTER_PATTERN = rf"(?i:{_SENSITIVE_KEYWORD_PATTERN})|AKIA|[0-9a-f]{{24}}|://"

# Words that commonly appear in identifiers, settings and placeholders.
COMMON_IDENTIFIERS = tuple("""
    access account admin algorithm api application auth authentication authorization bearer bucket cache
    certificate change client cloud config configuration connection constant context credentials current data
    database default development dummy enabled encryption endpoint environ environment example expiration
    factory field file function generate getenv handler header here identifier insert instance internal key
    length local manager master method name none null object options parameter password path placeholder
    primary private process production properties provider public redacted refresh replace request required
    resource response sample secret self server service session settings signature staging storage store
    string system temporary test this token undefined user username value variable vault your
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
    """.split())

_PART_BYTES = 32
_MAX_NAME_LENGTH = 64
# Zstandard never starts a match in the last eight bytes of a frame, where an identifier's last word would be.
# Each candidate is therefore compressed with and without this trailer, and the smaller result is used.
_TRAILER = bytes(range(8))

Span = tuple[int, int, str, float | None]


@dataclass(frozen=True)
class SecretScanner:
    """Detect well-known secret formats and high-novelty strings in sensitive positions.

    A candidate string is reported if it has at least ``min_length`` characters, is not a plain word,
    and adds at least ``min_novelty`` compressed bytes per character, given a dictionary built from
    ``identifiers`` and ``context_chars`` characters on either side of it.

    With ``whole_matches``, an ``assign`` finding covers the full regex match, from the name to the
    end of the value. Otherwise it covers only the value, so masking leaves the name readable.
    """

    identifiers: Sequence[str] = COMMON_IDENTIFIERS
    min_length: int = 16
    min_novelty: float = 0.7
    context_chars: int = 2000
    whole_matches: bool = False

    def scan(self, text: str) -> list[Span]:
        """Return ``(start, end, kind, novelty)`` for each finding, sorted by start, then in :data:`KINDS` order."""
        findings, matched_spans = [], set()
        for kind in PATTERN_KINDS:
            for match_span, secret_span in _matches(kind, text):
                findings.append(
                    (*(match_span if self.whole_matches else secret_span), kind, None)
                )
                matched_spans.add(secret_span)
        for start, end in sorted(set(self._candidates(text)) - matched_spans):
            if (novelty := self.novelty(text, start, end)) >= self.min_novelty:
                findings.append((start, end, "novel", novelty))
        return sorted(findings, key=lambda span: (span[0], KINDS.index(span[2])))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context.

        Case and word separators are ignored, so identifiers score low in any naming style. A candidate
        with digits is removed from its context, so a key pasted twice cannot compress against its copy.
        Long candidates are scored in chunks, which gives keys similar scores regardless of alphabet size.
        """
        candidate = text[start:end]
        context = (
            text[max(0, start - self.context_chars) : start]
            + "\n"
            + text[end : end + self.context_chars]
        )
        if any(map(str.isdigit, candidate)):
            context = context.replace(candidate, "")
        identifier_bytes = _folded("".join(self.identifiers))
        dictionary = identifier_bytes + _folded(context)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                19, source_size=len(dictionary), min_match=3, write_content_size=False
            ),
        )
        # A prefix from the dictionary absorbs the frame's table overhead, which a short string cannot amortize.
        prefix = identifier_bytes[:64]
        normalized = _folded(candidate)
        chunks = Counter(
            normalized[i : i + _PART_BYTES]
            for i in range(0, len(normalized), _PART_BYTES)
        )

        def count_added_bytes(trailer: bytes) -> int:
            baseline = len(compressor.compress(prefix + trailer))
            return sum(
                n * (len(compressor.compress(prefix + chunk + trailer)) - baseline)
                for chunk, n in chunks.items()
            )

        return min(count_added_bytes(b""), count_added_bytes(_TRAILER)) / len(candidate)

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        for pattern in (_NAMED_VALUE_PATTERN, _URL_PASSWORD_PATTERN):
            search = re.compile(pattern, re.ASCII).search
            position = 0
            last_end = 0
            while match := search(text, position):
                value = match[1].rstrip(".")
                is_word = value.isalpha() and value[1:].islower()
                if (
                    match.start(1) >= last_end
                    and len(value) >= self.min_length
                    and not is_word
                ):
                    last_end = match.start(1) + len(value)
                    yield match.start(1), last_end
                # Skip ahead: within a candidate, only a sensitive name at its very end can introduce another one.
                position = max(match.end(), last_end - _MAX_NAME_LENGTH)


def learn_identifiers(
    docs: DataFrame, n_words: int = 2000, min_documents: int = 3, text_col: str = "text"
) -> tuple[str, ...]:
    """Build a :class:`SecretScanner` dictionary from the top words by document frequency and the common identifiers.

    An identifier is flagged as a secret if its words are in neither the dictionary nor the surrounding
    code, so a corpus should be scanned with its own vocabulary. A word is 3 to 15 letters with no
    adjacent letter or digit, which keeps a key leaked in many documents out of the dictionary.

    Null and empty texts contribute nothing, long texts are not truncated, and duplicate rows are each
    counted. Frequency ties are broken alphabetically. Only ``text_col`` is read.
    """
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text_col)), F.lit(_PLAIN_WORD_PATTERN), 0
    )
    counts = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        counts.filter(F.col("count") >= min_documents)
        .orderBy(F.desc("count"), "word")
        .limit(n_words)
    )
    # Put the most frequent words last, because the end of a dictionary is the cheapest to reference.
    corpus_words = [
        word
        for word, _ in reversed(top_words.collect())
        if word not in COMMON_IDENTIFIERS
    ]
    return (*corpus_words, *COMMON_IDENTIFIERS)


def with_secret_spans(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, novelty)`` structs to every row, without a shuffle.

    Offsets are zero-based code points with an exclusive end. They cover the secret without its name
    unless the scanner sets ``whole_matches``. Findings of different kinds may overlap; those with the
    same start follow the order of :data:`KINDS`.

    A null or empty text gets an empty array, and long texts are scanned in full. Rows are scanned
    independently, so duplicate rows and null ids need no special handling. An existing ``secrets``
    column is replaced, and all other columns are preserved.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        spans = [[] for _ in range(len(texts))]
        for row, text in _prefilter_texts(texts):
            spans[row] = [
                (kind, start, end, novelty)
                for start, end, kind, novelty in scanner.scan(text)
            ]
        return {"secrets": spans}

    output_ddl = (
        "secrets array<struct<kind: string, start: long, end: long, novelty: double>>"
    )
    return with_computed_columns(
        docs, text_or_empty(text_col), lambda: scan_batch, output_ddl
    )


def mask_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_col: str = "text",
    mask: str = "[SECRET]",
    length_col: str | None = None,
) -> DataFrame:
    """Replace every finding with ``mask``, keeping the same rows and columns.

    Overlapping or adjacent findings are merged into one mask, and ``length_col`` is set to the new
    length in code points. Rows without findings, including those with a null text, are unchanged.
    Long texts are scanned in full, duplicate rows are masked independently, and other columns are
    preserved regardless of their names.
    """

    def mask_batch(texts: pa.Array) -> dict[str, list]:
        masked = [None] * len(texts)
        for row, text in _prefilter_texts(texts):
            if spans := scanner.scan(text):
                masked[row] = _mask_spans(text, spans, mask)
        return {temp_col: masked}

    temp_col = make_temp_column_name("masked")
    masked_df = with_computed_columns(
        docs, text_or_empty(text_col), lambda: mask_batch, f"{temp_col} string"
    )
    updates = {text_col: F.col(temp_col)} | (
        {length_col: F.length(temp_col)} if length_col else {}
    )
    return masked_df.withColumns(
        {name: F.coalesce(expr, column(name)) for name, expr in updates.items()}
    ).drop(temp_col)


def format_spans(secrets: Column) -> Column:
    """Format an array of findings as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts in which a fast regex pass finds the start of any secret pattern."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _folded(text: str) -> bytes:
    return text.encode().lower().translate(None, b"_.-")


def _matches(kind: str, text: str) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Yield ``(match span, secret span)`` for each match whose secret meets the minimum length."""
    pattern, group, min_length = _PATTERNS[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return (
        (match.span(), match.span(group))
        for match in matches
        if len(match[group]) >= min_length
    )


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, last_end = [], 0
    for start, end, _, _ in spans:
        if start > last_end or not parts:
            parts += text[last_end:start], mask
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
