"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import struct
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Null and empty texts, every kind of whitespace, non-Latin scripts, null and duplicate IDs, and duplicate rows.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (
        904,
        "Zoë naïve İSTANBUL ΟΔΟΣ 日本語のテキスト 🙂 é <|endoftext|> it's  \n\n 12,345.6!",
    ),
    (None, "a row without an id"),
    (None, "a row without an id"),
    (905, "the same row twice over"),
    (905, "the same row twice over"),
    (906, "one id"),
    (906, "but two different texts"),
]


def generate_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""

    def generate_word() -> str:
        word_id = (
            int(vocabulary ** rng.random())
            if rng.random() < 0.5
            else rng.randrange(vocabulary)
        )
        return "".join(
            "ba ke di lo mu ré sa te vi zu".split()[int(digit)]
            for digit in str(word_id)
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for _ in range(words)
    )


def generate_documents(
    count: int, words: int = 60, seed: int = 0
) -> list[tuple[int, str]]:
    """Generate documents with sequential IDs from 0 and up to ``2 * words`` words each."""
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(1, 2 * words)))
        for doc_id in range(count)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame in up to two partitions, adding a string column per ``clashing`` name."""
    extra_columns = list(clashing)
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return make_df(
        spark, schema, [(*row, *["extra"] * len(extra_columns)) for row in rows]
    ).coalesce(2)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters if ``lower`` is set."""
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ids_of(packed: bytes) -> list[int]:
    """Unpack token IDs from little-endian uint32 bytes."""
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))
