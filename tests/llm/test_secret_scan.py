"""Tests that secrets are detected by pattern and by novelty, while identifiers and placeholders are ignored.

All keys, tokens and passwords here are fake test data.
"""

import random
import string
import time

import pytest

from daymend.llm.secret_scan import (
    COMMON_IDENTIFIERS,
    SecretScanner,
    learn_identifiers,
    mask_secrets,
    format_spans,
    with_secret_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag

HEX_SECRET = "0f1e2d3c4b5a69788796a5b4"
HIGH_ENTROPY_SECRET = "q7Vx2LmZ9pRt4KwB8nYc"


def found(text):
    return [
        (kind, text[start:end]) for start, end, kind, _ in SecretScanner().scan(text)
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (f'🙂 Token" = "{HEX_SECRET}"', [("assign", HEX_SECRET), ("hex", HEX_SECRET)]),
        (f"{HEX_SECRET[1:]} x{HEX_SECRET}g", [("hex", HEX_SECRET)]),
        ("API_KEY:abc123 apikey=short passwd\t=abcdefgh", [("assign", "abc123")]),
        ("token=a secret=token=abcdef", [("assign", "token=abcdef")]),
        ("toKen=abcdefgh paſſword=abcdefgh", []),
        ("AKIA" + "B" * 15 + " AKIA" + "C" * 16, [("access", "AKIA" + "C" * 16)]),
        (
            f"Authorization: Bearer {HIGH_ENTROPY_SECRET}.",
            [("novel", HIGH_ENTROPY_SECRET)],
        ),
        (
            f"db://admin:{HIGH_ENTROPY_SECRET}@host and private_key => '{HIGH_ENTROPY_SECRET}'",
            [("novel", HIGH_ENTROPY_SECRET)] * 2,
        ),
        (f"the build id {HIGH_ENTROPY_SECRET} is in no sensitive place", []),
        ("auth_header = DEFAULT_AUTHORIZATION_HEADER_NAME", []),
        ("signing_key: YOUR_PRIVATE_KEY_HERE", []),
        ("session_key = xxxxxxxxxxxxxxxxxxxxxxxx", []),
        ("def load_quokka_wrangler(): ...\nkey = load_quokka_wrangler", []),
        ("the key responsibilities are listed", []),
    ],
)
def test_scan_reports_expected_findings(text, expected):
    assert found(text) == expected


def test_random_keys_from_common_alphabets_are_flagged_as_novel():
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (16, 32, 64, 400)
    ]
    assert [
        key for key in keys if ("novel", key) not in found(f"signing_key: {key}")
    ] == []


def test_spans_use_document_code_point_offsets_and_are_empty_for_edge_cases(spark):
    rows = [
        (1, f"é🙂 token={HEX_SECRET}"),
        (2, "filler " * 200_000 + "password: hunter22"),
        *EDGE_CASE_ROWS,
    ]
    scanned = with_secret_spans(documents(spark, rows, clashing=["secrets"]))
    assert bag(scanned.select("doc_id", format_spans(scanned.secrets))) == bag(
        [
            (1, "assign:9:33,hex:9:33"),
            (2, "assign:1400010:1400018"),
            *((doc_id, "") for doc_id, _ in EDGE_CASE_ROWS),
        ]
    )
    assert with_secret_spans(documents(spark, [])).count() == 0


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [(1, f'{HEX_SECRET} é token = "x{HEX_SECRET}y" end'), *EDGE_CASE_ROWS]
    masked = mask_secrets(documents(spark, rows, clashing=["secrets"]))
    assert bag(masked) == bag(
        (*row, "extra")
        for row in [(1, '[SECRET] é token = "[SECRET]" end'), *EDGE_CASE_ROWS]
    )


def test_megabytes_of_repeated_keywords_are_masked_in_linear_time(spark):
    start_time = time.process_time()
    assert [
        kind for kind, _ in found("key=" * 1_000_000 + f"_auth: {HIGH_ENTROPY_SECRET}")
    ][-1:] == ["novel"]
    assert time.process_time() - start_time < 20
    masked = mask_secrets(
        documents(spark, [(1, "filler " * 300_000 + "token=" * 200_000 + " end")])
    )
    assert masked.first().text == "filler " * 300_000 + "token=[SECRET] end"


def test_high_recall_on_injected_keys_and_few_false_positives_on_defined_identifiers():
    rng = random.Random(1)
    templates = [
        "Authorization: Bearer {}",
        "private_key => '{}'",
        "db://admin:{}@host",
        "set_auth({})",
        "the pwd is {}",
    ]
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + "-_",
    )
    nouns = "invoice gateway billing router archive payment tenant cluster profile account client default".split()

    def is_reported(value, code=""):
        return ("novel", value) in found(
            f"{generate_text(rng, 60)}{code}\n{rng.choice(templates).format(value)} {generate_text(rng, 60)}"
        )

    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64)))
        for _ in range(300)
    ]
    identifiers = [
        rng.choice([str.upper, str.lower])("_".join(rng.sample(nouns, 3)))
        for _ in range(300)
    ]
    assert sum(map(is_reported, keys)) >= 297
    assert sum(is_reported(name, f"def {name}(): ...") for name in identifiers) <= 3


def test_corpus_vocabulary_reduces_false_positives_and_preserves_recall(spark):
    rng = random.Random(2)
    nouns = "invoice gateway billing router archive payment tenant cluster profile account client default".split()
    code_rows = [
        (
            doc_id,
            f"{generate_text(rng, 60)} def get_{rng.choice(nouns)}(): auth({HIGH_ENTROPY_SECRET})",
        )
        for doc_id in range(200)
    ]
    trained_scanner = SecretScanner(
        learn_identifiers(
            documents(spark, [*code_rows, *EDGE_CASE_ROWS], clashing=["word", "count"])
        )
    )
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + "-_",
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64)))
        for _ in range(300)
    ]
    identifiers = [
        rng.choice([str.upper, str.lower])("_".join(rng.sample(nouns, 3)))
        for _ in range(300)
    ]

    def count_reported(scanner, values):
        return sum(
            bool(scanner.scan(f"{generate_text(rng, 60)} set_auth({value})"))
            for value in values
        )

    assert (
        count_reported(trained_scanner, identifiers)
        <= 3
        < count_reported(SecretScanner(), identifiers)
    )
    assert (
        count_reported(trained_scanner, keys) >= 297
        and count_reported(trained_scanner, [HIGH_ENTROPY_SECRET]) == 1
    )
    assert learn_identifiers(documents(spark, [])) == COMMON_IDENTIFIERS
