"""Generate a small export from a limited pool of edge-case values, so that collisions are frequent.

All data is synthetic, including the deliberately malformed JSON and HTML.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daymend.sources.exports import EXPORTED_TABLES

LEAST, GREATEST = -(2**63), 2**63 - 1

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
TEXTS = [None, "", "a", "A", "a ", "a:1", "é", "é", "～", "😀"]
NOTES = [
    *TEXTS,
    'say "hi"\\',
    "two\nlines\r\n",
    '\n{"index":{"_index":"x"}}',
    " \x00",
    "long " * 4000,
]
IDS = [
    None,
    "",
    "7",
    "8",
    "9",
    "INV-1",
    "inv-1",
    "INV-1 ",
    " 7",
    "é",
    "é",
    "É",
    "new",
    "hot",
    "hot",
    "hot",
]
TIMESTAMPS = [
    None,
    dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
    dt.datetime(2018, 11, 4, 0, 30),
    dt.datetime(2024, 11, 8, 12, 0, 0, 1),
    dt.datetime(2024, 11, 8, 12, 59, 59),
]
ATTRIBUTES = [
    None,
    "",
    ";",
    "a=1;b=2",
    "b=2;a=1",
    "a=0;b=2;;a=1",
    "a",
    "a=",
    "=1",
    "a=1=2",
    " a=1",
    "😀=1;～=2",
]
COUNTERS = [
    None,
    None,
    0,
    0,
    0,
    1,
    2,
    3,
    40,
    500,
    899,
    900,
    901,
    -1,
    2**32 - 1,
    2**32,
    LEAST,
    GREATEST,
]
EPOCH_SECONDS = [
    None,
    LEAST,
    GREATEST,
    -1,
    0,
    1730419199,
    1730419200,
    1738367999,
    1738368000,
    1733011200,
]

LIVE_DAYS = [
    "20241107",
    "20241108",
    "20241109",
    "20241110",
    "20241115",
    "20241216",
    "20250117",
    "20250128",
]
STAGED_DAYS = ["20241108", "20241109", "20241110", "20241116", "20241225", "20250128"]
UNREPAIRABLE_DAY = "20241109"


def write_edge_case_export(output_dir: Path, seed: int = 1, scale: int = 1) -> None:
    """Write every exported table to ``output_dir``. A ``scale`` of 0 produces empty tables."""
    rng = random.Random(seed)
    live_rows = _generate_readings(rng, LIVE_DAYS, 700 * scale)
    batch = _generate_batch(rng, 120 * scale)
    tables = {
        "readings": live_rows,
        "staged_readings": _generate_readings(rng, STAGED_DAYS, 100 * scale)
        + [
            row
            for row in live_rows
            if row["partition_day"] in STAGED_DAYS and rng.random() < 0.7
        ],
        "reviewed_readings": [
            row | {"review_id": i - 20, "is_corrupt": rng.choice([None, True, False])}
            for i, row in enumerate(live_rows[: 100 * scale])
        ],
        "repair_requests": _requests(rng, 60 * scale),
        "invoice_index": [
            _generate_invoice(rng) | {"id": invoice_id, "priority": rng.choice(TEXTS)}
            for invoice_id in ["", "7", "8", "INV-1", "é", "hot", "untouched", "-3"][
                : 8 * scale
            ]
        ],
        "invoice_batch": batch,
        "invoice_patches": [
            {"seq": seq, "doc": _generate_patch(rng)}
            for seq in rng.sample(range(-999, 9999), 200 * scale)
        ],
        "bulk_results": _generate_results(rng, batch, 500 * scale),
        "bulk_responses": [
            {
                "response_id": response_id,
                "received_at": rng.choice(TIMESTAMPS),
                "payload": _generate_response(rng),
            }
            for response_id in range(40 * scale)
        ],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(EXPORTED_TABLES[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_readings(rng: random.Random, days: list[str], count: int) -> list[dict]:
    rows = []
    while len(rows) < count:
        clustered_ts = 1731067806 + rng.choice([0, 0, 0, 10, 20, 31, 3600, 7201, 86400])
        row = {
            "acct_session_id": rng.choice(TEXTS),
            "device_id": rng.choice([None, 1, 1, 1, 2, -3, GREATEST]),
            "session_key": rng.choice([*TEXTS, *map(str, range(30))]),
            "timestamp_s": rng.choice(
                [clustered_ts, clustered_ts, clustered_ts, rng.choice(EPOCH_SECONDS)]
            ),
            "status_type": rng.choice([None, "", "Start", "Stop", "stop"]),
            "subscriber_id": rng.choice([None, 1, 2]),
            "session_time_s": rng.choice([None, 0, -5, 600]),
            "input_counter": rng.choice(COUNTERS),
            "output_counter": rng.choice(COUNTERS),
            "input_octets": rng.choice([None, 0, -1, GREATEST]),
            "output_octets": rng.choice([None, 5, LEAST]),
            "vendor_attrs": rng.choice(ATTRIBUTES),
            "received_at": rng.choice(TIMESTAMPS),
            "partition_day": rng.choice([*days, "20241108", "20241108"]),
        }
        if rows and rng.random() < 0.6:
            changed_columns = rng.sample(
                [*row, "timestamp_s", "vendor_attrs"], rng.choice([0, 0, 1, 2])
            )
            row = rng.choice(rows) | {name: row[name] for name in changed_columns}
        if row["partition_day"] == UNREPAIRABLE_DAY:
            row["input_counter"] = 900
        rows.append(row)
    return rows


def _requests(rng: random.Random, count: int) -> list[dict]:
    malformed = [
        "20230229",
        "20241108\n",
        "２０２４１１０８",
        "x' OR '1'='1",
        "00000101",
    ]
    days = [None, "", *LIVE_DAYS[:5], "20240229", *malformed]
    limits = [
        None,
        "",
        "0",
        "-1",
        "-0",
        "3",
        "0900",
        "+900",
        "900\n",
        "9e2",
        "9" * 18,
        "9" * 19,
        "-",
    ]
    return [
        {
            "request_id": request_id,
            "day_arg": rng.choice(days),
            "limit_arg": rng.choice(limits),
        }
        for request_id in rng.sample(range(-99, 999), count)
    ]


def _generate_invoice(rng: random.Random) -> dict:
    billing = {
        field: rng.choice([None, "", "x"]) for field in ("city", "postcode", "tariff")
    }
    return {
        "subscriber_id": rng.choice([None, 1]),
        "status": rng.choice([None, "", "paid", "Paid"]),
        "total_cents": rng.choice([None, 0, LEAST, GREATEST]),
        "issued_at": rng.choice(TIMESTAMPS),
        "billing": rng.choice([None, dict.fromkeys(billing), billing]),
        "tags": rng.choice(
            [None, [], [None], ["a", "b"], ["b", "a"], ["a", None, "a"]]
        ),
        "note": rng.choice(NOTES),
    }


def _generate_batch(rng: random.Random, count: int) -> list[dict]:
    seq_numbers = [LEAST, GREATEST, *rng.sample(range(-500, 10**6), count)][:count]
    return [
        _generate_invoice(rng)
        | {
            "seq": seq,
            "batch_no": rng.choice([-1, 3, 7, 9]),
            "id": rng.choice([*IDS, f"once-{seq}"]),
            "channel": rng.choice([None, None, "app"]),
        }
        for seq in seq_numbers
    ]


def _generate_patch(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            [
                None,
                "",
                " ",
                "null",
                "7",
                '"text"',
                '[{"id":"7"}]',
                '{"id":"7"',
                '{"id":"7"} x',
                "{}{}",
            ]
        )
    field_values = {
        "status": [None, "paid", "", "void", 3],
        "priority": [None, "low", "high", True],
        "note": [None, "two\nlines", "😀\\", {"by": "desk"}],
        "total_cents": [None, 0, 12, -5, GREATEST, GREATEST + 1, 12.0, "12"],
        "tags": [None, [], ["a", None], ["b"], [1], "a"],
        "billing": [
            None,
            {},
            {"city": "x"},
            {"city": None, "tariff": "t"},
            {"postcode": "1", "zone": 2},
            {"city": 5},
            [],
        ],
        "Status": ["paid"],
        "due.date": [None],
        "a/b~c": [{"": {"deep": [{"hidden": 1}], "rate": 1e-3}}],
    }
    patch = {
        name: rng.choice(values)
        for name, values in field_values.items()
        if rng.random() < 0.25
    }
    if rng.random() < 0.95:
        patch["id"] = rng.choice([*IDS, 7, 7, -3, 7.0, True, ["7"]])
    return json.dumps(
        patch, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )


def _generate_results(rng: random.Random, batch: list[dict], count: int) -> list[dict]:
    rows = []
    for result_id in rng.sample(range(-99, 10**6), count):
        action = rng.choice([*batch, {"seq": 2**40, "id": "stray"}])
        rows.append(
            {
                "result_id": result_id,
                "seq": action["seq"],
                "op": rng.choice(
                    ["index", "index", "index", "update", "update", "delete"]
                ),
                "attempt": rng.choice([1, 1, 1, 2, 2, 3, 4, 5]),
                "id": rng.choice([action["id"], action["id"], rng.choice(IDS)]),
                "ok": rng.random() < 0.25,
                "http_status": rng.choice([None, 200, 404, 404, 429, 429, 429, 500]),
                "error_type": rng.choice(
                    [
                        None,
                        "document_missing_exception",
                        "document_missing_exception",
                        "other",
                    ]
                ),
                "error_reason": rng.choice(TEXTS),
                "logged_at": rng.choice(TIMESTAMPS),
            }
        )
    return rows + rng.sample(rows, count // 5)


def _generate_response(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        invalid_payloads = [
            '{"items":null}',
            '{"items":{}}',
            '{"items":[{}]',
            '{"items":[]}x',
        ]
        return rng.choice([None, "", "<html>", "[]", "{}", *invalid_payloads])

    def generate_item():
        field_values = {
            "_index": ["invoices", None, 1],
            "_id": ["7", "😀", 7, None],
            "status": [200, 299, 300, 199, "200", 200.0, 2**31, None],
            "error": [{"type": "t"}, {"type": 1}, "text", None, [{"type": "t"}]],
        }
        result = {
            name: rng.choice(choices)
            for name, choices in field_values.items()
            if rng.random() < 0.8
        }
        malformed = [{"a": result, "b": result}, {"index": 1}, {}, [result], None]
        return rng.choice(
            [{"index": result}, {"update": result}, {"": result}, *malformed]
        )

    return json.dumps(
        {"errors": False, "items": [generate_item() for _ in range(rng.randrange(6))]}
    )
