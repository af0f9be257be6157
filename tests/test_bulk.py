"""Tests for bulk action serialization, bulk files and delivery. No test opens a network connection."""

import base64
import io
import json
import ssl
from dataclasses import dataclass
from urllib.error import HTTPError

import pytest

from daymend.errors import InvalidArgument, TableNotFoundError
from daymend.operators.actions import to_bulk_actions
from daymend.operators.delivery import send_actions
from daymend.operators.sending import DeliveryPolicy, Reply
from daymend.plans import bulk, cluster_load
from daymend.plans.cluster_load import ClusterReport
from daymend.queries.bulk import to_bulk_actions as batch_actions
from daymend.schemas import (
    BULK_RESPONSES_SCHEMA,
    BULK_RESULTS_SCHEMA,
    INVOICE_PATCHES_SCHEMA,
)
from daymend.session import scoped_settings
from daymend.sources import search_cluster
from daymend.sources.bulk_files import read_bulk_files, write_bulk_files
from daymend.sources.exports import read_invoice_batch
from daymend.sources.search_cluster import SearchCluster, cluster_from_environment
from tests.support import bag, make_df, make_recorder

BATCH_SCHEMA = "seq long, id string, status string"
NO_BACKOFF_POLICY = DeliveryPolicy(first_backoff_s=0)


def test_action_serializes_full_row_with_nulls_and_nested_field_names(
    spark, odd_export
):
    rows = {
        row.seq: row.asDict(True)
        for row in read_invoice_batch(spark, odd_export).collect()
        if row.id is not None
    }
    actions = batch_actions(spark, odd_export).collect()
    assert sorted(action.seq for action in actions) == sorted(rows)
    for seq, op, index, doc_type, doc_id, body in actions:
        expected = {name: value for name, value in rows[seq].items() if name != "seq"}
        if expected["issued_at"]:
            expected["issued_at"] = (
                expected["issued_at"].isoformat(timespec="microseconds") + "Z"
            )
        assert (op, index, doc_type, doc_id, json.loads(body)) == (
            "index",
            "invoices",
            None,
            expected["id"],
            expected,
        )


def test_rejects_unsupported_action_type(spark):
    with pytest.raises(InvalidArgument):
        to_bulk_actions(make_df(spark, BATCH_SCHEMA, []), "delete")


def test_bulk_files_contain_complete_actions_in_order_per_id(spark, tmp_path):
    rows = [(seq, f"id {seq % 7}" if seq else None, f"{seq}\n😀") for seq in range(200)]
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "3",
        },
    ):
        bulk.export_documents(
            make_df(spark, BATCH_SCHEMA, rows[::-1]),
            str(tmp_path / "bulk"),
            str(tmp_path / "rejects"),
        )

    statuses_by_id = {}
    file_contents = [
        path.read_bytes().decode() for path in (tmp_path / "bulk").glob("part-*")
    ]
    for text in filter(None, file_contents):
        *lines, trailing_text = text.split("\n")
        file_statuses = {}
        for header, body in zip(
            map(json.loads, lines[::2]), map(json.loads, lines[1::2]), strict=True
        ):
            assert header == {"index": {"_index": "invoices", "_id": body["id"]}}
            file_statuses.setdefault(body["id"], []).append(body["status"])
        assert trailing_text == "" and not file_statuses.keys() & statuses_by_id.keys()
        statuses_by_id |= file_statuses
    assert len(file_contents) > 1
    assert statuses_by_id == {
        doc_id: [status for _, row_id, status in rows if row_id == doc_id]
        for _, doc_id, _ in rows[1:]
    }
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_read_bulk_files_preserves_order_across_input_splits(spark, tmp_path):
    batch_df = make_df(
        spark, BATCH_SCHEMA, [(seq, "hot", str(seq)) for seq in range(1, 300)]
    )
    bulk.write_bulk_actions(to_bulk_actions(batch_df), str(tmp_path / "bulk"))
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "701",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        parsed_df = read_bulk_files(
            spark, str(tmp_path / "bulk"), batch_df.select("status").schema
        )
        assert bag(parsed_df.select("id_position", "document.status")) == bag(
            batch_df.select("seq", "status")
        )


def test_delivery_sends_ordered_batches_and_retries_only_throttled_actions(
    spark, tmp_path
):
    record, get_requests = make_recorder(tmp_path / "requests")
    throttled_attempts = {3: 1, 4: 3, 5: 99}

    def sender(request):
        record([(action["seq"], action["attempt"]) for action in request])
        statuses = [
            (
                429
                if action["attempt"] <= throttled_attempts.get(action["seq"], 0)
                else 500 if action["seq"] == 6 else 200
            )
            for action in request
        ]
        return [Reply(status == 200, status, None) for status in statuses]

    actions_df = to_bulk_actions(
        make_df(spark, BATCH_SCHEMA, [(seq, "same", "x") for seq in range(9, -1, -1)])
    )
    policy = DeliveryPolicy(max_actions=4, first_backoff_s=0)
    outcomes_df = send_actions(actions_df, sender, str(tmp_path / "outcomes"), policy)
    sent_requests = get_requests()

    expected_overrides = {3: (2, 200), 4: (4, 200), 5: (4, 429), 6: (1, 500)}
    expected = [(seq, *expected_overrides.get(seq, (1, 200))) for seq in range(10)]
    assert bag(outcomes_df.select("seq", "attempts", "http_status")) == bag(expected)
    assert [
        seq for request in sent_requests for seq, attempt in request if attempt == 1
    ] == list(range(10))
    assert max(map(len, sent_requests)) == 4
    assert bag(
        send_actions(actions_df, sender, str(tmp_path / "outcomes"), policy)
    ) == bag(outcomes_df)
    assert get_requests() == sent_requests


def test_request_error_fails_only_actions_in_that_request(spark, tmp_path):
    def sender(request):
        (action,) = request
        if action["seq"] == 1:
            raise TimeoutError
        return [] if action["seq"] == 2 else [(True, 201, None)]

    actions_df = to_bulk_actions(
        make_df(spark, BATCH_SCHEMA, [(seq, "same", "x" * 100) for seq in range(4)])
    )
    outcomes_df = send_actions(
        actions_df,
        sender,
        str(tmp_path / "outcomes"),
        DeliveryPolicy(max_bytes=10, parallelism=2),
    )
    assert bag(outcomes_df.select("seq", "ok", "error_type")) == bag(
        [
            (0, True, None),
            (1, False, "TimeoutError"),
            (2, False, "reply_count_mismatch"),
            (3, True, None),
        ]
    )


def test_malformed_input_is_quarantined_with_raw_text(spark, tmp_path):
    # The malformed payloads are synthetic.
    bulk.prepare_updates(
        make_df(spark, INVOICE_PATCHES_SCHEMA, [(1, '{"id":1}'), (2, '{"id"')]),
        str(tmp_path / "patches"),
    )
    responses_df = make_df(
        spark, BULK_RESPONSES_SCHEMA, [(1, None, '{"items":[]}'), (2, None, "<html>")]
    )
    bulk.read_responses(responses_df, str(tmp_path / "responses"))
    assert bag(spark.read.parquet(str(tmp_path / "patches")).select("doc")) == bag(
        [('{"id"',)]
    )
    assert bag(
        spark.read.parquet(str(tmp_path / "responses")).select("payload")
    ) == bag([("<html>",)])


def test_failed_and_unanswered_actions_are_dead_lettered(spark, tmp_path):
    replies = [
        {"result_id": seq, "seq": seq, "op": "index", "attempt": 1, "ok": seq != 2}
        for seq in (1, 2, 9)
    ]
    batch_df = make_df(
        spark, BATCH_SCHEMA, [(1, "a", "done"), (2, "b", "refused"), (3, "c", "lost")]
    )
    bulk.reconcile_load(
        batch_df, make_df(spark, BULK_RESULTS_SCHEMA, replies), str(tmp_path)
    )
    dead_letters_df = spark.read.parquet(str(tmp_path)).select("status", "load_state")
    assert bag(dead_letters_df) == bag([("refused", "failed"), ("lost", "unanswered")])


def make_stub_cluster(record, responses, has_index=True):
    """Return a stub cluster that records each action and returns canned responses by ``(op, id)``, defaulting to 200."""

    @dataclass(frozen=True)
    class StubCluster(SearchCluster):
        def index_exists(self):
            return has_index

        def _call(self, method, path, body=None):
            lines = [json.loads(line) for line in body.splitlines()]
            items = []
            for header, document in zip(lines[::2], lines[1::2]):
                ((op, target),) = header.items()
                record([op, target, document])
                status, error = responses.get((op, target["_id"]), (200, None))
                details = {
                    "type": error,
                    "reason": "why",
                    "caused_by": {"reason": target["_id"]},
                }
                items.append(
                    {op: {"status": status} | ({"error": details} if error else {})}
                )
            return json.dumps({"items": items}).encode()

    return StubCluster("http://unused.invalid")


DOCUMENT_MISSING_ERROR = "document_missing_exception"
UPSERT_IDS = ["old", "old", "new", "new", "odd", "bad", None, "lost"]
UPSERT_RESPONSES = {
    ("update", "new"): (404, DOCUMENT_MISSING_ERROR),
    ("update", "odd"): (500, DOCUMENT_MISSING_ERROR),
    ("update", "bad"): (400, "mapping"),
    ("update", "lost"): (404, DOCUMENT_MISSING_ERROR),
    ("index", "lost"): (400, "mapping"),
}


def test_upsert_sends_all_updates_then_inserts_first_row_per_missing_id(
    spark, tmp_path
):
    record, get_sent_actions = make_recorder(tmp_path / "sent")
    batch_df = make_df(
        spark,
        BATCH_SCHEMA,
        [(seq, doc_id, f"row {seq}") for seq, doc_id in enumerate(UPSERT_IDS)],
    )

    with pytest.raises(TableNotFoundError):
        cluster_load.upsert_in_cluster(
            make_stub_cluster(record, UPSERT_RESPONSES, False),
            batch_df,
            str(tmp_path / "never"),
        )
    outcomes_df, report = cluster_load.upsert_in_cluster(
        make_stub_cluster(record, UPSERT_RESPONSES),
        batch_df,
        str(tmp_path / "outcomes"),
        "invoice",
        NO_BACKOFF_POLICY,
    )
    assert bag(
        outcomes_df.select("seq", "op", "source_seq", "outcome", "error_reason")
    ) == bag(
        [
            *[(0, "update", 0, "applied", None), (1, "update", 1, "applied", None)],
            *[
                (2, "update", 2, "insert", "why: new"),
                (2, "index", 2, "inserted", None),
            ],
            *[
                (3, "update", 3, "insert", "why: new"),
                (3, "index", 2, "inserted", None),
            ],
            *[
                (4, "update", 4, "ignored", "why: odd"),
                (5, "update", 5, "failed", "why: bad"),
            ],
            *[
                (7, "update", 7, "insert", "why: lost"),
                (7, "index", 7, "failed", "why: lost"),
            ],
        ]
    )
    assert report == ClusterReport(succeeded=4, failed=3, failed_inserts=1)
    target = {"_index": "invoices", "_type": "invoice"}
    assert [
        body for _, metadata, body in get_sent_actions() if metadata["_id"] == "old"
    ] == [
        {"doc": {"id": "old", "status": status}, "doc_as_upsert": False}
        for status in ("row 0", "row 1")
    ]
    assert [op for op, _, _ in get_sent_actions()] == ["update"] * 7 + ["index"] * 3
    assert (
        get_sent_actions().count(
            ["index", target | {"_id": "new"}, {"id": "new", "status": "row 2"}]
        )
        == 2
    )


def test_collapsed_upsert_sends_latest_row_and_marks_others_superseded(spark, tmp_path):
    record, get_sent_actions = make_recorder(tmp_path / "sent")
    batch_df = make_df(
        spark,
        BATCH_SCHEMA,
        [(seq, doc_id, f"row {seq}") for seq, doc_id in enumerate(UPSERT_IDS[:4])],
    )
    cluster = make_stub_cluster(record, UPSERT_RESPONSES)
    outcomes_df, report = cluster_load.upsert_in_cluster(
        cluster, batch_df, str(tmp_path / "out"), collapse=True
    )
    assert bag(outcomes_df.select("seq", "source_seq", "outcome")) == bag(
        [
            (0, 0, "superseded"),
            (1, 1, "applied"),
            (2, 2, "superseded"),
            (3, 3, "insert"),
            (3, 2, "inserted"),
        ]
    )
    assert (report, len(get_sent_actions())) == (
        ClusterReport(succeeded=2, failed=0, superseded=2),
        3,
    )


@pytest.mark.parametrize("retry, counts", [(False, (1, 3)), (True, (3, 1))])
def test_replace_optionally_retries_failures_as_updates(spark, tmp_path, retry, counts):
    record, _ = make_recorder(tmp_path / "sent")
    error_responses = dict.fromkeys(
        [("index", "b"), ("index", "c"), ("update", "c")], (409, "conflict")
    )
    batch_df = make_df(
        spark, BATCH_SCHEMA, [(seq, doc_id, "x") for seq, doc_id in enumerate("abbc")]
    )
    cluster = make_stub_cluster(record, error_responses)
    outcomes_df, report = cluster_load.replace_in_cluster(
        cluster, batch_df, str(tmp_path / "out"), retry, NO_BACKOFF_POLICY
    )
    assert (outcomes_df.count(), report.succeeded, report.failed) == (4, *counts)


def test_flags_retry_that_overwrites_newer_document(spark, tmp_path):
    def sender(request):
        throttled = [
            action["seq"] in (1, 4) and action["attempt"] == 1 for action in request
        ]
        return [
            (False, 429, "busy") if is_throttled else (True, 200, None)
            for is_throttled in throttled
        ]

    actions_df = to_bulk_actions(
        make_df(
            spark,
            BATCH_SCHEMA,
            [(1, "a", "old"), (2, "a", "new"), (3, "b", "old"), (4, "b", "new")],
        )
    )
    outcomes_df = send_actions(
        actions_df, sender, str(tmp_path / "outcomes"), NO_BACKOFF_POLICY
    )
    assert bag(outcomes_df.select("seq", "overwrote_newer")) == bag(
        [(1, True), (2, False), (3, False), (4, False)]
    )


def test_consecutive_request_errors_abort_job_with_last_error_message(spark, tmp_path):
    record, get_requests = make_recorder(tmp_path / "sent")

    def sender(request):
        record(len(request))
        raise OSError("no route to the cluster")

    actions_df = to_bulk_actions(
        make_df(spark, BATCH_SCHEMA, [(seq, "same", "x") for seq in range(100)])
    )
    with pytest.raises(
        Exception,
        match="3 requests in a row broke, the last with OSError: no route to the cluster",
    ):
        send_actions(
            actions_df,
            sender,
            str(tmp_path / "out"),
            DeliveryPolicy(max_actions=1, max_broken_requests=3),
        )
    # The Spark session attempts each task twice.
    assert len(get_requests()) == 6


def test_hot_key_gets_dedicated_file_and_other_files_respect_size_limit(
    spark, tmp_path
):
    rows = [
        (seq, "hot" if seq % 3 == 0 else f"id{seq % 700}", "x" * 20)
        for seq in range(3000)
    ]
    write_bulk_files(
        to_bulk_actions(make_df(spark, BATCH_SCHEMA, rows)),
        str(tmp_path / "files"),
        max_bytes=12_000,
    )
    lines_by_file = {
        path: path.read_text().splitlines()
        for path in (tmp_path / "files").glob("*.txt")
    }
    ids_by_file = {
        path: [json.loads(header)["index"]["_id"] for header in lines[::2]]
        for path, lines in lines_by_file.items()
    }
    (hot_key_file,) = (path for path in lines_by_file if "hot" in ids_by_file[path])
    assert ids_by_file[hot_key_file] == ["hot"] * 1000
    assert (
        max(path.stat().st_size for path in lines_by_file if path != hot_key_file)
        <= 12_000
    )
    assert (
        sum(map(len, ids_by_file.values())) == 3000
        and sum(len(set(ids)) for ids in ids_by_file.values()) == 701
    )


def test_request_includes_credentials_and_http_error_becomes_failed_replies(
    monkeypatch,
):
    calls = []

    def fake_urlopen(request, timeout, context):
        calls.append((request, timeout, context))
        if len(calls) > 1:
            raise HTTPError(
                request.full_url, 429 if request.data else 404, "", {}, None
            )
        return io.BytesIO(b'{"items":[{"index":{"status":201}}]}')

    monkeypatch.setattr(search_cluster, "urlopen", fake_urlopen)
    # The URL and credentials are dummy values.
    settings = {
        "URL": "search.invalid:9200",
        "USE_SSL": "TRUE",
        "USER": "u",
        "PASS": "made-up",
        "TIMEOUT": "5",
    }
    cluster = cluster_from_environment(
        {f"ELASTIC_{name}": value for name, value in settings.items()}
    )
    action = {"header": "{}", "body": '"é"'}

    assert cluster.send([action]) == [Reply(True, 201, None)]
    assert cluster.send([action] * 2) == [Reply(False, 429, "request_refused")] * 2
    assert not cluster.index_exists()
    request, timeout, ssl_context = calls[0]
    assert (request.full_url, request.data) == (
        "https://search.invalid:9200/_bulk",
        '{}\n"é"\n'.encode(),
    )
    assert (
        request.get_header("Authorization")
        == "Basic " + base64.b64encode(b"u:made-up").decode()
    )
    assert (timeout, ssl_context.verify_mode) == (5, ssl.CERT_REQUIRED)
    assert "made-up" not in repr(cluster)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"URL": "file:///x"},
        {"URL": "http://a", "USE_SSL": "true"},
        {"URL": "a", "VERIFY_CERTS": "no"},
        {"URL": "a", "TIMEOUT": "x"},
    ],
)
def test_rejects_invalid_cluster_settings(settings):
    with pytest.raises(InvalidArgument):
        cluster_from_environment(
            {f"ELASTIC_{name}": value for name, value in settings.items()}
        )
