"""Tests for interrupted, throttled and concurrent deliveries. All senders are stubs; no test opens a connection."""

import json
from collections import Counter
from contextlib import AbstractContextManager
from dataclasses import replace
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daymend.errors import ConcurrentWriteError, InvalidArgument
from daymend.operators import sending
from daymend.operators.actions import action_body, action_header, to_bulk_actions
from daymend.operators.delivery import send_actions
from daymend.operators.id_groups import partition_by_id
from daymend.operators.sending import AdaptiveSender, DeliveryPolicy
from daymend.plans.bulk import write_bulk_actions
from daymend.plans.cluster_load import (
    ClusterReport,
    replace_in_cluster,
    upsert_in_cluster,
)
from daymend.sources.outcome_log import OutcomeLog, DeliveryProgress
from daymend.sources.scratch import ScratchSpace
from tests.support import bag, make_df, count_spark_jobs, make_recorder

BATCH_SCHEMA = "seq long, id string, status string"
# A single failed request aborts the job.
FAIL_FAST_POLICY = DeliveryPolicy(first_backoff_s=0, max_broken_requests=1)
OK = (True, 200, None)
BUSY = (False, 429, "busy")
MISSING = (False, 404, "document_missing_exception")


def make_stub_cluster(sender):
    return SimpleNamespace(index="invoices", send=sender, index_exists=lambda: True)


def test_interrupted_delivery_resends_only_uncommitted_chunk(spark, tmp_path):
    record, get_sent = make_recorder(tmp_path / "sent")
    seqs = [i**3 for i in range(40)]

    def make_sender(run_id, fail_at=None):
        def send(request):
            record([run_id, [action["seq"] for action in request]])
            if any(action["seq"] == fail_at for action in request):
                raise OSError("made-up outage")
            return [
                (False, 400, "mapping") if action["seq"] == 8 else OK
                for action in request
            ]

        return send

    def get_sent_seqs(run_id):
        return sorted(
            {
                seq
                for sent_run_id, request in get_sent()
                if sent_run_id == run_id
                for seq in request
            }
        )

    actions = to_bulk_actions(
        make_df(spark, BATCH_SCHEMA, [(seq, f"id{seq % 3}", "x") for seq in seqs])
    )
    path = str(tmp_path / "outcomes")
    policy = replace(FAIL_FAST_POLICY, chunk_actions=10)
    with pytest.raises(Exception, match="made-up outage"):
        write_bulk_actions(actions, path, make_sender(1, fail_at=seqs[25]), policy)
    outcomes = write_bulk_actions(actions.repartition(3), path, make_sender(2), policy)
    write_bulk_actions(actions, path, make_sender(3), policy)

    assert (get_sent_seqs(1), get_sent_seqs(2), get_sent_seqs(3)) == (
        seqs[:30],
        seqs[20:],
        [],
    )
    assert bag(outcomes.select("seq", "ok")) == bag((seq, seq != 8) for seq in seqs)
    assert bag(spark.read.parquet(path).select(*outcomes.columns)) == bag(outcomes)


def test_upsert_resumes_in_update_and_index_phases(spark, tmp_path):
    record, get_sent = make_recorder(tmp_path / "sent")
    rows = [
        (1, "old", "a", 1),
        (2, "new", "b", 1),
        (3, "new", "c", 2),
        (4, None, "d", 2),
        (5, "other", "e", 3),
    ]
    batch = make_df(spark, f"{BATCH_SCHEMA}, batch_no int", rows)

    def run_upsert(run_id, fail_at=None):
        def send(request):
            for action in request:
                record([run_id, action["op"], action["seq"]])
                assert "batch_no" not in action["body"]
                if (action["op"], action["seq"]) == fail_at:
                    raise OSError("made-up outage")
            return [
                MISSING if action["op"] == "update" and action["id"] != "old" else OK
                for action in request
            ]

        return upsert_in_cluster(
            make_stub_cluster(send),
            batch,
            str(tmp_path / "out"),
            policy=FAIL_FAST_POLICY,
            chunk_by="batch_no",
        )

    for run_id, fail_at in ((1, ("update", 3)), (2, ("index", 3))):
        with pytest.raises(Exception, match="made-up outage"):
            run_upsert(run_id, fail_at)
    (outcomes, report), (_, rerun_report) = run_upsert(3), run_upsert(4)

    assert report == rerun_report == ClusterReport(succeeded=4, failed=1)
    assert list(dict.fromkeys(map(tuple, get_sent()))) == [
        *[(1, "update", 1), (1, "update", 2), (1, "update", 3)],
        *[(2, "update", 3), (2, "update", 5), (2, "index", 2), (2, "index", 3)],
        *[(3, "index", 3), (3, "index", 5)],
    ]
    assert bag(outcomes.filter("op = 'index'").select("seq", "source_seq")) == bag(
        [(2, 2), (3, 2), (5, 5)]
    )
    assert (
        outcomes.count(),
        spark.read.parquet(str(tmp_path / "out" / "rejected")).count(),
    ) == (7, 1)


def test_completed_delivery_skips_outcome_log_join(spark, tmp_path, monkeypatch):
    actions = to_bulk_actions(
        make_df(spark, BATCH_SCHEMA, [(1, "a", "x"), (2, "b", "y")])
    )
    path = str(tmp_path / "out")
    first_outcomes = send_actions(
        actions,
        lambda request: [OK if action["seq"] == 1 else MISSING for action in request],
        path,
    )
    monkeypatch.delattr(OutcomeLog, "attempts")
    assert bag(
        send_actions(actions, lambda request: [BUSY] * len(request), path)
    ) == bag(first_outcomes)


def test_completed_delivery_checks_fingerprint_without_materializing_actions(
    spark, tmp_path, monkeypatch
):
    def deliver(actions, folder="out"):
        return send_actions(
            actions, lambda request: [OK] * len(request), str(tmp_path / folder)
        )

    actions = to_bulk_actions(
        make_df(spark, BATCH_SCHEMA, [(1, "a", None), (2, "a", ""), (3, None, "x")])
    )
    first_outcomes = deliver(actions)
    deliver(actions.limit(0), "nothing")
    digest = sum(
        row[0]
        for row in actions.select(
            F.xxhash64("seq", action_header(), action_body())
        ).collect()
    )
    assert [
        (tmp_path / name / "_actions").read_text() for name in ("out", "nothing")
    ] == [f"2:{digest}", "0:None"]
    with pytest.raises(InvalidArgument, match="a seq of its own"):
        deliver(actions.withColumn("seq", F.nullif("seq", F.lit(1))), "null")

    monkeypatch.delattr(ScratchSpace, "keep")
    assert bag(deliver(actions)) == bag(first_outcomes)
    for mismatched_actions in (actions.limit(0), actions.union(actions)):
        with pytest.raises(InvalidArgument):
            deliver(mismatched_actions)


def test_outcome_log_reads_from_offset(spark, tmp_path):
    batch = make_df(
        spark, f"{BATCH_SCHEMA}, batch_no int", [(1, "a", "x", 5), (2, "a", "y", None)]
    )
    actions = to_bulk_actions(batch, carry=["batch_no"])
    path = str(tmp_path / "out")
    send_actions(actions, lambda request: [OK], path, chunk_by="batch_no")
    assert [
        sorted(row.seq for row in OutcomeLog(spark, path).read(offset).collect())
        for offset in range(3)
    ] == [
        [1, 2],
        [1],
        [],
    ]


def test_partition_by_id_with_known_total_runs_one_aggregation(spark):
    df = spark.range(10_000).select(
        F.col("id").cast("string"), F.col("id").alias("seq")
    )
    assert (
        count_spark_jobs(spark, lambda: partition_by_id(df, F.lit(1), total=10_000))
        == 2
    )


@pytest.mark.parametrize("max_bytes", [400, 4000])
def test_known_total_does_not_change_partitioning_of_skewed_and_null_ids(
    spark, max_bytes
):
    ids = ["frequent"] * 300 + [None, None, ""] + [str(i // 2) for i in range(697)]
    df = make_df(spark, "seq long, id string", enumerate(ids))
    rows_without_total, rows_with_total = (
        partition_by_id(df, F.lit(1), max_bytes, total)
        .withColumn("task", F.spark_partition_id())
        .collect()
        for total in (None, 1000)
    )
    assert bag(rows_with_total) == bag(rows_without_total)
    (partition_id,) = {row.task for row in rows_with_total if row.id == "frequent"}
    assert [row.seq for row in rows_with_total if row.task == partition_id] == list(
        range(300)
    )


def test_delivery_rejects_changed_actions_unrelated_folder_and_duplicate_seqs(
    spark, tmp_path
):
    def deliver(rows, folder):
        actions = to_bulk_actions(make_df(spark, BATCH_SCHEMA, rows))
        return send_actions(
            actions, lambda request: [OK] * len(request), str(tmp_path / folder)
        )

    original_row = (1, "a", "x")
    changed_row = (1, "a", "y")
    deliver([original_row], "used")
    spark.range(1).write.parquet(str(tmp_path / "foreign"))
    for rows, folder in (
        ([changed_row], "used"),
        ([original_row], "foreign"),
        ([original_row, changed_row], "new"),
    ):
        with pytest.raises(InvalidArgument):
            deliver(rows, folder)
    assert deliver([], "nothing").isEmpty()


def test_throttled_older_version_is_marked_superseded(spark, tmp_path):
    record, get_accepted = make_recorder(tmp_path / "accepted")

    def handle_action(action):
        metadata = json.loads(action["header"])["index"]
        assert (
            metadata["version_type"] == "external_gte"
            and "version" not in action["body"]
        )
        if action["seq"] in (1, 4) and action["attempt"] == 1 or action["seq"] == 5:
            return BUSY
        if any(
            doc_id == metadata["_id"] and version > metadata["version"]
            for doc_id, version in get_accepted()
        ):
            return False, 409, "version_conflict_engine_exception"
        record([metadata["_id"], metadata["version"]])
        return OK

    batch = make_df(
        spark,
        BATCH_SCHEMA,
        [
            (1, "a", "old"),
            (2, "a", "new"),
            (3, "b", "old"),
            (4, "b", "new"),
            (5, "c", "x"),
        ],
    )
    cluster = make_stub_cluster(lambda request: list(map(handle_action, request)))
    policy = replace(FAIL_FAST_POLICY, max_actions=1, parallelism=1, chunk_actions=2)
    outcomes, report = replace_in_cluster(
        cluster, batch, str(tmp_path / "out"), policy=policy, versioned=True
    )
    assert bag(outcomes.select("seq", "attempts", "outcome")) == bag(
        [
            (1, 2, "superseded"),
            (2, 1, "applied"),
            (3, 1, "applied"),
            (4, 2, "applied"),
            (5, 4, "failed"),
        ]
    )
    assert (report, get_accepted()) == (
        ClusterReport(3, 1, failed_inserts=1, superseded=1),
        [["a", 2], ["b", 3], ["b", 4]],
    )
    with pytest.raises(InvalidArgument):
        replace_in_cluster(
            cluster,
            batch,
            str(tmp_path / "other"),
            retry_as_update=True,
            versioned=True,
        )
    with pytest.raises(InvalidArgument):
        to_bulk_actions(batch, "update", versioned=True)


def test_versioned_retries_are_annotated_with_latest_outcomes_each_round(
    spark, tmp_path
):
    record, get_sent = make_recorder(tmp_path / "seen")

    def send(request):
        for action in request:
            record([action["seq"], action["attempt"], action.get("newest")])
        return [
            OK if action["seq"] + action["attempt"] > 3 else BUSY for action in request
        ]

    def add_latest_applied_seq(pending_df):
        applied_df = (
            OutcomeLog(spark, str(tmp_path / "out" / "index")).read().filter("ok")
        )
        return pending_df.join(
            applied_df.groupBy("id").max("seq").toDF("id", "newest"), "id", "left"
        )

    batch = make_df(spark, BATCH_SCHEMA, [(1, "a", "x"), (2, "a", "y"), (3, "b", "z")])
    output_path = str(tmp_path / "out")
    replace_in_cluster(
        make_stub_cluster(send),
        batch,
        output_path,
        policy=FAIL_FAST_POLICY,
        versioned=True,
        annotate_retries=add_latest_applied_seq,
    )
    assert bag(map(tuple, get_sent())) == bag(
        [
            (1, 1, None),
            (2, 1, None),
            (3, 1, None),
            (1, 2, None),
            (2, 2, None),
            (1, 3, 2),
        ]
    )


def test_context_manager_sender_is_closed_on_task_failure(spark, tmp_path):
    record, get_events = make_recorder(tmp_path / "events")

    class Connection(AbstractContextManager):
        def __enter__(self):
            record("opened")

        def __call__(self, request):
            record("sent")
            raise OSError("made-up outage")

        def __exit__(self, *_):
            record("closed")

    actions = to_bulk_actions(make_df(spark, BATCH_SCHEMA, [(1, "a", "x")]))
    with pytest.raises(Exception, match="made-up outage"):
        send_actions(
            actions,
            Connection(),
            str(tmp_path / "out"),
            replace(FAIL_FAST_POLICY, parallelism=1),
        )
    assert get_events() == ["opened", "sent", "closed"] * 2


@pytest.mark.parametrize(
    ("retries", "resumed"),
    [(3, [[3, 3], [1, 4], [3, 4]]), (1, [[1, 2], [3, 2]])],
    ids=["same", "fewer_retries"],
)
def test_versioned_delivery_resumes_pending_attempts(spark, tmp_path, retries, resumed):
    record, get_sent = make_recorder(tmp_path / "sent")
    batch = make_df(
        spark,
        f"{BATCH_SCHEMA}, batch_no int",
        [(1, "a", "x", 1), (2, "b", "x", 1), (3, "c", "x", 2)],
    )
    actions = to_bulk_actions(batch, versioned=True, carry=["batch_no"])
    path = str(tmp_path / "outcomes")

    def failing_sender(request):
        if (request[0]["seq"], request[0]["attempt"]) == (3, 3):
            raise OSError("made-up outage")
        return [OK if action["seq"] == 2 else BUSY for action in request]

    def throttled_sender(request):
        return [
            record([action["seq"], action["attempt"]]) or BUSY for action in request
        ]

    assert OutcomeLog(spark, path).progress() is None
    with pytest.raises(Exception, match="made-up outage"):
        send_actions(actions, failing_sender, path, FAIL_FAST_POLICY, "batch_no")
    assert OutcomeLog(spark, path).progress() == DeliveryProgress(
        actions=3, succeeded=1, failed=0, waiting=2
    )
    outcomes = send_actions(
        actions,
        throttled_sender,
        path,
        replace(FAIL_FAST_POLICY, max_retries=retries),
        "batch_no",
    )
    assert get_sent() == resumed
    assert bag(outcomes.select("seq", "attempts")) == bag(
        [(1, retries + 1), (2, 1), (3, retries + 1)]
    )


def test_stale_concurrent_run_fails_before_sending(spark, tmp_path):
    actions = to_bulk_actions(make_df(spark, BATCH_SCHEMA, [(1, "a", "x")]))
    path = str(tmp_path / "outcomes")
    stale_log = OutcomeLog(spark, path)
    outcomes = send_actions(actions, lambda request: [OK], path)
    with pytest.raises(ConcurrentWriteError):
        stale_log.record(outcomes.filter("raise_error('sent again') IS NULL"), 0)
    assert stale_log.read().count() == 1


def run_throttled_delivery(policy, get_capacity, num_actions=6000):
    """Deliver to a stub that accepts ``get_capacity(request_number, size)`` actions per request."""
    request_sizes = []

    def send(request):
        request_sizes.append(len(request))
        capacity = get_capacity(len(request_sizes), len(request))
        return [OK if position < capacity else BUSY for position in range(len(request))]

    actions = (
        {"seq": seq, "op": "index", "id": str(seq), "header": "{}", "body": "{}"}
        for seq in range(num_actions)
    )
    outcomes = [
        outcome
        for batch in AdaptiveSender(send, policy).deliver(actions, range(1, 5))
        for outcome in batch
    ]
    return (
        Counter((outcome["seq"], outcome["ok"]) for outcome in outcomes),
        request_sizes,
    )


def test_adaptive_request_size_needs_fewer_attempts_for_same_outcomes():
    fixed_outcomes, fixed_sizes = run_throttled_delivery(
        replace(FAIL_FAST_POLICY, min_actions=500), lambda *_: 130
    )
    adaptive_outcomes, adaptive_sizes = run_throttled_delivery(
        FAIL_FAST_POLICY, lambda *_: 130
    )
    assert (
        fixed_outcomes
        == adaptive_outcomes
        == Counter((seq, True) for seq in range(6000))
    )
    assert sum(adaptive_sizes) < 6000 * 1.15 < 6000 * 2 < sum(fixed_sizes)


def test_delivers_all_actions_when_large_requests_are_rejected():
    outcomes, _ = run_throttled_delivery(
        FAIL_FAST_POLICY, lambda _, size: size if size <= 40 else 0
    )
    assert outcomes == Counter((seq, True) for seq in range(6000))


def test_request_size_shrinks_under_throttling_and_recovers():
    _, sizes = run_throttled_delivery(
        replace(FAIL_FAST_POLICY, max_retries=0),
        lambda request_number, size: size - (request_number <= 4),
        12_000,
    )
    assert sizes[:5] == [500, 250, 125, 62, 31]
    assert (
        all(before <= after for before, after in pairwise(sizes[4:-1]))
        and sizes[-2] == 500
    )


def test_backoff_is_exponential_with_cap_and_jitter(monkeypatch):
    delays = []
    monkeypatch.setattr(sending, "time", SimpleNamespace(sleep=delays.append))
    run_throttled_delivery(
        DeliveryPolicy(max_retries=0, max_backoff_s=16),
        lambda request_number, size: size - (request_number <= 6),
    )
    assert len(set(delays)) == 6
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(delays, [2, 4, 8, 16, 16, 16])
    )
