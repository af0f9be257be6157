"""Test redelivery of rows that failed to load during an outage. Responses are mocked; no test opens a connection."""

from itertools import product
from types import SimpleNamespace

import pytest

from daymend.cli import documents, main
from daymend.cli.commands import FAILURE, SUCCESS
from daymend.errors import InvalidArgument
from daymend.plans.redelivery import replacements_to_resend, upserts_to_resend
from tests.support import bag, make_df, make_recorder

OUTCOME_SCHEMA = "seq long, id string, op string, outcome string, http_status int, error_type string, overwrote_newer boolean"
OUTCOME_CASES = {
    "applied": ("applied", 200, None, False),
    "late": ("applied", 200, None, True),
    "rejected": ("failed", 400, "mapping", False),
    "unavailable": ("failed", 503, None, False),
    "unanswered": ("failed", None, "OSError", False),
    "locked_out": ("failed", 401, "request_refused", False),
    "missing": ("insert", 404, "document_missing_exception", False),
    "inserted": ("inserted", 201, None, False),
}


def get_redelivered_seqs(spark, choose, actions):
    outcomes_df = make_df(
        spark,
        OUTCOME_SCHEMA,
        [(seq, key, op, *OUTCOME_CASES[outcome]) for seq, key, op, outcome in actions],
    )
    batch_df = make_df(
        spark, "seq long, id string", [*{action[:2] for action in actions}, (-1, None)]
    )
    return sorted(row.seq for row in choose(batch_df, outcomes_df).collect())


@pytest.mark.parametrize(
    ("choose", "op"), [(replacements_to_resend, "index"), (upserts_to_resend, "update")]
)
def test_redelivery_matches_outage_free_load_for_any_four_outcomes(spark, choose, op):
    def get_document_state(seqs):
        """Return the writes that determine the final document, newest first.

        An update may set any fields, so the order of every row's last write matters. For replacements, only the last does.
        """
        newest_first = list(dict.fromkeys(reversed(seqs)))
        return newest_first if op == "update" else newest_first[:1]

    outcome_sequences = product(
        ["applied", "late", "rejected", "unavailable", "unanswered", "locked_out"],
        repeat=4,
    )
    histories = {
        f"id{i}": dict(enumerate(history, 4 * i))
        for i, history in enumerate(outcome_sequences)
    }
    actions = [
        (seq, key, op, outcome)
        for key, history in histories.items()
        for seq, outcome in history.items()
    ]
    redelivered_seqs = set(get_redelivered_seqs(spark, choose, actions))
    for history in histories.values():
        stored = [
            seq
            for phase in ("applied", "late")
            for seq, outcome in history.items()
            if outcome == phase
        ]
        valid = [seq for seq, outcome in history.items() if outcome != "rejected"]
        resent = sorted(redelivered_seqs.intersection(history))
        assert get_document_state(stored + resent) == get_document_state(valid) and set(
            resent
        ) <= set(valid)
        assert (
            not resent
            or "late" in history.values()
            or get_document_state(stored) != get_document_state(valid)
        )


def test_resends_first_row_of_new_document_until_insert_succeeds_or_is_rejected(spark):
    actions = []
    for first_seq, insert_outcome in (
        (10, "inserted"),
        (20, "unavailable"),
        (30, "rejected"),
    ):
        actions += [
            (first_seq, insert_outcome, "update", "unanswered"),
            (first_seq + 1, insert_outcome, "update", "missing"),
        ]
        actions += [
            (first_seq + 2, insert_outcome, "update", "unanswered"),
            (first_seq + 1, insert_outcome, "index", insert_outcome),
        ]
    assert get_redelivered_seqs(spark, upserts_to_resend, actions) == [20]


@pytest.mark.parametrize("choose", [replacements_to_resend, upserts_to_resend])
def test_resends_nothing_for_empty_outcomes_and_rejects_outcomes_of_another_batch(
    spark, choose
):
    assert get_redelivered_seqs(spark, choose, []) == []
    outcomes_df = make_df(
        spark, OUTCOME_SCHEMA, [(1, "a", "update", *OUTCOME_CASES["unanswered"])]
    )
    with pytest.raises(InvalidArgument):
        choose(make_df(spark, "seq long, id string", [(1, "b")]), outcomes_df)


@pytest.mark.parametrize(
    ("mode", "expected"), [("replace", [3]), ("upsert", [1, 2, 3])]
)
def test_cli_redelivers_after_outage(spark, tmp_path, monkeypatch, mode, expected):
    record, get_sent_seqs = make_recorder(tmp_path / "sent")
    batch_path, first_path, second_path, status_path = (
        str(tmp_path / name) for name in ("batch", "first", "second", "status")
    )
    make_df(spark, "seq long, id long", [(1, 7), (2, 7), (3, 8), (4, 9)]).write.parquet(
        batch_path
    )

    def run_load(respond, *args):
        cluster = SimpleNamespace(
            index="i",
            send=lambda request: list(map(respond, request)),
            index_exists=lambda: True,
        )
        monkeypatch.setattr(documents, "cluster_from_environment", lambda _: cluster)
        return main(["load-cluster", mode, batch_path, *args])

    assert (
        run_load(None, second_path, "--after", first_path)
        == main(["load-status", first_path])
        == FAILURE
    )
    assert (
        run_load(
            lambda action: (
                (False, 503, None) if action["seq"] % 2 else (True, 200, None)
            ),
            first_path,
        )
        == FAILURE
    )
    assert (
        run_load(
            lambda action: record(action["seq"]) or (True, 200, None),
            second_path,
            "--after",
            first_path,
        )
        == SUCCESS
    )
    assert (
        sorted(get_sent_seqs()),
        main(["load-status", first_path, "--out", status_path]),
    ) == (expected, SUCCESS)
    assert bag(spark.read.parquet(status_path).filter("actions > 0").drop("op")) == bag(
        [(4, 2, 2, 0)]
    )
