"""Select the rows to resend after an outage so the index reaches the same state as an uninterrupted load.

A completed load never resends an action, even a failed one. Failures not caused by the document
should be retried, but selectively: a stale row could overwrite a newer one that was already applied.
These functions return the batch rows that are safe and sufficient to reload, in the same mode and
with a new outcomes folder. The outcomes of that load can be processed in the same way.

Only this batch's rows are considered. If a later batch has since been loaded, resend with versioning or not at all.
Outcomes are aggregated per id before the shuffle, and only the selected batch rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.operators.actions import INDEX, UPDATE
from daymend.operators.documents import with_document_id
from daymend.operators.joins import null_safe_join
from daymend.operators.outcomes import (
    APPLIED,
    FAILED,
    INSERT,
    TOO_MANY_REQUESTS,
    classify_outcomes,
    get_final_results,
)
from daymend.operators.screening import matching_rows
from daymend.operators.sending import REQUEST_REFUSED
from daymend.sources.scratch import materialize

REQUEST_TIMEOUT, FIRST_SERVER_ERROR = 408, 500


def replacements_to_resend(batch: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows to reindex, given the outcomes of a load by replacement.

    These are the transient failures newer than every applied row with the same id. The latest applied
    row for an id is also resent if the retry of an older row overwrote it.
    """
    seq = F.col("seq")
    is_applied = F.col("outcome") == APPLIED
    summary_df = outcomes.groupBy("id").agg(
        F.max(F.when(is_applied, seq)).alias("newest"),
        F.bool_or("overwrote_newer").alias("stale"),
        F.bool_or(_is_transient_failure()).alias("interrupted"),
    )
    needs_retry = _is_transient_failure() & F.coalesce(
        seq > F.col("newest"), F.lit(True)
    )
    candidates_df = null_safe_join(
        outcomes, summary_df.filter("stale OR interrupted"), ["id"]
    )
    return _get_source_rows(
        batch,
        candidates_df.filter(needs_retry | F.col("stale") & (seq == F.col("newest"))),
    )


def upserts_to_resend(batch: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows to upsert again, given the outcomes of both upsert phases.

    Updates to an existing document are cumulative, so they are replayed in order from the first one that
    failed transiently or was applied out of order. The replay includes applied updates but not rejected
    ones. A missing document is created from its first row only, which is resent unless its insert has
    already succeeded or been rejected.
    """
    seq = F.col("seq")
    outcome = F.col("outcome")
    is_update = F.col("op") == UPDATE
    summary_df = outcomes.groupBy("id").agg(
        (F.bool_or(outcome == INSERT) & ~F.bool_or(outcome == APPLIED)).alias("is_new"),
        F.bool_or((F.col("op") == INDEX) & ~_is_transient_failure()).alias(
            "insert_settled"
        ),
        F.min(F.when(is_update, seq)).alias("first_row"),
        F.min(
            F.when(
                is_update & (_is_transient_failure() | F.col("overwrote_newer")), seq
            )
        ).alias("first_upset"),
    )
    start_seq = F.when(~F.col("is_new"), F.col("first_upset")).when(
        ~F.col("insert_settled"), F.col("first_row")
    )
    affected_ids_df = summary_df.select(
        "id", "is_new", start_seq.alias("start")
    ).filter(F.col("start").isNotNull())
    should_replay = (seq >= F.col("start")) & (
        _is_transient_failure() | (outcome == APPLIED)
    )
    should_resend = F.when(F.col("is_new"), seq == F.col("start")).otherwise(
        should_replay
    )
    return _get_source_rows(
        batch,
        null_safe_join(outcomes.filter(is_update), affected_ids_df, ["id"]).filter(
            should_resend
        ),
    )


def outcomes_from_log(batch: DataFrame, results: DataFrame, op: str) -> DataFrame:
    """Build outcomes from another client's response log. Actions without a response count as failed."""
    sent_df = (
        with_document_id(batch, "id")
        .filter(F.col("id").isNotNull())
        .select("seq", "id")
    )
    classified_df = classify_outcomes(get_final_results(results, op), batch)
    responses_df = classified_df.select("seq", "outcome", "http_status", "error_type")
    outcomes = sent_df.join(responses_df, "seq", "left").fillna({"outcome": FAILED})
    return outcomes.withColumns({"op": F.lit(op), "overwrote_newer": F.lit(False)})


def _is_transient_failure() -> Column:
    """Match actions that failed with no response, a retryable HTTP status, or a refusal of the whole request."""
    status = F.col("http_status")
    is_retryable_status = status.isin(REQUEST_TIMEOUT, TOO_MANY_REQUESTS) | (
        status >= FIRST_SERVER_ERROR
    )
    is_request_refused = F.col("error_type").eqNullSafe(REQUEST_REFUSED)
    return (F.col("outcome") == FAILED) & (
        status.isNull() | is_retryable_status | is_request_refused
    )


def _get_source_rows(batch: DataFrame, outcomes: DataFrame) -> DataFrame:
    keys_df = materialize(outcomes.select("seq", "id"), "resend")
    matched_df = matching_rows(with_document_id(batch, "id"), keys_df, keys_df.columns)
    if matched_df.count() != keys_df.count():
        raise InvalidArgument("the outcomes are not those of a load of this batch")
    return matched_df
