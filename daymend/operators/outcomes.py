"""Parse search index responses, select each action's final result and classify the outcomes.

An outcome is a row with an action's ``seq`` and the response's ``id``, ``ok``, ``http_status`` and
``error_type``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from daymend.functions.columns import all_not_null, column
from daymend.functions.json_values import (
    get_array_elements,
    get_object_members,
    once,
    cast_variant_strict,
    with_json_object,
)
from daymend.operators.actions import UPDATE
from daymend.operators.joins import null_safe_join

# Error type and HTTP statuses the index returns for an update of a missing document, a version conflict and overload.
DOCUMENT_MISSING = "document_missing_exception"
NOT_FOUND = 404
CONFLICT = 409
TOO_MANY_REQUESTS = 429

APPLIED = "applied"
INSERT = "insert"
ORPHAN = "orphan"
IGNORED = "ignored"
FAILED = "failed"

_REPLY_COLUMNS = ("id", "ok", "http_status", "error_type")


def get_final_results(
    results_df: DataFrame, op: str | None = None, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the response log entry with the highest ``result_id`` for each ``op`` and ``seq``.

    ``extra_aggs`` are additional named aggregates over each action's entries.
    """
    if op is not None:
        results_df = results_df.filter(F.col("op") == op)
    final_result = F.max_by(F.struct(*_REPLY_COLUMNS), "result_id").alias("_final")
    grouped_df = results_df.groupBy("op", "seq").agg(final_result, *extra_aggs)
    return grouped_df.select("op", "seq", "_final.*", *grouped_df.columns[3:])


def classify_outcomes(
    outcomes_df: DataFrame,
    batch: DataFrame,
    key: str = "id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an ``outcome`` column that determines the loader's next step for each response.

    ``applied``: no action needed. ``insert``: an update targeted a missing document, and ``insert_seq``
    identifies the id's first batch row, to create it from. ``orphan``: the same, but no batch row has the
    returned id. ``ignored``: a missing document reported with a status other than 404. ``failed``: any
    other error. The ``within`` columns are additional join keys for the id lookup.
    """
    join_keys = ["id", *within]
    first_rows_df = (
        batch.select(column(key).cast("string").alias("id"), *within, "seq")
        .filter(all_not_null(join_keys))
        .groupBy(*join_keys)
        .agg(F.min("seq").alias("insert_seq"))
    )
    is_document_missing = (F.col("op") == UPDATE) & F.col("error_type").eqNullSafe(
        DOCUMENT_MISSING
    )
    resolved_outcome = (
        F.when(F.col("ok"), APPLIED)
        .when(~is_document_missing, FAILED)
        .when(~F.col("http_status").eqNullSafe(NOT_FOUND), IGNORED)
    )
    # Join only the updates of missing documents to the batch, to avoid shuffling the other responses.
    missing_df = null_safe_join(
        outcomes_df.filter(resolved_outcome.isNull()), first_rows_df, join_keys, "left"
    )
    lookup_outcome = F.when(F.col("insert_seq").isNotNull(), INSERT).otherwise(ORPHAN)
    input_cols = [column(name) for name in outcomes_df.columns]
    resolved_df = outcomes_df.filter(resolved_outcome.isNotNull()).select(
        *input_cols, resolved_outcome.alias("outcome")
    )
    return resolved_df.unionByName(
        missing_df.select(*input_cols, lookup_outcome.alias("outcome"), "insert_seq"),
        allowMissingColumns=True,
    )


def tally_outcomes(classified_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count classified outcomes, overall or per group.

    ``indexed`` counts actions, not distinct ids, that succeeded or will succeed once inserted.
    """

    def count_outcomes(*outcomes: str) -> Column:
        return F.count_if(F.col("outcome").isin(*outcomes))

    return classified_df.groupBy(*group_by).agg(
        F.count("*").alias("actions"),
        count_outcomes(APPLIED).alias("succeeded"),
        count_outcomes(INSERT).alias("to_insert"),
        count_outcomes(IGNORED).alias("ignored"),
        count_outcomes(FAILED, ORPHAN).alias("failed"),
        count_outcomes(APPLIED, INSERT).alias("indexed"),
        (count_outcomes(FAILED, ORPHAN) > 0).alias("error_occurred"),
    )


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each bulk response's ``payload`` into one outcome per item, numbered from 1.

    A malformed response produces a single failed item 0, the only row that keeps its
    ``payload``. Missing or wrongly typed values become null. Success is determined by each item's
    status, not by the response's ``errors`` flag.
    """
    parsed_df = once(
        with_json_object(responses_df, "payload", "reply"),
        "items",
        get_array_elements(F.col("reply")["items"]),
    )
    is_malformed = F.col("items").isNull()
    items_df = (
        parsed_df.filter(is_malformed | (F.size("items") > 0))
        .withColumn("payload", F.when(is_malformed, F.col("payload")))
        .select(
            "response_id",
            "payload",
            F.posexplode_outer("items").alias("position", "item"),
        )
    )
    single_member = F.when(F.size("members") == 1, F.get(F.map_entries("members"), 0))
    unpacked_df = (
        items_df.withColumn("members", get_object_members(F.col("item")))
        .withColumn("member", single_member)
        .withColumn("reply", get_object_members(F.col("member.value")))
    )
    item_response = F.col("reply")
    error_type = cast_variant_strict(
        F.try_variant_get(item_response["error"], "$.type", "variant"), StringType()
    )
    return unpacked_df.select(
        "response_id",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("item_no"),
        F.when(item_response.isNotNull(), F.col("member.key")).alias("op"),
        cast_variant_strict(item_response["_index"], StringType()).alias("index_name"),
        cast_variant_strict(item_response["_id"], StringType()).alias("id"),
        cast_variant_strict(item_response["status"], IntegerType()).alias(
            "http_status"
        ),
        error_type.alias("error_type"),
        "payload",
    ).withColumn("ok", F.coalesce(F.col("http_status").between(200, 299), F.lit(False)))
