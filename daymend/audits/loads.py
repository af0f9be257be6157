"""Post-load audits that reconcile the submitted batch with the response log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column
from daymend.operators.actions import INDEX
from daymend.operators.outcomes import (
    TOO_MANY_REQUESTS,
    classify_outcomes,
    get_final_results,
    tally_outcomes,
)


def count_load_results(batches: DataFrame, results: DataFrame) -> DataFrame:
    """Count the final results per ``op`` and ``batch_no``. Unmatched results are grouped under a null ``batch_no``."""
    outcomes = get_final_results(results).join(
        batches.select("seq", "batch_no"), "seq", "left"
    )
    return tally_outcomes(
        classify_outcomes(outcomes, batches, within=["batch_no"]), ["op", "batch_no"]
    )


def reconcile_actions(
    batch: DataFrame, results: DataFrame, op: str = INDEX
) -> DataFrame:
    """Return the ``load_state`` of each ``seq`` that was sent or has a response.

    The state is ``stray`` (a response with no matching action), ``unanswered``, ``id_mismatch``
    (the response has a different document id), ``done``, ``throttled`` or ``failed``.
    """
    sent_actions = batch.filter(F.col("id").isNotNull()).select(
        "seq", F.col("id").alias("sent_id")
    )
    responses = get_final_results(
        results, op, [F.count_distinct("result_id").alias("results")]
    )
    load_state = (
        F.when(F.col("sent_id").isNull(), "stray")
        .when(F.col("results").isNull(), "unanswered")
        .when(F.col("id") != F.col("sent_id"), "id_mismatch")
        .when(F.col("ok"), "done")
        .when(F.col("http_status") == TOO_MANY_REQUESTS, "throttled")
        .otherwise("failed")
    )
    return sent_actions.join(responses, "seq", "full").select(
        "seq",
        load_state.alias("load_state"),
        "sent_id",
        F.col("id").alias("echoed_id"),
        F.coalesce("results", F.lit(0)).alias("results"),
        "http_status",
        "error_type",
    )


def compute_index_after_load(
    index: DataFrame, batch: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute the state of the index after a partially successful replacement load.

    ``applied_seq`` identifies a document's source row. A document is ``stale`` if the latest
    action for its id was not applied.
    """
    successful_actions = (
        results.filter((F.col("op") == INDEX) & F.col("ok"))
        .select("seq", "ok")
        .distinct()
    )
    fields = [name for name in batch.columns if name not in ("id", "seq")]
    successful_seq = F.when(F.col("ok"), F.col("seq"))
    latest_writes = (
        batch.filter(F.col("id").isNotNull())
        .join(successful_actions, "seq", "left")
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*map(column, fields)), successful_seq).alias("_row"),
            F.max(successful_seq).alias("applied_seq"),
            (~F.max(successful_seq).eqNullSafe(F.max("seq"))).alias("stale"),
        )
    )
    is_applied = F.col("applied_seq").isNotNull()

    def resolve_field(name: str) -> Column:
        new_value = F.col("_row")[name] if name in fields else F.lit(None)
        return (
            F.when(is_applied, new_value)
            .otherwise(column(name) if name in index.columns else F.lit(None))
            .alias(name)
        )

    output_fields = [
        name for name in dict.fromkeys([*index.columns, *fields]) if name != "id"
    ]
    return (
        index.withColumn("_stored", F.lit(True))
        .join(latest_writes, "id", "full")
        .filter(F.col("_stored") | is_applied)
        .select(
            "id",
            *map(resolve_field, output_fields),
            "applied_seq",
            F.coalesce("stale", F.lit(False)).alias("stale")
        )
    )
