"""Pre-load audits that preview how a batch of documents would affect the index.

Ids are matched exactly. Rows with a null id are never loaded, so only the id audit counts them.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column, differs, names_where, sum_if
from daymend.operators.delivery import DeliveryPolicy
from daymend.operators.documents import get_latest_documents
from daymend.operators.joins import null_safe_join
from daymend.operators.ordered import (
    MAX_AGGREGATOR,
    aggregate_preceding,
    with_row_number,
    with_quantile_blocks,
)


def audit_batch_ids(batches: DataFrame, index: DataFrame) -> DataFrame:
    """Count null, duplicate, existing, new and near-miss ids per ``batch_no``.

    A near miss is a new id that matches an existing one after trimming spaces and ignoring ASCII case.
    """
    normalized_id = F.translate(
        F.trim("id"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("loose_id")
    ids = (
        batches.groupBy("batch_no", "id")
        .agg(F.count("*").alias("rows"))
        .select("*", normalized_id)
    )
    ids = null_safe_join(
        ids, index.select("id", F.lit(True).alias("stored")), ["id"], "left"
    )
    ids = null_safe_join(
        ids,
        index.select(normalized_id, F.lit(True).alias("similar")).distinct(),
        ["loose_id"],
        "left",
    )

    has_id = F.col("id").isNotNull()
    is_new = has_id & F.col("stored").isNull()
    return ids.groupBy("batch_no").agg(
        F.sum("rows").alias("row_count"),
        sum_if(~has_id, "rows").alias("null_id_rows"),
        F.count("id").alias("distinct_ids"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
        F.max(F.when(has_id, F.col("rows")).otherwise(0)).alias("most_rows"),
        F.count("stored").alias("stored_ids"),
        F.count_if(is_new).alias("new_ids"),
        F.count_if(is_new & F.col("similar")).alias("near_miss_ids"),
    )


def find_changed_documents(batch: DataFrame, index: DataFrame) -> DataFrame:
    """Return the latest row for each id that is ``new`` or ``changed`` relative to the index.

    Fields missing from the index are treated as null there. Index-only fields are not compared.
    """
    fields = _fields(batch)
    changed_fields = names_where(
        {name: differs(column(name), _stored(index, name)) for name in fields}
    )
    is_stored = F.col("_stored").isNotNull()
    return (
        get_latest_documents(batch)
        .join(_pack_index_fields(index, fields), "id", "left")
        .select(
            "id",
            "seq",
            F.when(is_stored, "changed").otherwise("new").alias("change_kind"),
            F.when(is_stored, changed_fields).alias("changed_fields"),
            *map(column, fields),
        )
        .filter(F.col("changed_fields").isNull() | (F.size("changed_fields") > 0))
    )


def build_change_log(
    batch: DataFrame, index: DataFrame, tracked_fields: Sequence[str]
) -> DataFrame:
    """Return one row per change to a tracked field of an existing id, applying the batch in ``seq`` order."""
    rows = with_quantile_blocks(
        batch.filter(F.col("id").isNotNull()).select(
            "id", "seq", *map(column, tracked_fields)
        ),
        "seq",
    )
    # Equivalent to lag(): the max (seq, values) struct over the preceding rows is the previous row.
    with_previous = aggregate_preceding(
        rows,
        ["id"],
        ["seq"],
        F.struct("seq", *map(column, tracked_fields)),
        MAX_AGGREGATOR,
        "_previous",
    )

    def build_change_struct(name: str) -> Column:
        old_value = F.when(F.col("_previous").isNull(), _stored(index, name)).otherwise(
            F.col("_previous")[name]
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            old_value.cast("string").alias("old_value"),
            column(name).cast("string").alias("new_value"),
            differs(old_value, column(name)).alias("changed"),
        )

    return (
        with_previous.join(_pack_index_fields(index, tracked_fields), "id")
        .select(
            "seq", "id", F.inline(F.array(*map(build_change_struct, tracked_fields)))
        )
        .filter("changed")
        .select("seq", "field_name", "id", "old_value", "new_value")
    )


def compare_replace_and_upsert(batch: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ids for which loading by replacement and by upsert would produce different documents.

    An existing id differs in the fields missing from the batch, which a replacement clears. A new id
    differs where its last row (used by a replacement) does not match its first (used by an upsert).
    """
    fields = _fields(batch)
    index_only_fields = [name for name in _fields(index) if name not in fields]
    row = F.struct(*map(column, fields))
    first_row = F.col("first")
    last_row = F.col("last")
    was_stored = F.col("_stored").isNotNull()
    differing_fields = names_where(
        {
            name: ~was_stored & differs(first_row[name], last_row[name])
            for name in fields
        }
        | {name: _stored(index, name).isNotNull() for name in index_only_fields}
    )
    return (
        batch.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by(row, "seq").alias("first"),
            F.max_by(row, "seq").alias("last"),
        )
        .join(_pack_index_fields(index, index_only_fields), "id", "left")
        .select(
            "id",
            was_stored.alias("was_stored"),
            F.col("last_seq").alias("replace_seq"),
            F.when(was_stored, F.col("last_seq"))
            .otherwise(F.col("first_seq"))
            .alias("upsert_seq"),
            differing_fields.alias("differing_fields"),
        )
        .filter(F.size("differing_fields") > 0)
    )


def plan_requests(
    batches: DataFrame, max_actions: int = DeliveryPolicy.max_actions
) -> DataFrame:
    """Split each batch into bulk requests in ``seq`` order and count the ids that span multiple requests.

    These ``racing_ids`` could end up with a stale document if the requests were sent in parallel.
    """
    actions = with_quantile_blocks(
        batches.filter(F.col("id").isNotNull()).select("batch_no", "seq", "id"), "seq"
    )
    request_no = F.call_function("div", F.col("position") - 1, F.lit(max_actions)) + 1
    id_stats = (
        with_row_number(actions, ["batch_no"], ["seq"], "position")
        .groupBy("batch_no", request_no.alias("request_no"), "id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("actions"),
        )
    )
    requests = id_stats.groupBy("batch_no", "request_no").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("actions").alias("actions"),
        F.count("*").alias("distinct_ids"),
    )
    # Count the ids confined to a single request to avoid a join on id, which could be skewed.
    single_request_counts = (
        id_stats.groupBy("batch_no", "id")
        .agg(F.min("request_no").alias("request_no"), F.count("*").alias("requests"))
        .groupBy("batch_no", "request_no")
        .agg(F.count_if(F.col("requests") == 1).alias("staying_ids"))
    )
    racing_id_count = F.col("distinct_ids") - F.coalesce("staying_ids", F.lit(0))
    return requests.join(
        single_request_counts, ["batch_no", "request_no"], "left"
    ).select(*requests.columns, racing_id_count.alias("racing_ids"))


def _fields(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name not in ("id", "seq")]


def _pack_index_fields(index: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pack the given index fields into a ``_stored`` struct, which is null for unmatched rows in a left join."""
    selected_columns = [
        name for name in index.columns if name == "id" or name in fields
    ]
    return index.select("id", F.struct(*map(column, selected_columns)).alias("_stored"))


def _stored(index: DataFrame, name: str) -> Column:
    return F.col("_stored")[name] if name in index.columns else F.lit(None)
