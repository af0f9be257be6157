"""Jobs for exporting and delivering bulk actions and processing their responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymend.audits.loads import reconcile_actions
from daymend.errors import InvalidArgument
from daymend.functions.json_values import OVER_LIMIT, exceeds_parser_limits
from daymend.operators.actions import (
    DEFAULT_INDEX,
    INDEX,
    patch_action_columns,
    to_bulk_actions,
)
from daymend.operators.delivery import send_actions
from daymend.operators.outcomes import flatten_responses
from daymend.operators.patches import parse_patches
from daymend.operators.sending import DeliveryPolicy, Sender
from daymend.plans.index_load import LoadReport, reject_missing_ids
from daymend.sources.bulk_files import write_bulk_files
from daymend.sources.rejects import write_rejects
from daymend.sources.scratch import materialize

log = logging.getLogger(__name__)


def write_bulk_actions(
    actions_df: DataFrame,
    path: str,
    sender: Sender | None = None,
    policy: DeliveryPolicy = DeliveryPolicy(),
) -> DataFrame | None:
    """Write actions to ``path`` as bulk files, or deliver them if a sender is given.

    A delivery writes one outcome per action to ``path``, logs the success and failure counts,
    and returns the stored outcomes. An interrupted delivery resumes when called again.
    """
    if missing_columns := {
        "seq",
        "op",
        "index_name",
        "doc_type",
        "id",
        "document",
    } - set(actions_df.columns):
        raise InvalidArgument(f"actions need the columns {sorted(missing_columns)}")
    if sender is None:
        write_bulk_files(actions_df, path)
        return None
    outcomes_df = send_actions(actions_df, sender, path, policy)
    counts = outcomes_df.agg(
        F.count_if("ok"), F.count_if(~F.col("ok")), F.count_if("overwrote_newer")
    ).first()
    level = logging.WARNING if any(counts[1:]) else logging.INFO
    log.log(
        level,
        "%d actions succeeded, %d failed; %d retries overwrote a newer document",
        *counts,
    )
    return outcomes_df


def export_documents(
    batch: DataFrame,
    path: str,
    rejects_path: str,
    index: str = DEFAULT_INDEX,
    op: str = INDEX,
    versioned: bool = False,
) -> LoadReport:
    """Write a bulk action for each row of the batch, routing rows without an id to ``rejects_path``."""
    write_bulk_actions(to_bulk_actions(batch, op, index, versioned=versioned), path)
    return reject_missing_ids(batch, rejects_path)


def prepare_updates(
    patches_df: DataFrame,
    rejects_path: str,
    index: str = DEFAULT_INDEX,
    doc_type: str | None = None,
) -> DataFrame:
    """Build update actions from sparse JSON documents, routing those without a valid id to ``rejects_path``."""
    is_invalid = F.col("id").isNull()
    rejected_doc = F.when(is_invalid, F.col("doc")).alias("doc")
    # Parsing is the expensive step, so materialize it once for both the rejects and the actions.
    parsed_df = materialize(
        parse_patches(patches_df).select(
            *patch_action_columns(index, doc_type), rejected_doc
        ),
        "updates",
    )
    write_rejects(parsed_df.filter(is_invalid).select("seq", "doc"), rejects_path)
    return parsed_df.filter(~is_invalid).drop("doc")


def read_responses(responses_df: DataFrame, rejects_path: str) -> DataFrame:
    """Parse raw bulk responses into one outcome per action, routing malformed payloads to ``rejects_path``.

    In the rejects, ``over_limit`` flags payloads that are too long or too deeply nested to parse.
    """
    outcomes_df = materialize(flatten_responses(responses_df), "outcomes")
    over_limit = exceeds_parser_limits(F.col("payload")).alias(OVER_LIMIT)
    write_rejects(
        outcomes_df.filter(F.col("item_no") == 0).select(
            "response_id", "payload", over_limit
        ),
        rejects_path,
    )
    return outcomes_df.drop("payload")


def reconcile_load(
    batch: DataFrame, results_df: DataFrame, dead_letter_path: str, op: str = INDEX
) -> DataFrame:
    """Reconcile a load's actions against its reply log and save the rows that must be resent.

    Every action not confirmed as done is written to ``dead_letter_path`` with its document and state.
    """
    states_df = reconcile_actions(batch, results_df, op)
    unfinished_df = states_df.filter(~F.col("load_state").isin("done", "stray"))
    write_rejects(
        batch.join(
            unfinished_df.select("seq", "load_state", "http_status", "error_type"),
            "seq",
        ),
        dead_letter_path,
    )
    return states_df
