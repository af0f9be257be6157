"""Send bulk actions from the executors in chunks, checkpointing the outcomes after each chunk."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument
from daymend.operators.actions import VERSION, action_body, action_header
from daymend.operators.id_groups import partition_by_id
from daymend.operators.observed import ObservedSums
from daymend.operators.sending import AdaptiveSender, DeliveryPolicy, Sender
from daymend.sources.outcome_log import OUTCOME_SCHEMA, OutcomeLog
from daymend.sources.scratch import ScratchSpace

_CHUNK = "_chunk"
_TRIED = "_tried"
_SETTLED = "_settled"
# Up to this chunk size, skew is negligible and per-id sizes do not need to be computed.
_SMALL_CHUNK_BYTES = 2**20
# Buffer outcomes across requests: a throttled request has too few actions to justify its own Arrow batch.
_OUTCOMES_PER_BATCH = 1000


def send_actions(
    actions: DataFrame,
    sender: Sender,
    outcomes_path: str,
    policy: DeliveryPolicy = DeliveryPolicy(),
    chunk_by: str | None = None,
    annotate_retries: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Send the actions that have no outcome at ``outcomes_path`` yet, and return the stored outcome of every action.

    Actions are sent in chunks: one per value of the ``chunk_by`` column in ascending order, or by
    default equal-sized ranges of ``seq``. Each chunk's outcomes are recorded before the next starts.
    To resume an interrupted delivery, call this again: it resends at most the in-progress chunk and
    never an action with a recorded outcome, even a failure. A path that contains anything else, such
    as the outcomes of different actions, is rejected. A retried task resends its actions, so delivery
    is at-least-once.

    Within a chunk, actions with the same id are sent in ``seq`` order by a single task, which has
    one request in flight at a time; a hot id gets a dedicated task. A throttled action is retried
    after the other actions in its request. If the retry overwrites a later action for the same id,
    the stored document may be stale, and the outcome is flagged ``overwrote_newer``.

    Versioned actions cannot overwrite newer data, so their retries are non-blocking and run in
    rounds: all first attempts are sent and recorded, then all second attempts, and so on. A resumed
    delivery continues from each action's next attempt, so restarting grants no extra retries. Before
    each retry round, ``annotate_retries`` may add columns to the actions that are due. Use it to join
    in per-id state from earlier rounds if the sender needs it, so that no task has to load all of it.
    """
    if (
        not 1 <= policy.min_actions <= policy.max_actions
        or policy.max_retries < 0
        or policy.chunk_actions < 1
    ):
        raise InvalidArgument(f"cannot deliver with {policy}")
    log = OutcomeLog(actions.sparkSession, outcomes_path)
    versioned = VERSION in actions.columns
    all_attempts = range(1, policy.max_retries + 2)
    chunk_key = (
        F.col(chunk_by) if chunk_by else _seq_range_id(actions, policy.chunk_actions)
    )
    bulk_lines = actions.withColumns(
        {"header": action_header(versioned), "body": action_body(), _CHUNK: chunk_key}
    )
    if log.steps() and (progress := log.progress()) and not progress.waiting:
        # Nothing is left to send, so check the fingerprint against the log without materializing the lines.
        log.claim(
            *_delivery_fingerprint(
                *bulk_lines.agg(*map(F.sum, _fingerprint_terms())).first()
            )
        )
        return log.read()
    with ScratchSpace(actions.sparkSession, "delivery") as scratch:
        fingerprint_sums = ObservedSums(
            bulk_lines.drop("document"), _fingerprint_terms()
        )
        pending = scratch.keep(fingerprint_sums.rows, _CHUNK)
        count, digest = _delivery_fingerprint(*fingerprint_sums.result())
        # Skip this check on resume: a non-empty log only accepts the same actions that passed it on the first run.
        if not log.steps():
            _require_unique_seqs(pending, count)
        log.claim(count, digest)
        for attempts in (
            [[attempt] for attempt in all_attempts] if versioned else [all_attempts]
        ):
            due_actions = pending
            if log.steps():
                pending = scratch.keep(_get_pending_actions(pending, log), _CHUNK)
                # The final attempt covers all pending actions, even those tried more often by a run with a higher retry limit.
                due_actions = pending.where(
                    (F.col(_TRIED) < attempts[0]) | (attempts[-1] > policy.max_retries)
                )
            chunk_sizes = (
                due_actions.groupBy(_CHUNK)
                .agg(F.sum(_size()))
                .orderBy(_CHUNK)
                .collect()
            )
            if not chunk_sizes and pending.isEmpty():
                break
            if chunk_sizes and attempts[0] > 1:
                policy.pause(attempts[0] - 1)
                if annotate_retries:
                    due_actions = scratch.keep(annotate_retries(due_actions), _CHUNK)
            for chunk_id, n_bytes in chunk_sizes:
                chunk_lines = due_actions.where(
                    F.col(_CHUNK).eqNullSafe(chunk_id)
                ).drop(_CHUNK, _TRIED)
                log.record(
                    _send_attempts(chunk_lines, n_bytes, sender, policy, attempts),
                    chunk_id,
                )
    return log.read()


def _get_pending_actions(bulk_lines: DataFrame, log: OutcomeLog) -> DataFrame:
    """Return the actions without a final outcome, each with its recorded attempt count."""
    with_attempts = bulk_lines.drop(_TRIED).join(
        log.attempts().toDF("seq", _TRIED, _SETTLED), "seq", "left"
    )
    return (
        with_attempts.fillna({_TRIED: 0, _SETTLED: False})
        .where(~F.col(_SETTLED))
        .drop(_SETTLED)
    )


def _seq_range_id(actions: DataFrame, actions_per_chunk: int) -> Column:
    """Return the index of each action's ``seq`` range. Boundaries are quantiles, so gaps do not skew chunk sizes."""
    num_chunks = -(-actions.count() // actions_per_chunk)
    if num_chunks <= 1:
        return F.lit(0)
    boundaries = actions.approxQuantile(
        "seq", [i / num_chunks for i in range(1, num_chunks)], 0.01 / num_chunks
    )
    return F.size(F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("seq")))


def _fingerprint_terms() -> list[Column]:
    """Return the per-row expressions that are summed to get a delivery's count and digest."""
    return [F.lit(1), F.xxhash64("seq", "header", "body").cast("decimal(19,0)")]


def _delivery_fingerprint(count: int | None, digest: object) -> tuple[int, object]:
    """Return a delivery's count and digest as stored in the log. An empty delivery has no digest."""
    return (count, digest) if count else (0, None)


def _require_unique_seqs(bulk_lines: DataFrame, row_count: int) -> None:
    """Raise if any ``seq`` is duplicated or null, since outcomes are keyed by it."""
    if bulk_lines.agg(F.count_distinct("seq")).first()[0] < row_count:
        raise InvalidArgument("every action needs a seq of its own")


def _size() -> Column:
    return F.octet_length("header") + F.octet_length("body")


def _send_attempts(
    bulk_lines: DataFrame,
    n_bytes: int,
    sender: Sender,
    policy: DeliveryPolicy,
    attempts: Sequence[int],
) -> DataFrame:
    """Return each action's outcome for the given attempts. Evaluating the result sends the actions as a side effect."""
    schema = StructType.fromDDL(OUTCOME_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        actions = (action for batch in batches for action in batch.to_pylist())
        with sender if isinstance(sender, AbstractContextManager) else nullcontext():
            outcomes = chain.from_iterable(
                AdaptiveSender(sender, policy).deliver(actions, attempts)
            )
            for outcome_batch in batched(outcomes, _OUTCOMES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(outcome_batch, arrow_schema)

    if n_bytes <= _SMALL_CHUNK_BYTES:
        partitioned = bulk_lines.repartition("id").sortWithinPartitions("seq")
    else:
        partitioned = partition_by_id(bulk_lines, _size(), total=n_bytes)
    coalesced = (
        partitioned.coalesce(policy.parallelism) if policy.parallelism else partitioned
    )
    return coalesced.mapInArrow(send_partition, schema)
