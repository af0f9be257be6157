"""Per-task delivery logic: batch actions into requests, rate-limit them and retry throttled actions."""

import logging
import random
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from types import EllipsisType
from typing import Any, NamedTuple

from pyspark import cloudpickle

from daymend.operators.outcomes import TOO_MANY_REQUESTS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The error type a sender assigns to every action when the entire request is rejected.
REQUEST_REFUSED = "request_refused"


class Reply(NamedTuple):
    """The response to one action. If ``echoed_id`` is omitted, the response returned the id that was sent."""

    ok: bool
    http_status: int | None
    error_type: str | None
    error_reason: str | None = None
    echoed_id: str | None | EllipsisType = ...


# A sender takes one request and returns one reply per action, in order. An action contains its
# row's columns, with ``header`` and ``body`` lines in place of ``document``, plus ``attempt``.
# If the sender is a context manager, each task enters and exits it once, even if the task fails.
Action = Mapping[str, Any]
Sender = Callable[[Sequence[Action]], Sequence[Reply]]


@dataclass(frozen=True)
class DeliveryPolicy:
    """Settings for request size limits, backoff on throttling and checkpoint frequency."""

    max_actions: int = 500
    max_bytes: int = 50 * 2**20
    max_retries: int = 3
    first_backoff_s: float = 2.0
    # Number of tasks sending concurrently, to limit load on the cluster; by default Spark decides.
    parallelism: int | None = None
    # Number of consecutive failed requests that fails the task, and eventually the job.
    max_broken_requests: int = 5
    # Lower bound on request size under throttling. Set to ``max_actions`` to keep the size fixed.
    min_actions: int = 1
    max_backoff_s: float = 60.0
    # Approximate number of actions sent between outcome checkpoints, and so resent after an interruption.
    chunk_actions: int = 20_000_000

    def pause(self, throttle_count: int) -> None:
        """Sleep with exponential backoff, adding jitter so that tasks do not retry at the same time."""
        max_delay_s = min(
            self.first_backoff_s * 2 ** min(throttle_count - 1, 32), self.max_backoff_s
        )
        time.sleep(random.uniform(max_delay_s / 2, max_delay_s))


class AdaptiveSender:
    """Send one task's actions, adapting the request size and rate to throttling by the destination.

    A request with a throttled action halves the next request's size and triggers a backoff. A full-size
    request that is not throttled grows the size by an eighth. Each retry is capped at a quarter of the
    previous attempt's size limit, so an action's last attempt is not spent probing for a larger size.
    """

    def __init__(self, sender: Sender, policy: DeliveryPolicy):
        self._send = _CircuitBreakerSender(sender, policy.max_broken_requests)
        self._policy = policy
        self._size, self._setbacks = policy.max_actions, 0

    def deliver(
        self, actions: Iterable[Action], attempts: Sequence[int]
    ) -> Iterator[list[dict]]:
        """Yield each action's last outcome in ``attempts``, one request at a time. Retryable ones are ``deferred``."""
        for pending in self._requests(actions, attempts[0]):
            outcomes, max_applied_seq = [], {}
            for attempt in attempts:
                results = [
                    pair
                    for request in self._requests(pending, attempt)
                    for pair in self._exchange(request, attempt)
                ]
                pending = []
                for action, reply in results:
                    can_retry = (
                        _is_throttled(reply) and attempt <= self._policy.max_retries
                    )
                    if can_retry and attempt < attempts[-1]:
                        pending.append(action)
                    else:
                        outcomes.append(
                            _build_outcome(action, attempt, reply, max_applied_seq)
                            | {"deferred": can_retry}
                        )
            yield outcomes

    def _requests(
        self, actions: Iterable[Action], attempt: int
    ) -> Iterator[list[Action]]:
        policy = self._policy
        request = []
        request_bytes = 0
        action_limit = max(policy.max_actions // 4 ** (attempt - 1), policy.min_actions)
        for action in actions:
            action_bytes = (
                len(action["header"].encode()) + len(action["body"].encode()) + 2
            )
            if request and (
                len(request) >= min(self._size, action_limit)
                or request_bytes + action_bytes > policy.max_bytes
            ):
                yield request
                request, request_bytes = [], 0
            request.append(action)
            request_bytes += action_bytes
        if request:
            yield request

    def _exchange(
        self, request: list[Action], attempt: int
    ) -> Iterator[tuple[Action, Reply]]:
        policy = self._policy
        replies = self._send([{**action, "attempt": attempt} for action in request])
        if any(map(_is_throttled, replies)):
            self._size, self._setbacks = (
                max(len(request) // 2, policy.min_actions),
                self._setbacks + 1,
            )
            policy.pause(max(self._setbacks, attempt))
        else:
            self._setbacks = 0
            if len(request) == self._size:
                self._size = min(self._size + -(-self._size // 8), policy.max_actions)
        return zip(request, replies)


def _is_throttled(reply: Reply) -> bool:
    return not reply.ok and reply.http_status == TOO_MANY_REQUESTS


def _build_outcome(
    action: Action, attempt: int, reply: Reply, max_applied_seq: dict[str, int]
) -> dict:
    seq, doc_id = action["seq"], action["id"]
    if reply.ok:
        max_applied_seq[doc_id] = max(seq, max_applied_seq.get(doc_id, seq))
    reply_with_id = (
        reply._replace(echoed_id=doc_id) if reply.echoed_id is ... else reply
    )
    action_fields = {"seq": seq, "op": action["op"], "id": doc_id, "attempts": attempt}
    return (
        action_fields
        | reply_with_id._asdict()
        | {"overwrote_newer": reply.ok and max_applied_seq[doc_id] > seq}
    )


class _CircuitBreakerSender:
    """Wrap a sender so that a failed request fails only its own actions, raising after too many consecutive failures."""

    def __init__(self, sender: Sender, max_failures: int):
        self._sender = sender
        self._max_broken = max_failures
        self._broken = 0

    def __call__(self, request: Sequence[Action]) -> list[Reply]:
        try:
            replies = [Reply(*reply) for reply in self._sender(request)]
        except Exception as error:
            return self._broke(
                request, Reply(False, None, type(error).__name__, str(error))
            )
        if len(replies) != len(request):
            return self._broke(
                request,
                Reply(False, None, "reply_count_mismatch", f"{len(replies)} replies"),
            )
        if (
            replies[0].error_type == REQUEST_REFUSED
            and replies[0].http_status != TOO_MANY_REQUESTS
        ):
            return self._broke(request, replies[0])
        self._broken = 0
        return replies

    def _broke(self, request: Sequence[Action], reply: Reply) -> list[Reply]:
        self._broken += 1
        cause = f"{reply.error_type}: {reply.error_reason}"
        logging.getLogger("daymend").warning(
            "a request of %d actions broke, %s", len(request), cause
        )
        if self._broken >= self._max_broken:
            raise ConnectionError(
                f"{self._broken} requests in a row broke, the last with {cause}"
            )
        return [reply] * len(request)
