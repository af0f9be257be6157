"""Aggregates collected with ``DataFrame.observe`` during a write, avoiding a separate scan."""

import logging
import threading
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Timeout for observed metrics. Spark reports them in an event, which it drops if its listeners fall far behind.
_PATIENCE_S = 30


class ObservedSums:
    """Sums over ``rows``, available once this object's ``rows`` attribute has been written in its place.

    There must be no shuffle between the observation and the write. The sums are then computed in the
    write tasks, where Spark counts only the successful attempt, so retries are not double-counted.
    """

    def __init__(self, rows: DataFrame, values: Sequence[Column]):
        self._unobserved = rows
        self._observation = Observation()
        self._sums = [
            F.sum(value).alias(f"sum_{index}") for index, value in enumerate(values)
        ]
        self.rows = rows.observe(self._observation, *self._sums)

    def result(self) -> list[int]:
        """Return the sums, with 0 in place of null. Falls back to a scan if the observation times out."""
        metrics = {}
        listener = threading.Thread(
            target=lambda: metrics.update(self._observation.get), daemon=True
        )
        listener.start()
        listener.join(_PATIENCE_S)
        return [int(total or 0) for total in metrics.values() or self.scan()]

    def scan(self) -> Row:
        """Compute the same sums with a separate scan."""
        log.info("a write reported no totals, so its rows are read again")
        return self._unobserved.agg(*self._sums).first()


class ObservedEstimates:
    """Named aggregates used only for planning, collected during the first action on this object's ``rows``.

    That action may shuffle, so retried tasks can be double-counted. Correctness must not depend on the values.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._names = list(aggregates)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            *(value.alias(name) for name, value in aggregates.items()),
        )

    def result(self) -> dict[str, Any]:
        """Return the metrics by name. All values are None if the observation times out."""
        metrics = dict.fromkeys(self._names)
        listener = threading.Thread(
            target=lambda: metrics.update(self._observation.get), daemon=True
        )
        listener.start()
        listener.join(_PATIENCE_S)
        return metrics
