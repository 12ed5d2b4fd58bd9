"""Metrics collected while a DataFrame is written."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation

from millrace.columns import LOAD_NO
from millrace.functions.sql import named


class ObservedMetrics:
    """Evaluates named SQL aggregates while ``rows`` is written, avoiding a second scan.

    Write ``rows`` without a further shuffle: Spark counts a final-stage task once regardless of retries,
    but double-counts an earlier stage that is recomputed after an executor is lost.
    """

    def __init__(self, rows: DataFrame, aggregates: Mapping[str, str]):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *named(aggregates))

    def result(self) -> dict[str, Any]:
        """Return the metrics by name, once ``rows`` has been written."""
        return self._observation.get


def load_number_sql(rows: DataFrame) -> str:
    """Return the SQL expression for a row's load number in logs, which is null for sources without load numbers."""
    return LOAD_NO if LOAD_NO in rows.columns else "CAST(NULL AS INT)"
