"""Runtime job parameters. Each can be set in the Spark session, for example with ``--conf``."""

from __future__ import annotations

import ast
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Divisions to create tables for, as a list of quoted names.
TABLES_LIST = "tables_list"
# Multiplier that converts source revenue to reported revenue.
MARKUP_RATE = "markup_rate"
# A flow processes a large initial backlog in batches of this size, each committed separately.
MAX_BATCH_BYTES = "spark.millrace.maxBatchBytes"
# Hot key detection is skipped for inputs up to this size on disk.
UNSALTED_MAX_BYTES = "spark.millrace.unslicedMaxBytes"
# Tables above this size are pre-filtered to a batch's keys or timestamps before the join.
KEY_FILTER_MIN_BYTES = "spark.millrace.keyFilterMinBytes"

# Default values for unset parameters.
DEFAULTS = {
    TABLES_LIST: "['default']",
    MARKUP_RATE: "1.05",
    MAX_BATCH_BYTES: str(256 << 30),
    UNSALTED_MAX_BYTES: str(2 << 20),
    KEY_FILTER_MIN_BYTES: str(8 << 20),
}


@dataclass(frozen=True)
class Settings:
    """Resolves parameters in order of precedence: per-run overrides, session configuration, then defaults."""

    spark: SparkSession
    given: Mapping[str, str] | None = None

    def text(self, key: str) -> str:
        """Return a parameter's raw string value."""
        if self.given and key in self.given:
            return self.given[key]
        return self.spark.conf.get(key, DEFAULTS[key])

    def number(self, key: str) -> int:
        """Return a parameter as an integer."""
        return int(self.text(key))

    def names(self, key: str) -> list[str]:
        """The distinct names in a list such as ``["a", "b"]``. The text is parsed, never executed."""
        raw_value = self.text(key)
        try:
            names = ast.literal_eval(raw_value.strip())
        except (SyntaxError, ValueError, TypeError):
            names = None
        if not isinstance(names, list) or not all(
            isinstance(name, str) for name in names
        ):
            raise ValueError(f"{key} must be a list of quoted names, not {raw_value!r}")
        return list(dict.fromkeys(names))
