"""Build current state (SCD Type 1) and history (SCD Type 2) from a complete change log."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, size

from millrace.columns import (
    METADATA_COLUMNS,
    DELETED,
    END_AT,
    IS_CURRENT,
    SEQUENCE,
    START_AT,
    TIE_BREAKER,
)
from millrace.functions.search import constant_array
from millrace.functions.sql import all_not_null, join_identifiers, quoted
from millrace.operators.ordered import (
    Slices,
    collapse_runs,
    deduplicate_by_position,
    with_next_value,
)
from millrace.operators.ranking import lowest_first_rank, top_row_per_key

CHANGE_ORDER = f"struct({SEQUENCE}, {TIE_BREAKER})"


@dataclass(frozen=True)
class ChangeSpec:
    """Configuration for reading a CDC log that contains a full row image per change.

    Attributes:
        keys: Primary key columns. Changes with a null in any key column are rejected.
        sequence_by: A column name, SQL expression or Column that is higher for newer changes. Changes with a
            null sequence are rejected.
        tie_break: Integer columns that break ties between changes with the same sequence; the lowest value wins.
            If omitted, the choice is arbitrary but deterministic.
        except_columns: Change log columns to exclude from the output.
        delete_when: A SQL condition that marks a change as a delete.
        columns: If set, the only non-key columns to include in the output.
    """

    keys: Sequence[str]
    sequence_by: str | Column
    tie_break: Sequence[str] = ()
    except_columns: Sequence[str] = ()
    delete_when: str | None = None
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a list of at least one column")
        if set(self.keys) & set(self.except_columns):
            raise ValueError("a key column cannot be left out")

    def keeping(self, *columns: str) -> ChangeSpec:
        """Return a copy of this spec that outputs only the keys and ``columns``."""
        return replace(self, columns=columns)

    def without(self, *columns: str) -> ChangeSpec:
        """Return a copy of this spec that excludes ``columns`` from the output."""
        return replace(self, except_columns=columns)

    @property
    def usable(self) -> str:
        """SQL predicate that matches prepared changes with non-null keys and sequence."""
        return all_not_null([*self.keys, SEQUENCE])

    def prepare(self, log: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the output columns, sequence, tie-breaker, delete flag and any extra SQL expressions."""
        tie_breaker = (
            lowest_first_rank(self.tie_break)
            if self.tie_break
            else f"xxhash64(to_json(struct({join_identifiers(log.columns)})))"
        )
        selected_columns = (
            log.columns if self.columns is None else [*self.keys, *self.columns]
        )
        sequence = self.sequence_by
        if isinstance(sequence, Column):
            log = log.withColumn(SEQUENCE, sequence)
            sequence = SEQUENCE
        return log.selectExpr(
            *(
                quoted(name)
                for name in selected_columns
                if name not in self.except_columns
            ),
            f"{sequence} AS {SEQUENCE}",
            f"{tie_breaker} AS {TIE_BREAKER}",
            f"coalesce({self.delete_when or 'false'}, false) AS {DELETED}",
            *extra_exprs,
        )

    def accepted(self, log: DataFrame) -> DataFrame:
        """Prepare the change log and drop changes with a null key or sequence."""
        return self.prepare(log).filter(self.usable)

    def one_per_sequence(self, valid_changes: DataFrame) -> DataFrame:
        """Deduplicate changes by key and sequence using the tie-breaker."""
        return top_row_per_key(valid_changes, [*self.keys, SEQUENCE], TIE_BREAKER)


def current_rows(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest change for each key, omitting keys whose latest change is a delete."""
    return _drop_deletes_and_metadata(
        top_row_per_key(spec.accepted(log), spec.keys, CHANGE_ORDER)
    )


def build_history(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build one version per change, valid until the key's next change. A delete only closes the previous version."""
    valid_changes = spec.accepted(log)
    slices = Slices.of(valid_changes, spec.keys, SEQUENCE)
    deduplicated = deduplicate_by_position(
        valid_changes, spec.keys, SEQUENCE, TIE_BREAKER, slices
    )
    versions = with_next_value(
        deduplicated,
        spec.keys,
        SEQUENCE,
        SEQUENCE,
        END_AT,
        slices,
        contributing=valid_changes,
    )
    return _drop_deletes_and_metadata(with_validity(versions))


def build_tracked_history(
    log: DataFrame, spec: ChangeSpec, tracked: Sequence[str], count_column: str
) -> DataFrame:
    """Build a new version only when a ``tracked`` column changes. ``count_column`` counts the changes per version."""
    valid_changes = spec.keeping(*tracked).accepted(log)
    slices = Slices.of(valid_changes, spec.keys, SEQUENCE)
    deduplicated = deduplicate_by_position(
        valid_changes, spec.keys, SEQUENCE, TIE_BREAKER, slices
    )
    runs = collapse_runs(
        deduplicated,
        spec.keys,
        SEQUENCE,
        END_AT,
        [*tracked, DELETED],
        count_column,
        slices,
    )
    return _drop_deletes_and_metadata(with_validity(runs)).select(
        *spec.keys, *tracked, START_AT, END_AT, IS_CURRENT, count_column
    )


def rows_as_of(
    log: DataFrame,
    spec: ChangeSpec,
    instants: Sequence[datetime.date | int],
    instant_column: str,
) -> DataFrame:
    """Return a point-in-time snapshot for each of the ``instants``, which must not be empty.

    Only a key's latest change as of each instant matters, so the log is first reduced to at most one row per key
    and instant.
    """
    instants = sorted(set(instants))
    valid_changes = spec.accepted(log)
    instants_array = constant_array(instants, dict(valid_changes.dtypes)[SEQUENCE])
    start_index = col("_missed")
    indexed = valid_changes.withColumn(
        "_missed",
        size(F.filter(instants_array, lambda instant: instant < col(SEQUENCE))),
    )
    latest_changes = top_row_per_key(
        indexed.filter(start_index < len(instants)),
        [*spec.keys, "_missed"],
        CHANGE_ORDER,
    )
    end_index = lead(start_index, default=len(instants)).over(
        Window.partitionBy(*spec.keys).orderBy(start_index)
    )
    versions = latest_changes.withColumn(
        "_covered", F.slice(instants_array, start_index + 1, end_index - start_index)
    )
    return _drop_deletes_and_metadata(
        versions.withColumn(instant_column, explode("_covered")).drop(
            "_missed", "_covered"
        )
    )


def with_validity(versions: DataFrame, *extra_exprs: str) -> DataFrame:
    """Replace the sequence and ``__end_at`` with three trailing validity columns, then append ``extra_exprs``."""
    other_columns = (
        quoted(name) for name in versions.columns if name not in (SEQUENCE, END_AT)
    )
    validity_exprs = (
        f"{SEQUENCE} AS {START_AT}",
        END_AT,
        f"{END_AT} IS NULL AS {IS_CURRENT}",
    )
    return versions.selectExpr(*other_columns, *validity_exprs, *extra_exprs)


def _drop_deletes_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {DELETED}").drop(*METADATA_COLUMNS)
