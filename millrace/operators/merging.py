"""Rules that merge the rows written by successive batches into the current state of each key.

Every rule is associative: merging a snapshot with later batches gives the same result as merging all batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.columns import BATCH, CLOSED, DELETED
from millrace.functions.sql import join_identifiers, quoted
from millrace.operators.lookup import lookup
from millrace.operators.ranking import top_row_per_key


@dataclass(frozen=True)
class MergeRule(ABC):
    """Strategy for merging stored rows with equal ``keys``. Saved with the table, so readers need not specify it."""

    keys: Sequence[str]

    # Columns the rule filters on, which are therefore used to partition the stored rows.
    partition_by: ClassVar[Sequence[str]] = ()
    # Whether merging shuffles every row, in which case a snapshot makes reads much cheaper.
    shuffles_all_rows: ClassVar[bool] = True

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Return the current state from stored rows that carry their batch number in ``_batch``."""

    @abstractmethod
    def query(self, relation: str) -> str:
        """Return the plain SQL equivalent of ``merge`` over ``relation``."""


@dataclass(frozen=True)
class KeepNewest(MergeRule):
    """Keep each key's row with the highest value of the SQL expression ``rank``, by default the latest batch."""

    rank: str = BATCH

    def merge(self, df: DataFrame) -> DataFrame:
        return top_row_per_key(df, self.keys, self.rank)

    def query(self, relation: str) -> str:
        latest_sql = f"SELECT max_by(struct(*), {self.rank}) AS newest FROM {relation} GROUP BY {join_identifiers(self.keys)}"
        return f"SELECT newest.* FROM ({latest_sql})"


@dataclass(frozen=True)
class ReviseHistory(KeepNewest):
    """Keep the latest batch's row for each version, open or closed. The keys include the version's start."""

    partition_by = (CLOSED,)


@dataclass(frozen=True)
class KeepHistory(MergeRule):
    """Keep each key's open row from the latest batch. Closed rows are immutable and pass through without a shuffle."""

    partition_by = (CLOSED,)
    shuffles_all_rows = False

    def merge(self, df: DataFrame) -> DataFrame:
        return df.filter(CLOSED).unionByName(
            top_row_per_key(df.filter(f"NOT {CLOSED}"), self.keys, BATCH)
        )

    def query(self, relation: str) -> str:
        open_rows_sql = KeepNewest(self.keys).query(
            f"(SELECT * FROM {relation} WHERE NOT {CLOSED})"
        )
        return f"SELECT * FROM {relation} WHERE {CLOSED} UNION ALL {open_rows_sql}"


@dataclass(frozen=True)
class Accumulate(MergeRule):
    """Aggregate to one row per key, using each measure's aggregate function, such as sum or max."""

    measures: Mapping[str, str]

    def merge(self, df: DataFrame) -> DataFrame:
        types = dict(df.dtypes)
        return df.groupBy(*map(quoted, self.keys)).agg(
            *(
                expr(
                    f"CAST({function}({quoted(name)}) AS {types[name]}) AS {quoted(name)}"
                )
                for name, function in self.measures.items()
            )
        )

    def query(self, relation: str) -> str:
        aggregates = ", ".join(
            f"{function}({quoted(name)}) AS {quoted(name)}"
            for name, function in self.measures.items()
        )
        return f"SELECT {join_identifiers(self.keys)}, {aggregates} FROM {relation} GROUP BY {join_identifiers(self.keys)}"


@dataclass(frozen=True)
class Retract(MergeRule):
    """Allow multiple rows per key. A tombstone retracts all rows that earlier batches wrote for its key."""

    partition_by = (DELETED,)

    def merge(self, df: DataFrame) -> DataFrame:
        tombstones = (
            df.filter(DELETED)
            .groupBy(*map(quoted, self.keys))
            .agg(F.max(BATCH).alias("_withdrawn_in"))
        )
        joined = lookup(df.filter(f"NOT {DELETED}"), tombstones, self.keys)
        return joined.filter(f"_withdrawn_in IS NULL OR {BATCH} >= _withdrawn_in").drop(
            "_withdrawn_in"
        )

    def query(self, relation: str) -> str:
        keys = join_identifiers(self.keys)
        tombstones = f"SELECT {keys}, max({BATCH}) AS _withdrawn_in FROM {relation} WHERE {DELETED} GROUP BY {keys}"
        return f"SELECT * FROM {relation} LEFT JOIN ({tombstones}) USING ({keys}) WHERE ({BATCH} < _withdrawn_in) IS NOT TRUE"


MERGE_RULES = {
    rule.__name__: rule
    for rule in (KeepNewest, ReviseHistory, KeepHistory, Accumulate, Retract)
}
