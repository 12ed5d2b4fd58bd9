"""Incremental sessionization, where late-arriving events can extend or merge sessions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from millrace.columns import DELETED, FIRST_HOUR, LAST_HOUR
from millrace.functions.dates import epoch_hours, floor_to_minutes
from millrace.functions.sql import named
from millrace.operators.lookup import prefilter_by_keys, prefilter_by_range

SESSION_START_COLUMN = "session_start"
SESSION_END_COLUMN = "session_end"


@dataclass(frozen=True)
class Sessionizer:
    """Group each key's events into sessions in which consecutive events are at most ``gap_minutes`` apart.

    ``measures`` maps output columns to additive SQL aggregates over events, such as counts.
    """

    key: str
    time: str
    gap_minutes: int
    measures: Mapping[str, str]

    def pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into one partial session per key and tumbling window of ``gap_minutes``.

        Events in the same window always share a session, so a key needs at most one row per window at any volume.
        """
        time_bucket = floor_to_minutes(col(self.time), self.gap_minutes).alias(
            "_period"
        )
        aggregates = {
            SESSION_START_COLUMN: f"min({self.time})",
            SESSION_END_COLUMN: f"max({self.time})",
            **self.measures,
        }
        return (
            events.groupBy(self.key, time_bucket)
            .agg(*named(aggregates))
            .drop("_period")
        )

    def within_reach(self, stored_sessions: DataFrame, events: DataFrame) -> DataFrame:
        """Prefilter earlier output of ``changes`` to the sessions that ``events`` might extend or merge.

        A session's end never decreases, so if one version of a session start is selected, all later versions are too.
        """
        event_hours = events.select(epoch_hours(col(self.time)))
        gap_hours = math.ceil(self.gap_minutes / 60)
        return prefilter_by_keys(
            prefilter_by_range(
                stored_sessions,
                FIRST_HOUR,
                LAST_HOUR,
                event_hours,
                gap_hours,
                gap_hours,
            ),
            events.select(self.key),
        )

    def changes(self, stored_sessions: DataFrame, events: DataFrame) -> DataFrame:
        """Compute the changes that new ``events`` make to ``stored_sessions``, identified by key and session start.

        Returns an upsert for each session that gained an event, and a tombstone for each stored start it superseded.
        """
        new_partials = self.pieces(events).selectExpr("*", "true AS _new")
        partial_sessions = new_partials.unionByName(
            stored_sessions.selectExpr("*", "false AS _new")
        )
        window = Window.partitionBy(self.key).orderBy(SESSION_START_COLUMN, "_new")
        max_previous_end = F.max(SESSION_END_COLUMN).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = col(SESSION_START_COLUMN) > max_previous_end + expr(
            f"INTERVAL {self.gap_minutes} MINUTES"
        )
        aggregates = {
            "_start": f"min({SESSION_START_COLUMN})",
            SESSION_END_COLUMN: f"max({SESSION_END_COLUMN})",
            **{name: f"sum({name})" for name in self.measures},
            "_changed": "bool_or(_new)",
            "_stored_starts": f"collect_list(IF(_new, NULL, {SESSION_START_COLUMN}))",
        }
        return (
            partial_sessions.withColumn("_opens", starts_session)
            .withColumn("_session", count_if("_opens").over(window))
            .groupBy(self.key, "_session")
            .agg(*named(aggregates))
            .filter("_changed")
            .selectExpr(
                "*",
                f"explode(array_union(array(_start), _stored_starts)) AS {SESSION_START_COLUMN}",
            )
            .selectExpr(
                self.key,
                SESSION_START_COLUMN,
                SESSION_END_COLUMN,
                *self.measures,
                f"{SESSION_START_COLUMN} <> _start AS {DELETED}",
            )
            .withColumns(
                {
                    FIRST_HOUR: epoch_hours(col(SESSION_START_COLUMN)),
                    LAST_HOUR: epoch_hours(col(SESSION_END_COLUMN)),
                }
            )
        )
