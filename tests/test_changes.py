"""Tests for CDC current state and history, built from a full change log or incrementally by batch."""

from __future__ import annotations

import itertools
import random
from dataclasses import replace
from functools import partial

import pytest

from millrace.operators.changes import (
    ChangeSpec,
    current_rows,
    build_history,
    rows_as_of,
    build_tracked_history,
)
from millrace.session import run_concurrently
from millrace.sinks.table import Batch
from millrace.streaming.cdc import Scd1Target, UpsertTarget
from tests.comparing import create_df, rows_of

COLUMNS = "key int, seq int, status string"
SPEC = ChangeSpec(["key"], "seq", except_columns=["seq"])
SPEC_WITH_DELETES = replace(SPEC, delete_when="status = 'gone'")

# In-order changes, then a late change and a sequence tie, then another in-order change.
BATCHES = [[(1, 10, "a"), (1, 20, "b")], [(1, 15, "x"), (1, 20, "y")], [(1, 30, "c")]]


def apply_batches(workspace, target_cls, batches, spec=SPEC, name="target"):
    """Create a ``target_cls`` target, apply the batches in order and return the target."""
    batch_dfs = [
        create_df(workspace.spark, rows, COLUMNS).coalesce(1) for rows in batches
    ]
    target = target_cls(
        workspace,
        name,
        "A table under test.",
        create_df(workspace.spark, [], COLUMNS),
        spec,
    )
    for batch_id, batch_df in enumerate(batch_dfs):
        target.apply(batch_df, Batch(name, batch_id))
    return target


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (Scd1Target, [(1, "c")]),
    ],
)
def test_handles_late_and_tied_changes_across_replay_and_compaction(
    spark, workspace, kind, expected
):
    target = apply_batches(workspace, kind, BATCHES)
    assert rows_of(target.read()) == expected
    target.apply(create_df(spark, BATCHES[2], COLUMNS), Batch("target", 2))
    target.table.compact()
    assert rows_of(workspace.tables()["target"].read()) == expected
    assert target.outcomes.read().count() == 3


def test_upsert_prefers_latest_batch_even_with_older_sequence(workspace):
    batches = [
        [(1, 20, "new"), (2, 5, "kept")],
        [(1, None, "untimed"), (1, 10, "old"), (None, 1, "keyless")],
    ]
    assert rows_of(apply_batches(workspace, UpsertTarget, batches).read()) == [
        (1, "old"),
        (2, "kept"),
    ]


def test_current_state_is_independent_of_batch_order(workspace):
    batches = [
        [(1, 1, "a"), (2, 3, "gone")],
        [(1, 3, None), (2, 2, "b"), (3, 1, "gone")],
        [(1, 2, "c"), (3, 2, "d")],
    ]

    def run_permutation(index, permutation):
        return rows_of(
            apply_batches(
                workspace, Scd1Target, permutation, SPEC_WITH_DELETES, f"order_{index}"
            ).read()
        )

    runs = [
        partial(run_permutation, *args)
        for args in enumerate(itertools.permutations(batches))
    ]
    assert run_concurrently(workspace.spark, *runs) == [[(1, None), (3, "d")]] * 6


@pytest.mark.parametrize("kind", [Scd1Target])
def test_compaction_preserves_tombstones(spark, workspace, kind):
    target = apply_batches(workspace, kind, [[(1, 20, "gone")]], SPEC_WITH_DELETES)
    target.table.compact()
    target.apply(
        create_df(spark, [(1, 10, "late"), (1, 20, "equal")], COLUMNS),
        Batch("target", 1),
    )
    assert target.read().isEmpty()


def generate_overlapping_batches():
    """Yield twelve batches with overlapping sequence ranges, so that many changes arrive late."""
    rng = random.Random(4)
    for batch_id in range(12):
        key_seq_pairs = {
            (
                rng.choice([1, 1, 2, 3, 4]),
                rng.randrange(3 * batch_id, 3 * batch_id + 12),
            )
            for _ in range(8)
        }
        yield [
            (key, seq, rng.choice(["a", "b", "gone"]))
            for key, seq in sorted(key_seq_pairs)
        ]


def drop_late_changes(changes):
    applied = []
    for change in changes:
        applied += [change] * (not applied or change[1] > applied[-1][1])
    return applied


def get_status_transitions(changes):
    return [
        next(group)
        for _, group in itertools.groupby(
            drop_late_changes(changes), key=lambda change: change[2]
        )
    ]


def deduplicate_by_sequence(changes):
    return sorted({change[1]: change for change in reversed(changes)}.values())


def test_ties_without_tiebreaker_are_independent_of_row_order(spark):
    rows = [(1, 10, status) for status in "abcdef"]
    results = [
        rows_of(current_rows(create_df(spark, permutation, COLUMNS), SPEC))
        for permutation in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


@pytest.mark.parametrize("sequence_by", ["struct(seq, status)", "concat(seq, status)"])
def test_sequence_by_accepts_any_orderable_expression(strained_spark, sequence_by):
    changes_df = create_df(
        strained_spark, [(1, 10, "z"), (1, 20, "a"), (1, 20, "b")], COLUMNS
    )
    history_df = build_history(changes_df, ChangeSpec(["key"], sequence_by))
    assert rows_of(history_df.select("status", "__is_current")) == [
        ("a", False),
        ("b", True),
        ("z", False),
    ]


def test_tracked_history_opens_new_version_after_delete(spark):
    changes_df = create_df(
        spark,
        [(1, 1, "a"), (1, 2, "a"), (1, 3, "gone"), (1, 4, "a"), (1, 5, None)],
        COLUMNS,
    )
    history_df = build_tracked_history(
        changes_df, SPEC_WITH_DELETES, ["status"], "changes"
    )
    assert rows_of(history_df) == [
        (1, None, 5, None, True, 1),
        (1, "a", 1, 3, False, 2),
        (1, "a", 4, 5, False, 1),
    ]


def test_rows_as_of_includes_changes_at_snapshot_time(spark):
    changes_df = create_df(
        spark, [(1, 10, "a"), (1, 25, "gone"), (1, 31, "b"), (1, 99, "c")], COLUMNS
    )
    snapshots_df = rows_as_of(
        changes_df, SPEC_WITH_DELETES, [9, 10, 20, 30, 40], "instant"
    )
    assert rows_of(snapshots_df) == [(1, "a", 10), (1, "a", 20), (1, "b", 40)]


@pytest.mark.parametrize(
    "arguments", [{"keys": "key"}, {"keys": []}, {"except_columns": ["key"]}]
)
def test_change_spec_rejects_invalid_or_excluded_keys(arguments):
    with pytest.raises(ValueError, match="key"):
        replace(SPEC, **arguments)
