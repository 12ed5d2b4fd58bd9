"""Test read consistency of stored tables across in-progress, committed and failed writes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from millrace.operators.merging import Accumulate, KeepNewest, Retract
from millrace.sinks.append import append_routed
from millrace.sinks.table import Batch, SchemaConflictError
from millrace.sinks.workspace import Workspace
from tests.comparing import execute_and_get_plan, rows_of


def test_staged_version_is_invisible_until_published(spark, workspace):
    view = workspace.view("numbers", "Some numbers.")
    previous_df = view.publish(spark.range(2))
    with view.staging(
        spark.range(5).selectExpr("string(id) AS text"), view.next_version()
    ):
        assert view.read().count() == 2
    assert view.read().dtypes == [("text", "string")] and view.read().count() == 5
    assert previous_df.count() == 2


def test_failed_write_preserves_previous_version(spark, workspace):
    view = workspace.view("numbers", "Some numbers.")
    view.publish(spark.range(2))
    with pytest.raises(PySparkException, match="made to fail"):
        view.publish(
            spark.range(8).selectExpr(
                "IF(id = 7, raise_error('made to fail'), id) AS id"
            )
        )
    assert view.versions.numbers() == [1] and view.read().count() == 2


def test_second_concurrent_commit_of_same_version_fails(spark, workspace):
    view = workspace.view("numbers", "Some numbers.")
    with pytest.raises(FileExistsError), view.staging(spark.range(5), 1):
        view.publish(spark.range(2), version=1)
    assert view.read().count() == 2


def test_batch_append_is_idempotent_per_flow(spark, workspace):
    table = workspace.append_table("numbers", "Some numbers.")
    for batch in (Batch("north", 0), Batch("north", 0), Batch("south", 0)):
        table.append(spark.range(1), batch)
    assert table.read().count() == 2


def test_streaming_table_allows_new_columns_but_rejects_type_changes(spark, workspace):
    table = workspace.append_table("sales", "Some sales.")
    table.append(spark.sql("SELECT 1 AS id"), Batch("north", 0))
    table.append(spark.sql("SELECT 'web' AS channel, 2 AS id"), Batch("south", 0))
    with pytest.raises(SchemaConflictError):
        table.append(spark.sql("SELECT 'three' AS id"), Batch("north", 1))
    assert rows_of(table.read()) == [(1, None), (2, "web")]


def test_resumed_routing_appends_only_to_tables_missing_the_batch(spark, workspace):
    df = spark.range(4).selectExpr("id", "IF(id < 1, 'low', 'high') AS route")
    tables = [
        workspace.append_table(name, name).create(spark.range(0).schema)
        for name in ("low", "high", "unused")
    ]
    tables[0].append(spark.range(1), Batch("router", 0))
    append_routed(df, "route", tables, Batch("router", 0))
    assert [table.read().count() for table in tables] == [1, 3, 0]
    with pytest.raises(ValueError, match="no known table"):
        append_routed(df, "route", tables[1:], Batch("router", 1))


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (KeepNewest(["key"]), [(1, 7), (2, 9)]),
        (KeepNewest(["key"], "-amount"), [(1, 5)]),
        (Accumulate(["key"], {"amount": "sum"}), [(1, 12), (2, 15)]),
        (Retract(["key"]), [(1, 5), (1, 7), (2, 9)]),
    ],
)
def test_compaction_between_batches_preserves_results(spark, workspace, rule, expected):
    table = workspace.merge_table("amounts", "Amounts by key.", rule)
    for batch_id, values_sql in enumerate(
        ["(1, 5, false), (2, 6, false)", "(2, 0, true)", "(1, 7, false), (2, 9, false)"]
    ):
        batch_df = spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS batch(key, amount, _deleted)"
        )
        table.upsert(
            batch_df.drop("_deleted") if isinstance(rule, Accumulate) else batch_df,
            batch_id,
        )
        if batch_id == 1:
            table.compact()
            query = table.query()
    assert (
        rows_of(workspace.tables()["amounts"].read())
        == rows_of(spark.newSession().sql(query))
        == expected
    )
    assert rows_of(table.read(through=0)) == [(1, 5), (2, 6)]


def test_other_session_reads_streaming_table_by_name_and_sees_only_committed_batches(
    spark, workspace
):
    table = workspace.append_table("followed", "It's followed.").create(
        spark.range(0).schema
    )
    reader_session = spark.newSession()
    table.list_in_catalog("default")
    assert (
        reader_session.table("followed").dtypes == [("id", "bigint")]
        and reader_session.table("followed").isEmpty()
    )
    table.append(spark.range(1), Batch("north", 0))
    table.append(spark.sql("SELECT 1L AS id, 'web' AS channel"), Batch("south", 0))
    table.list_in_catalog("default")
    with table.staging(spark.range(2, 3), Batch("north", 1)):
        assert rows_of(reader_session.table("followed")) == [(0, None), (1, "web")]
    assert rows_of(reader_session.table("followed")) == [
        (0, None),
        (1, "web"),
        (2, None),
    ]
    assert reader_session.catalog.getTable("followed").description == "It's followed."


def test_name_cannot_be_reused_for_different_table_kind(spark, workspace):
    workspace.view("numbers", "Some numbers.").publish(spark.range(1))
    with pytest.raises(ValueError, match="another job"):
        workspace.append_table("numbers", "Some numbers.").create(spark.range(0).schema)


def test_run_writes_final_snapshot_only_after_large_changes(spark, workspace):
    table = workspace.merge_table("numbers", "Numbers by key.", KeepNewest(["id"]))
    table.upsert(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    assert "Exchange" not in execute_and_get_plan(
        table.settle().read().filter("id = 1")
    )
    table.upsert(spark.sql("SELECT 1L AS id, 7L AS value"), 1)
    assert rows_of(table.settle().read().filter("id = 1")) == [(1, 7)]
    assert (table.folder / "snapshots").names() == ["_batch=0"]


def test_retracting_many_duplicates_avoids_join_explosion(strained_spark, tmp_path):
    table = Workspace(strained_spark, str(tmp_path)).merge_table(
        "copies", "Copies of one row.", Retract(["key"])
    )
    base_df = strained_spark.range(300_000)
    table.upsert(
        base_df.selectExpr("1 AS key", "'old' AS value", "false AS _deleted"), 0
    )
    table.upsert(
        base_df.selectExpr(
            "1 AS key", "'new' AS value", "explode(array(true, false)) AS _deleted"
        ),
        1,
    )
    counts_df = table.read().groupBy("value").count()
    assert "partial_max(_batch" in execute_and_get_plan(counts_df)
    assert rows_of(counts_df) == [("new", 300_000)]


def test_full_refresh_atomically_replaces_only_its_own_tables(spark, workspace):
    def get_row_counts():
        return {
            name: table.read().count()
            for name, table in Workspace(spark, workspace.target).tables().items()
        }

    for name in ("refreshed", "other"):
        workspace.view(name, name).publish(spark.range(1))
    with pytest.raises(RuntimeError), workspace.full_refresh() as refresh_workspace:
        refresh_workspace.view("refreshed", "Abandoned.").publish(spark.range(2))
        raise RuntimeError
    with workspace.full_refresh() as refresh_workspace:
        refresh_workspace.view("refreshed", "Rebuilt.").publish(spark.range(3))
        assert get_row_counts() == {"other": 1, "refreshed": 1}
    assert get_row_counts() == {"other": 1, "refreshed": 3}
    assert workspace.tables()["refreshed"].definition()["comment"] == "Rebuilt."


@pytest.mark.parametrize(
    "name", ["", "../outside", "two words", "_hidden", "a=b", "line\n"]
)
def test_rejects_path_unsafe_table_names(workspace, name):
    with pytest.raises(ValueError, match="a name is"):
        workspace.view(name, "Never made.")
