"""Tests for streaming flows, their crash recovery and their sources."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.session import fork_session
from millrace.settings import MAX_BATCH_BYTES
from millrace.sinks.view import register_temp_view, get_view_comments
from millrace.sources.inventory import SourceChangedError
from millrace.sources.loads import ChunkedSourceTable, LoadFeed
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.appends import build_append_flow
from millrace.streaming.flow import Flow, fan_out
from millrace.streaming.totals import RunningTotals
from tests.comparing import rows_of


class SimulatedCrash(RuntimeError):
    pass


def create_source_table(workspace, loads, name="numbers"):
    """Create a source table with ids 0 to 3 in two files per load, leaving existing files unchanged."""
    source = Path(workspace.target).parent
    for load in loads:
        for first_id in (0, 2):
            if not (source / f"{name}.parquet" / f"{load}-{first_id}.parquet").exists():
                add_file(
                    source,
                    f"{load}-{first_id}",
                    [first_id, first_id + 1],
                    [load] * 2,
                    name,
                )
    return ChunkedSourceTable(
        read_table(workspace.flow_session, str(source), name),
        workspace.inventory("test", name),
    )


def create_load_feed(workspace, loads, consumer="test"):
    return LoadFeed(
        workspace.deliveries(consumer), create_source_table(workspace, loads)
    )


def make_crashing_sink(batch_number, sink):
    """Wrap ``sink`` so that it raises ``SimulatedCrash`` after writing batch ``batch_number``."""

    def write_then_crash(df, batch):
        sink(df, batch)
        if batch.number == batch_number:
            raise SimulatedCrash

    return write_then_crash


def add_file(
    folder: Path,
    name: str,
    ids: list[int],
    loads: list[int] | None = None,
    table: str = "numbers",
) -> Path:
    path = folder / f"{table}.parquet" / f"{name}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(
            {"id": ids} | ({"load_no": pa.array(loads, pa.int32())} if loads else {})
        ),
        path,
    )
    return path


def read_pending_deliveries(feed):
    """Return the rows of each pending delivery."""
    num_delivered = len(feed.arrived())
    return [
        rows_of(*feed.read(delivery))
        for delivery in feed.deliveries()
        if delivery.number >= num_delivered
    ]


def test_processes_one_batch_per_load_in_numeric_order_across_a_crash(workspace):
    seen = []

    def record_batch(df, batch):
        seen.append((batch.number, *rows_of(df.groupBy("load_no").count())))

    feed = create_load_feed(workspace, [10, -1, 0, 9])
    with pytest.raises(SimulatedCrash):
        Flow(
            workspace.progress("test"), feed, make_crashing_sink(1, record_batch)
        ).follow()
    feed = create_load_feed(workspace, [10, -1, 0, 9, 11])
    Flow(workspace.progress("test"), feed, record_batch).follow()
    assert seen == [
        (0, (-1, 4)),
        (1, (0, 4)),
        (1, (0, 4)),
        (2, (9, 4)),
        (3, (10, 4)),
        (4, (11, 4)),
    ]


def test_load_delivered_just_before_a_crash_gets_its_own_batch(workspace):
    table = workspace.append_table("numbers", "Numbers.")
    feed = create_load_feed(workspace, [1, 2, 3])
    flow = build_append_flow(workspace, "flow", feed, table)
    with pytest.raises(SimulatedCrash):
        replace(flow, sink=make_crashing_sink(0, table.append)).follow()
    feed.deliver([2])
    flow.follow()
    loads = [
        rows_of(table.read([batch]).groupBy("load_no").count())
        for batch in table.appended()
    ]
    assert loads == [[(1, 4)], [(2, 4)], [(3, 4)]]


def test_delivery_reads_only_its_own_source_files_without_copying(workspace):
    feed = create_load_feed(workspace, [1, 2])
    for delivery in feed.deliveries():
        (df,) = feed.read(delivery)
        assert {Path(file).name for file in df.inputFiles()} == {
            f"{delivery.load}-{n}.parquet" for n in (0, 2)
        }
    assert not list(Path(workspace.target).rglob("*.parquet"))


def test_mixed_load_file_is_split_once_for_all_consumers(spark, workspace, tmp_path):
    add_file(tmp_path, "mixed {100%}", [1, 2, 3], [1, 2, 1])
    add_file(tmp_path, "pure [50%]", [4], [2])
    for consumer in ("first", "second"):
        assert read_pending_deliveries(create_load_feed(workspace, [], consumer)) == [
            [(1, 1), (3, 1)],
            [(2, 2), (4, 2)],
        ]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(workspace.target).rglob("*.parquet")
        )
        == 3
    )


def test_late_files_for_partial_and_earlier_loads_become_new_deliveries(
    workspace, tmp_path
):
    add_file(tmp_path, "half", [1, 2], [2, 3])
    assert read_pending_deliveries(create_load_feed(workspace, [])) == [
        [(1, 2)],
        [(2, 3)],
    ]
    add_file(tmp_path, "rest", [3], [3])
    add_file(tmp_path, "late", [4], [1])
    assert read_pending_deliveries(create_load_feed(workspace, [])) == [
        [(4, 1)],
        [(3, 3)],
    ]
    assert read_pending_deliveries(create_load_feed(workspace, [])) == []
    assert read_pending_deliveries(create_load_feed(workspace, [], "newcomer")) == [
        [(4, 1)],
        [(1, 2)],
        [(2, 3), (3, 3)],
    ]


def test_rewritten_file_may_add_loads_but_not_modify_existing_ones(workspace, tmp_path):
    add_file(tmp_path, "all", [1, 2], [1, 2])
    read_pending_deliveries(create_load_feed(workspace, []))
    add_file(tmp_path, "all", [1, 2, 3, 4], [1, 2, 3, 4])
    assert read_pending_deliveries(create_load_feed(workspace, [])) == [
        [(3, 3)],
        [(4, 4)],
    ]
    add_file(tmp_path, "all", [1, 2, 3, 4, 5], [1, 2, 3, 4, 4])
    with pytest.raises(SourceChangedError, match="full refresh"):
        create_load_feed(workspace, [])


def test_feed_aligns_its_tables_by_load_number(workspace):
    feed = LoadFeed(
        workspace.deliveries("test"),
        create_source_table(workspace, [1, 2], "one"),
        create_source_table(workspace, [2, 3], "other"),
    )
    seen = []

    def record_batch(first_df, second_df, _):
        seen.append(
            [rows_of(df.select("load_no").distinct()) for df in (first_df, second_df)]
        )

    Flow(workspace.progress("test"), feed, record_batch).follow()
    assert seen == [[[(1,)], []], [[(2,)], [(2,)]], [[], [(3,)]]]


def test_restart_completes_partial_fan_out_write(workspace):
    feed = create_load_feed(workspace, [1, 2])
    first, second = (workspace.append_table(name, name) for name in ("first", "second"))
    flow = Flow(workspace.progress("test"), feed, fan_out(first.append, second.append))
    with pytest.raises(SimulatedCrash):
        replace(
            flow, sink=fan_out(first.append, make_crashing_sink(0, lambda *_: None))
        ).follow()
    assert (len(first.appended()), len(second.appended())) == (1, 0)
    flow.follow()
    assert rows_of(first.read()) == rows_of(second.read()) and first.read().count() == 8


def test_running_totals_recover_from_a_crash_after_write(workspace):
    feed = create_load_feed(workspace, [1, 2, 3])
    table = workspace.append_table("numbers", "Numbers.")
    silver_flow = build_append_flow(workspace, "flow", feed, table)
    totals = RunningTotals(
        workspace,
        "counts",
        "Counts.",
        table,
        ["id"],
        lambda df: df.groupBy("id").count(),
        True,
    )
    with pytest.raises(SimulatedCrash):
        for _ in feed.deliveries():
            silver_flow.run()
            replace(totals.flow, sink=make_crashing_sink(1, totals.flow.sink)).run()
    for _ in feed.deliveries():
        silver_flow.run()
        totals.flow.run()
    assert rows_of(totals.table.read()) == [(row_id, 3) for row_id in range(4)]


def test_run_ingests_new_files_of_any_age_in_bounded_batches(
    spark, workspace, tmp_path
):
    add_file(tmp_path, "a", [1, 2])
    add_file(tmp_path, "b", [3])
    stream = stream_table(
        fork_session(spark, {MAX_BATCH_BYTES: "1"}), str(tmp_path), "numbers"
    )
    table = workspace.append_table("numbers", "Numbers.")
    flow = build_append_flow(workspace, "flow", stream, table, "Copies numbers.")
    flow.run()
    os.utime(add_file(tmp_path, "written_years_ago", [4]), (10**9, 10**9))
    flow.run()
    assert (
        rows_of(table.read()) == [(1,), (2,), (3,), (4,)] and len(table.appended()) == 3
    )
    assert table.definition()["flow.flow"] == "Copies numbers."


def test_partitioned_source_keeps_its_partition_column(spark, workspace, tmp_path):
    spark.range(2).selectExpr("id", "7 AS load_no").write.parquet(
        f"{tmp_path}/numbers.parquet", partitionBy="load_no"
    )
    table = workspace.append_table("numbers", "Numbers.")
    build_append_flow(
        workspace, "flow", stream_table(spark, str(tmp_path), "numbers"), table
    ).run()
    assert (
        [rows_of(table.read())]
        == read_pending_deliveries(create_load_feed(workspace, []))
        == [[(0, 7), (1, 7)]]
    )


def test_new_source_column_is_added_to_target_schema(spark, workspace, tmp_path):
    table = workspace.append_table("numbers", "Numbers.")
    for query in ("SELECT 1 AS id", "SELECT 2 AS id, 'new' AS label"):
        spark.sql(query).write.parquet(f"{tmp_path}/numbers.parquet", mode="append")
        build_append_flow(
            workspace, "flow", stream_table(spark, str(tmp_path), "numbers"), table
        ).run()
    assert rows_of(table.read()) == [(1, None), (2, "new")]


def test_running_flow_ingests_new_files(spark, workspace, tmp_path):
    add_file(tmp_path, "a", [1])
    table = workspace.append_table("numbers", "Numbers.")
    query = build_append_flow(
        workspace, "flow", stream_table(spark, str(tmp_path), "numbers"), table
    ).start("1 second")
    try:
        query.processAllAvailable()
        add_file(tmp_path, ".unfinished", [2]).rename(
            tmp_path / "numbers.parquet" / "b.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(table.read()) == [(1,), (2,)]


def test_catalog_tables_can_be_used_as_sources(spark, workspace):
    spark.sql("CREATE DATABASE shop")
    spark.range(3).write.saveAsTable("shop.numbers")
    table = workspace.append_table("numbers", "Numbers.")
    build_append_flow(
        workspace,
        "flow",
        stream_table(workspace.flow_session, "catalog:shop", "numbers"),
        table,
    ).run()
    assert (
        rows_of(table.read())
        == rows_of(read_table(spark, "catalog:spark_catalog.shop", "numbers"))
        != []
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_catalog_tables_are_delivered_one_load_at_a_time(spark, workspace, file_format):
    name = f"numbers_in_{file_format}"
    spark.range(0, 2, 1, 2).selectExpr("id", "int(id) AS load_no").write.saveAsTable(
        name, format=file_format
    )
    table = ChunkedSourceTable(
        read_table(spark, "catalog:default", name), workspace.inventory("test", name)
    )
    assert read_pending_deliveries(LoadFeed(workspace.deliveries("test"), table)) == [
        [(0, 0)],
        [(1, 1)],
    ]


def test_temp_view_keeps_comment_stays_streaming_and_is_session_scoped(
    spark, workspace, tmp_path
):
    add_file(tmp_path, "a", [1])
    view = register_temp_view(
        "private_numbers",
        stream_table(workspace.flow_session, str(tmp_path), "numbers"),
        "It's mine.",
    )
    assert view.isStreaming and not workspace.tables()
    assert get_view_comments(workspace.flow_session) == {
        "private_numbers": "It's mine."
    }
    assert not spark.catalog.tableExists("private_numbers")
