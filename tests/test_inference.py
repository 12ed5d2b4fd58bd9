"""Tests for schema inference and evolution on JSON lines. All input lines are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from millrace.operators import inference
from millrace.operators.inference import MAX_DEPTH, MAX_FIELDS, MAX_PATHS
from millrace.plans.landing.evolving import (
    landing_inferred_table,
    landing_schema_evolution,
    refresh_mode_on_schema_change,
    shipment_inferred_table,
)
from millrace.sources.landing import stream_lines
from millrace.streaming.appends import build_schema_inference_flow
from tests.comparing import connect_duckdb, create_df, rows_of


def ingest_loads(workspace, *loads):
    """Ingest each load of JSON lines, then read the table back through a fresh handle."""
    table = workspace.inferred_table("documents", "Documents.")
    for load_no, lines in enumerate(loads):
        df = create_df(
            workspace.flow_session,
            [(load_no, line) for line in lines],
            "load_no int, line string",
        )
        table.add(df.coalesce(1), "line", load_no)
    return workspace.tables()["documents"].read().orderBy("load_no")


def create_web_log_source(spark, tmp_path, *loads):
    """Write the loads of JSON lines to ``web_landing`` and return the source path."""
    rows = [(load_no, line) for load_no, load in enumerate(loads) for line in load]
    create_df(spark, rows, "load_no int, payload string").write.parquet(
        f"{tmp_path}/web_landing.parquet"
    )
    return str(tmp_path)


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(member)
            for name, member in value.items()
            if member is not None
        }
    return (
        [drop_nulls(element) for element in value] if isinstance(value, list) else value
    )


def collect_documents(df):
    return [
        drop_nulls(row.asDict(recursive=True)) for row in df.drop("load_no").collect()
    ]


def agree(stored, landed):
    """Return whether the stored value represents the landed JSON value without loss."""
    if isinstance(stored, str) and not isinstance(landed, str):
        return json.loads(stored, parse_float=Decimal) == landed
    if isinstance(stored, dict):
        return landed.keys() <= stored.keys() and all(
            agree(stored[name], landed.get(name)) for name in stored
        )
    if isinstance(stored, list):
        return len(stored) == len(landed) and all(map(agree, stored, landed))
    return (Decimal(repr(stored)) if isinstance(stored, float) else stored) == landed


TYPE_WIDENING_CASES = [
    ("null", "1", "bigint"),
    ("1", "1.25", "decimal(21,2)"),
    ("1.5", "1e3", "double"),
    ("9007199254740993", "1e3", "string"),
    ("1", "12345." + "1" * 25, "string"),
    ("1", "true", "string"),
    ("[]", '[{"a": 1}]', "array<struct<a:bigint>>"),
    ('{"a": 1}', '{"a": 1e0, "b": ""}', "struct<a:double,b:string>"),
    ('{"a": 1}', '{"A": 1}', "map<string,bigint>"),
    ('{"a": 1}', "[1]", "string"),
]


@pytest.mark.parametrize("loads", [[[0], [1]], [[1], [0]], [[0, 1]]])
def test_type_widening_is_order_independent(workspace, loads):
    lines = [
        "{"
        + ", ".join(
            f'"f{n}": {case[side]}' for n, case in enumerate(TYPE_WIDENING_CASES)
        )
        + "}"
        for side in (0, 1)
    ]
    df = ingest_loads(
        workspace, *([lines[side] for side in load] for load in loads)
    ).drop("load_no")
    assert dict(df.dtypes) == {
        f"f{n}": expected for n, (*_, expected) in enumerate(TYPE_WIDENING_CASES)
    }
    assert (
        sum(value is not None for row in df.collect() for value in row)
        == 2 * len(TYPE_WIDENING_CASES) - 1
    )


def test_type_widening_preserves_nested_values(workspace):
    df = ingest_loads(
        workspace,
        ['{"n": 1, "device": {}, "trials": [], "nothing": null}', "not json"],
        [
            '{"n": 2, "device": {"kind": "phone", "size": {"w": 3}}, "trials": [{"id": 1}]}'
        ],
        [
            '{"n": 2.5, "device": {"size": {"w": 0.5}, "dark": true}, "trials": [{"arm": "b"}, null]}'
        ],
    )
    assert dict(df.dtypes) == {
        "load_no": "int",
        "n": "decimal(20,1)",
        "device": "struct<kind:string,size:struct<w:decimal(20,1)>,dark:boolean>",
        "trials": "array<struct<id:bigint,arm:string>>",
    }
    assert collect_documents(df) == [
        {"n": 1, "device": {}, "trials": []},
        {"n": 2, "device": {"kind": "phone", "size": {"w": 3}}, "trials": [{"id": 1}]},
        {
            "n": Decimal("2.5"),
            "device": {"size": {"w": Decimal("0.5")}, "dark": True},
            "trials": [{"arm": "b"}, None],
        },
    ]


def test_mixed_type_field_falls_back_to_string_without_data_loss(workspace):
    df = ingest_loads(
        workspace,
        ['{"v": {"a": [1]}}'],
        ['{"v": 200}', '{"v": "ok"}', '{"v": true}', '{"v": [""]}'],
    )
    assert sorted(doc["v"] for doc in collect_documents(df)) == [
        "200",
        '[""]',
        "ok",
        "true",
        '{"a":[1]}',
    ]


def test_numeric_edge_cases_do_not_drop_rows(workspace):
    numbers = {
        "0.0": 0,
        "-0": 0,
        "0.001": Decimal("0.001"),
        "1.50": Decimal("1.5"),
        str(2**64): 2**64,
        "1e2": 100,
    }
    lines = [
        f'{{"alone_{n}": {number}, "mixed": {number}, "n": {n}}}'
        for n, number in enumerate([*numbers, "1e999"])
    ]
    stored = sorted(
        collect_documents(ingest_loads(workspace, lines)), key=lambda doc: doc["n"]
    )
    assert [doc[f"alone_{n}"] for n, doc in enumerate(stored)] == [
        *numbers.values(),
        float("inf"),
    ]
    assert [Decimal(doc["mixed"]) for doc in stored[:-1]] == list(numbers.values())


def test_type_widening_preserves_large_ids_and_null_fields(workspace):
    first_load = ['{"id": 9007199254740993, "d": {"a": null, "b": 1}}']
    df = ingest_loads(
        workspace,
        first_load,
        ['{"id": 1e3, "d": {"b": 2}}'],
        ['{"id": 9007199254740995}'],
        ['{"id": "x", "d": 7}'],
    )
    assert collect_documents(df) == [
        {"id": "9007199254740993", "d": '{"a":null,"b":1}'},
        {"id": "1000.0", "d": '{"b":2}'},
        {"id": "9007199254740995"},
        {"id": "x", "d": "7"},
    ]


def test_line_with_duplicate_keys_is_kept_by_all_three_jobs(spark, tmp_path):
    source = create_web_log_source(
        spark,
        tmp_path,
        ['{"id":"x","id":1,"d":{"a":"x","a":1}}', '{"id":2,"d":{"a":2}}'],
    )
    assert rows_of(landing_inferred_table(spark, source).select("id", "d.a")) == [
        (1, 1),
        (2, 2),
    ]
    assert rows_of(landing_schema_evolution(spark, source)) == [
        ("d", 0, 2, 0),
        ("id", 0, 2, 0),
    ]
    assert rows_of(refresh_mode_on_schema_change(spark, source)) == [
        (0, 2, 0, "full", 2, 2)
    ]


def test_nesting_beyond_max_depth_is_stored_as_string(workspace):
    def nest_in_arrays(depth, inner="1"):
        return "[" * depth + inner + "]" * depth

    expected = json.loads(
        nest_in_arrays(MAX_DEPTH, json.dumps(nest_in_arrays(200 - MAX_DEPTH)))
    )
    assert collect_documents(
        ingest_loads(workspace, [f'{{"deep": {nest_in_arrays(200)}, "id": 1}}'])
    ) == [{"deep": expected, "id": 1}]


def test_nested_field_names_allow_special_characters(workspace):
    document = {
        "outer": {
            "a b": 1,
            "OBJECT<x>": 2,
            "`": 3,
            "${spark.app.name}": 4,
            "é,;=": 5,
            "1e1": 6,
            "select": 7,
        }
    }
    assert collect_documents(ingest_loads(workspace, [json.dumps(document)])) == [
        document
    ]


def test_colliding_field_names_get_separate_columns(workspace):
    df = ingest_loads(
        workspace,
        ['{"id": 1, "a.b `c`": 2}'],
        ['{"ID": 3, "id": 4, "load_no": 5, "": 6, "error": 7}'],
    )
    assert collect_documents(df) == [
        {"id": 1, "a.b `c`": 2},
        {"ID_2": 3, "id": 4, "load_no_2": 5, "_2": 6, "error": 7},
    ]


def test_inferred_type_is_unaffected_by_another_field_with_many_schemas(workspace):
    flag_docs = [
        {"flags": {f"f{bit}": 1 for bit in range(10) if n >> bit & 1}}
        for n in range(1, 1024)
    ]
    df = ingest_loads(
        workspace, [*map(json.dumps, flag_docs), '{"n": 1}', '{"n": 2.5}']
    )
    assert dict(df.dtypes)["n"] == "decimal(20,1)"
    assert sorted(map(json.dumps, collect_documents(df.filter("n IS NULL")))) == sorted(
        map(json.dumps, flag_docs)
    )


def test_object_keyed_by_ids_is_inferred_as_map(workspace):
    carts = [
        {"cart": {"items": {f"id{n}": {"units": n}}, "owner": n}}
        for n in range(3 * MAX_PATHS)
    ]
    df = ingest_loads(workspace, map(json.dumps, carts[:2]), map(json.dumps, carts[2:]))
    assert (
        dict(df.dtypes)["cart"]
        == "struct<items:map<string,struct<units:bigint>>,owner:bigint>"
    )
    assert collect_documents(df.orderBy("cart.owner")) == carts


def test_fields_beyond_max_fields_overflow_to_other_fields_without_data_loss(workspace):
    wide_doc = {f"f{n}": n for n in range(12 * MAX_FIELDS)}
    first, second, third = collect_documents(
        ingest_loads(
            workspace, ['{"id": 1}'], [json.dumps(wide_doc)], ['{"id": 2, "new": [1]}']
        )
    )
    assert (first, third) == ({"id": 1}, {"id": 2, "other_fields": {"new": "[1]"}})
    assert {
        name: int(text) for name, text in second.pop("other_fields").items()
    } | second == wide_doc


def test_schema_evolution_report_includes_overflow_fields(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inference, "MAX_FIELDS", 1)
    report = landing_schema_evolution(
        spark,
        create_web_log_source(spark, tmp_path, ['{"a": 1}'], ['{"b": 2, "c": null}']),
    )
    assert rows_of(report) == [("a", 0, 1, 1), ("b", 1, 1, 1)]


@pytest.mark.parametrize("seed", range(2))
def test_values_round_trip_under_random_schema_drift(workspace, seed):
    rng = random.Random(seed)
    scalars = [
        "null",
        "true",
        '""',
        '"7"',
        "0",
        "-12",
        "0.5",
        "0.001",
        "1e-7",
        "2.5E3",
        str(2**63),
        "9007199254740993",
    ]

    def generate_json(path):
        # Seed by path so that each path usually keeps one type, with occasional random drift.
        path_rng = rng if rng.random() < 0.08 else random.Random(f"{seed} {path}")
        kind = path_rng.choice(
            ["object", "array", "scalar"] if len(path) < 7 else ["scalar"]
        )
        if kind == "object":
            names = rng.sample(
                ["a", "b", "c", "d.e", *["A", ""] * (rng.random() < 0.05)],
                rng.randrange(3),
            )
            return (
                "{"
                + ", ".join(
                    f'"{name}": {generate_json([*path, name])}' for name in names
                )
                + "}"
            )
        elements = (generate_json([*path, 0]) for _ in range(rng.randrange(3)))
        return (
            f"[{', '.join(elements)}]" if kind == "array" else path_rng.choice(scalars)
        )

    lines = [
        "{"
        + "".join(f'"f{n}": {generate_json([n])}, ' for n in range(30))
        + f'"line": {line_no}}}'
        for line_no in range(12)
    ]
    rows = (
        ingest_loads(workspace, lines[:1], lines[1:4], lines[4:])
        .orderBy("line")
        .collect()
    )
    for row, line in zip(rows, lines, strict=True):
        non_null = {
            name: value
            for name, value in json.loads(line, parse_float=Decimal).items()
            if value is not None
        }
        assert [
            name
            for name in non_null
            if not agree(row.asDict(recursive=True)[name], non_null[name])
        ] == []


def test_files_in_landing_folder_are_ingested_exactly_once(workspace, tmp_path):
    table = workspace.inferred_table("documents", "Documents.")
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, text in {
        "monday.json": '{"id": 1}\n\n',
        "tuesday.json": '{"id": 2, "tags": ["new"]}',
    }.items():
        (folder / name).write_text(text)
        build_schema_inference_flow(
            workspace,
            stream_lines(workspace.flow_session, str(folder), "line"),
            "line",
            table,
        ).run()
    assert rows_of(table.read()) == [(0, 1, None), (1, 2, ["new"])]


def test_inferred_web_log_round_trips_every_landed_object(spark, small_source):
    df = landing_inferred_table(spark, small_source)
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}

    def normalize(document):
        serialized = {
            name: json.dumps(value)
            for name, value in document.items()
            if not isinstance(value, str)
        }
        return json.dumps(
            document
            | {name: serialized[name] for name in string_cols & serialized.keys()},
            sort_keys=True,
        )

    payloads = connect_duckdb(small_source).sql(
        "SELECT payload FROM web_landing WHERE json_valid(payload) AND payload LIKE '{%'"
    )
    landed = [drop_nulls(json.loads(payload)) for (payload,) in payloads.fetchall()]
    assert sorted(map(normalize, collect_documents(df))) == sorted(
        map(normalize, landed)
    )
    dtypes = dict(df.dtypes)
    assert dtypes["device"].startswith("struct") and dtypes["trials"].startswith(
        "array"
    )
    assert (dtypes["consent"], dtypes["status"]) == ("boolean", "string")


def test_inferred_shipments_round_trip_every_value_exactly(spark, medium_source):
    df = shipment_inferred_table(spark, medium_source)
    stored_by_id = defaultdict(list)
    for row in df.drop("load_no").collect():
        stored_by_id[row.shipment_id].append(row.asDict(recursive=True))
    payloads = connect_duckdb(medium_source).sql(
        "SELECT payload FROM shipment_landing WHERE json_valid(payload) AND payload LIKE '{%'"
    )
    landed = [
        json.loads(payload, parse_float=Decimal) for (payload,) in payloads.fetchall()
    ]
    assert len(landed) == df.count()
    for document in landed:
        non_null = {
            name: value for name, value in document.items() if value is not None
        }
        assert any(
            agree(row, non_null) for row in stored_by_id[document.get("shipment_id")]
        ), document
