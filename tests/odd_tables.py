"""Small edge-case source tables with nulls, ties, duplicates, extreme values and hot keys.

All people, addresses and log lines are synthetic test data. Malformed values are intentional.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")
ColumnChoices = Mapping[str, tuple[pa.DataType, Sequence[object]]]

# 02:30 on this date does not exist in Los Angeles because of the daylight saving time transition.
DST_GAP = datetime(2024, 3, 10, 2, 30)
MICRO = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)
TIMES_NEAR_DST_GAP = [
    DST_GAP,
    DST_GAP + MICRO,
    DST_GAP + HALF_HOUR,
    DST_GAP + 2 * HALF_HOUR + MICRO,
    DST_GAP - DAY,
    DST_GAP - DAY - MICRO,
]
TIMES = [
    None,
    *TIMES_NEAR_DST_GAP,
    *(DST_GAP + days * DAY for days in (-160, -40, -9, 3, 20)),
    datetime(2024, 1, 1),
]
SEQUENCES = [*TIMES, datetime(1, 1, 1), datetime(1582, 10, 10)]

IDS = [1, 1, 1, 1, 2, 3, 4, 0, -7, 2**63 - 1, -(2**63), None]
AMOUNTS = [
    None,
    *map(
        Decimal, "0 -12.50 0.01 0.05 19.99 99.99 100 250.10 9999999999999999.99".split()
    ),
]
VALID_DATES = [
    "01-15-2024",
    "01-16-2024",
    "01-21-2024",
    "01-22-2024",
    "02-29-2024",
    "10-10-1582",
    "12-31-9999",
]
INVALID_DATES = [
    None,
    "",
    "2024-01-15",
    "1-5-2024",
    "02-29-2023",
    " 01-15-2024",
    "01-15-2024\n",
    "٠١-١٥-٢٠٢٤",
]
DATES = [*VALID_DATES, *VALID_DATES, *INVALID_DATES]
TEXTS = [None, "", "plain", 'quote " and\nbreak', "Größe \U0001f6d2", "x" * 3000]
OPS = ["INSERT", "UPDATE", "UPDATE", "DELETE", "delete", None]

SALE_CHOICES: ColumnChoices = {
    "date": (pa.string(), DATES),
    "sold_at": (TIME, TIMES),
    "store_id": (pa.int64(), IDS),
    "product_id": (pa.int64(), IDS),
    "customer_id": (pa.int64(), IDS),
    "quantity": (pa.int32(), [None, 0, -2, 1, 1, 2, 3, 2**31 - 1]),
    "revenue": (MONEY, AMOUNTS),
    "note": (pa.string(), TEXTS),
}
CORRECTION_CHOICES: ColumnChoices = {
    "sale_id": (pa.int64(), [None, 1, 1, 1, 1, 10**6, *range(2, 60)]),
    "op": (pa.string(), OPS),
    "date": (pa.string(), DATES),
    "revenue": (MONEY, AMOUNTS),
    "corrected_at": (TIME, SEQUENCES),
}
PRODUCT_CHOICES: ColumnChoices = {
    "product_id": (pa.int64(), [*IDS, *IDS, *range(10, 25)]),
    "product_name": (pa.string(), TEXTS),
    "category": (pa.string(), [None, "food", "Food", "food ", "tools"]),
    "status": (pa.string(), [None, "active", "active", "ACTIVE"]),
    "price": (MONEY, [None, Decimal("4.00"), Decimal("4.00"), AMOUNTS[-1]]),
    "replaced_by": (pa.int64(), [None, None, None, None, 1, 999, *range(10, 25)]),
    "op": (pa.string(), OPS),
    "updated_at": (TIME, SEQUENCES),
}
EMAILS = [
    "",
    "ann@example.org",
    "ANN@Example.org\n",
    "ann@example.org\r\n",
    " bo@example.org",
    "..@-.aa",
    "é@É.org",
]
CUSTOMER_CHOICES: ColumnChoices = {
    "customer_id": (pa.int64(), [*IDS * 4, *range(10, 110)]),
    "full_name": (pa.string(), TEXTS),
    "email": (
        pa.string(),
        [*[None] * 8, *EMAILS, "a@b@Example.org", "no address", "ends@"],
    ),
    "phone": (
        pa.string(),
        [
            *[None] * 30,
            "555-0100",
            "(555) 0100",
            "555 010",
            "٥٥٥٠١٠٠",
            "555-0101",
            "555-0102",
        ],
    ),
    "segment": (pa.string(), [None, "plus", "Plus"]),
    "op": (pa.string(), OPS),
    "version_no": (
        pa.int64(),
        [None, -(2**63), -1, 0, 1, 2, 2**53, 2**53 + 1, 2**63 - 1],
    ),
}
STOCK_CHOICES: ColumnChoices = {
    "store_id": (pa.int64(), IDS),
    "product_id": (pa.int64(), IDS),
    "on_hand": (pa.int32(), [None, -3, 0, 5, 40, 2**31 - 1]),
    "op": (pa.string(), OPS),
    "updated_at": (TIME, SEQUENCES),
}
VENDOR_CHOICES: ColumnChoices = {
    "vendor_id": (pa.int64(), IDS),
    "vendor_name": (pa.string(), TEXTS),
    "terms": (pa.string(), [None, "net_30", "NET_30"]),
    "updated_at": (TIME, SEQUENCES),
    "fax": (pa.string(), [None, "555-0100"]),
    "lead_days": (pa.int32(), [None, 0, 2**31 - 1]),
    "credit_limit": (MONEY, AMOUNTS),
    "certified": (pa.bool_(), [None]),
}
NUMERIC_STRINGS = [
    "4",
    " -0.5 ",
    "-999",
    "999999999.999",
    "007.10",
    "4,5",
    "4 C",
    "1e3",
    "NaN",
    "4\n",
    "1.2345",
    "",
    None,
]
READING_CHOICES: ColumnChoices = {
    "sensor_id": (pa.int64(), IDS),
    "store_id": (pa.int64(), IDS),
    "metric": (pa.string(), [None, "  ", "battery", " Battery ", "battery\t", "İÉ"]),
    "reading": (pa.string(), NUMERIC_STRINGS),
    "read_at": (TIME, [*SEQUENCES, datetime(1969, 12, 31, 23, 59, 59, 999999)]),
}

MALFORMED_LINES = [
    None,
    "",
    "  ",
    "\t",
    "\r\n",
    "null",
    "[]",
    "{}",
    '"text"',
    '{"id": 1',
    '{"id": 1} {}',
    '{"id":\n2}',
]
MISSING = object()
TIMESTAMP_STRINGS = [
    timestamp.isoformat(timespec="microseconds") for timestamp in TIMES_NEAR_DST_GAP
]
EVENT_FIELDS = {
    "id": [*range(8), 2**63 - 1, 2**63, 1.0, "1", None, MISSING],
    "ts": [
        *TIMESTAMP_STRINGS * 3,
        "2024-03-10T02:30:00",
        "2024-02-30T00:00:00.000000",
        5,
        MISSING,
    ],
    "visitor": ["v1", "v1", "v1", "V1", 'é "quoted"\n', "", 7, MISSING],
    "action": ["view", "view", "view", "checkout", "View", ["view"], MISSING],
    "customer_id": [1, 1, 1, 1, 2, "1", None, MISSING],
    "product_id": [1, 1, 1, 1, -7, 1.5, True, MISSING],
    "url": ["/p/1", " /padded ", MISSING],
    "ID": [3, *[MISSING] * 9],
}
EVOLVED_FIELD_VALUES = {
    "status": ["200", 200, MISSING],
    "device": [{}, {"kind": "phone", "width": 390}, None, MISSING],
    "dotted.name `quoted`": [[], [1, 2.5], MISSING],
}


def build_source_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Build all source tables. Load numbers have gaps, can be negative and differ between tables."""
    rng = random.Random(seed)
    south_choices = {
        "channel": (pa.string(), [None, "web", " App"]),
        **dict(reversed(SALE_CHOICES.items())),
    }
    return {
        "sales_raw": _generate_loads(
            rng, "sale_id", SALE_CHOICES, {-2: 90, 0: 70, 3: 0, 11: 90}
        ),
        "sales_north": _generate_loads(rng, "sale_id", SALE_CHOICES, {0: 30, 3: 30}),
        "sales_south": _generate_loads(rng, "sale_id", south_choices, {-2: 30, 3: 30}),
        "sale_corrections": _generate_loads(
            rng, "change_id", CORRECTION_CHOICES, {-5: 15, 0: 40, 12: 40}
        ),
        "products_raw": _generate_loads(
            rng, "change_id", PRODUCT_CHOICES, {-3: 0, 0: 70, 3: 70, 11: 70}
        ),
        "customers_raw": _generate_loads(
            rng, "change_id", CUSTOMER_CHOICES, {0: 70, 3: 0, 4: 70}
        ),
        "stock_raw": _generate_loads(rng, "change_id", STOCK_CHOICES, {0: 90, 3: 90}),
        "sensor_readings": _generate_loads(
            rng, "reading_id", READING_CHOICES, {0: 0, 1: 200, 10: 200}
        ),
        "web_landing": _generate_web_log(rng),
        "stores": _build_stores(),
        "promotions": _generate_promotions(rng),
        "vendors_raw": _generate_loads(
            rng, "change_id", VENDOR_CHOICES, {-1: 0, 0: 30, 2: 0, 5: 30}
        ),
        "shipment_landing": _generate_web_log(rng),
    }


def write(tables: Mapping[str, pa.Table], output_dir: Path) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_loads(
    rng: random.Random,
    id_column: str,
    columns: ColumnChoices,
    load_sizes: Mapping[int, int],
) -> pa.Table:
    """Generate loads of the given sizes, duplicating ID 1 to a third of the rows. Size 0 gives one row of nulls."""
    rows = []
    for load_no, size in load_sizes.items():
        if not size:
            rows.append({id_column: 10**7, "load_no": load_no})
            continue
        load_rows = [
            {id_column: row_id, "load_no": load_no}
            | {name: rng.choice(values) for name, (_, values) in columns.items()}
            for row_id in [1, *rng.sample(range(2, 3 * size), size - 1)]
        ]
        rows += [*load_rows, *rng.sample(load_rows, 3), *[load_rows[0]] * (size // 2)]
    rng.shuffle(rows)
    fields = [
        (id_column, pa.int64()),
        ("load_no", pa.int32()),
        *((name, dtype) for name, (dtype, _) in columns.items()),
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _generate_web_log(rng: random.Random) -> pa.Table:
    def generate_events(
        count: int, fields: Mapping[str, Sequence[object]]
    ) -> list[str]:
        events = (
            {name: rng.choice(values) for name, values in fields.items()}
            for _ in range(count)
        )
        return [
            json.dumps(
                {name: value for name, value in event.items() if value is not MISSING}
            )
            for event in events
        ]

    initial_events = generate_events(60, EVENT_FIELDS | {"status": [200, 404]})
    loads = {
        -4: ["\ufeff{}", "not json"],
        0: [*initial_events, *MALFORMED_LINES, *[initial_events[0]] * 30],
        3: [
            *generate_events(40, EVENT_FIELDS | {"consent": [True, None]}),
            *initial_events[:9],
        ],
        12: [
            *generate_events(60, EVENT_FIELDS | EVOLVED_FIELD_VALUES),
            *MALFORMED_LINES,
        ],
    }
    lines = [
        (load_no, payload)
        for load_no, payloads in loads.items()
        for payload in payloads
    ]
    return pa.table(
        {
            "line_id": pa.array(range(len(lines)), pa.int64()),
            "load_no": pa.array([load_no for load_no, _ in lines], pa.int32()),
            "file_name": [f"web-{load_no}.json" for load_no, _ in lines],
            "payload": [payload for _, payload in lines],
        }
    )


def _build_stores() -> pa.Table:
    return pa.table(
        {
            "store_id": [1, 2, 3, 0, -7, 2**63 - 1],
            "store_name": ["Main", "Main", None, "", "Corner", "Far"],
            "city": ["Alpha", None, "Beta", "Beta", "Gamma", "Omega"],
            "territory": ["north", "south", None, "north", "south", "north"],
            "division": [
                "region_a",
                "Region_A",
                None,
                "region_b",
                "region_d",
                "unassigned",
            ],
        }
    )


def _generate_promotions(rng: random.Random) -> pa.Table:
    days = [
        None,
        date(1, 1, 1),
        date(2024, 1, 15),
        date(2024, 1, 21),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ]
    columns: ColumnChoices = {
        "promo_name": (pa.string(), TEXTS),
        "first_day": (pa.date32(), days),
        "last_day": (pa.date32(), days),
        "min_revenue": (MONEY, AMOUNTS),
        "max_revenue": (MONEY, AMOUNTS),
    }
    arrays = {
        name: pa.array(rng.choices(values, k=24), dtype)
        for name, (dtype, values) in columns.items()
    }
    return pa.table({"promo_id": pa.array(range(24), pa.int64()), **arrays})
