"""Synthetic source tables of configurable size for tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from tests import odd_tables


def write_loads(output_dir: Path, loads: int, **rows_per_load: int) -> str:
    """Write one Parquet file per named table. Hot key 1 has a third of the rows; other keys have one row per load."""
    schemas = {
        name: table.schema for name, table in odd_tables.build_source_tables().items()
    }
    tables = {
        name: pa.Table.from_pylist(
            [
                _build_row(*divmod(row_id, size), row_id)
                for row_id in range(loads * size)
            ],
            schemas[name],
        )
        for name, size in rows_per_load.items()
    }
    return odd_tables.write(tables, output_dir)


def _build_row(load_no: int, index_in_load: int, row_id: int) -> dict:
    # Scramble the sequence numbers to produce late-arriving changes and some ties.
    sequence = row_id * 7919 % 3001
    timestamp = datetime(2024, 1, 1) + timedelta(minutes=sequence)
    row = dict.fromkeys(
        ("product_id", "customer_id", "vendor_id"),
        index_in_load + 1 if index_in_load % 3 else 1,
    )
    row |= dict.fromkeys(("change_id", "sale_id"), row_id) | dict.fromkeys(
        ("updated_at", "corrected_at"), timestamp
    )
    row |= dict.fromkeys(("price", "revenue"), Decimal(row_id % 200))
    return row | {
        "load_no": load_no,
        "version_no": sequence,
        "date": f"{timestamp:%m-%d-%Y}",
        "op": _cdc_operation(row_id),
    }


def _cdc_operation(row_id: int) -> str:
    return "UPDATE" if row_id % 7 else "DELETE"
