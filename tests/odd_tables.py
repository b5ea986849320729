"""Generate edge-case copies of the sample tables with shuffled rows, nulls and data skew."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Non-nullable columns per table. The first is the unique key, unless the table is keyless.
NON_NULL_COLUMNS = {
    "credit_accounts": ["account_id"],
    "credit_sheet_rows": ["row_id", "sheet_name", "cells"],
    "device_lines": ["line_id", "file_name", "line"],
    "device_readings": [],
    "diamonds": ["diamond_id"],
    "digit_images": ["image_id"],
    "flowers": ["flower_id"],
    "insurance_claims": ["claim_id"],
    "load_export_lines": ["line_id", "file_name", "line"],
    "load_readings": ["meter_id", "client", "ts"],
    "used_cars": ["listing_id"],
}
KEYLESS_TABLES = ("device_readings", "load_readings")
NULL_FRACTION = 0.01


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(11)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = _inject_nulls(
            pq.read_table(f"{source_dir}/{name}.parquet"), non_null_cols, rng
        )
        table = _inject_skew(
            table, None if name in KEYLESS_TABLES else non_null_cols[0]
        )
        pq.write_table(
            table.take(rng.permutation(len(table))), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _inject_nulls(
    table: pa.Table, non_null_cols: list[str], rng: np.random.Generator
) -> pa.Table:
    columns = [
        (
            column
            if name in non_null_cols
            else pc.if_else(rng.random(len(table)) < NULL_FRACTION, None, column)
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    ]
    return pa.table(columns, table.column_names)


def _inject_skew(table: pa.Table, key_col: str | None) -> pa.Table:
    """Append duplicates of one null-free row so that they make up a third of the result.

    If ``key_col`` is given, each duplicate gets a new unique key.
    """
    complete_rows = table.drop_null()
    duplicates = complete_rows.take(
        np.full(len(table) // 2, len(complete_rows) * 3 // 4)
    )
    if key_col:
        new_keys = (
            pc.max(table[key_col]).as_py() + (1 << 33) + np.arange(len(duplicates))
        )
        duplicates = duplicates.set_column(
            table.column_names.index(key_col), key_col, [new_keys]
        )
    return pa.concat_tables([table, duplicates])
