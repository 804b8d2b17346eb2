"""Test source directories derived from the sample tables. All data quality issues are synthetic."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SOURCE_FILES = (
    "store_sales",
    "store_returns",
    "catalog_sales",
    "catalog_returns",
    "web_sales",
    "web_returns",
    "item",
    "customer_dim",
    "customer_address",
    "date_dim",
    "store",
    "small_dims",
)
_UNIQUE_KEY_FILES = ("item", "date_dim")
_NON_NULLABLE_COLUMNS = ("load_date", "dim_name")


def read_sample(source_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{source_dir}/{name}.parquet")


def write_transformed_sources(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Apply ``transform`` to each source table and write the results to ``target_dir``."""
    target_dir.mkdir(exist_ok=True)
    for name in SOURCE_FILES:
        pq.write_table(
            transform(name, read_sample(source_dir, name)),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_dirty_sources(source_dir: str, target_dir: Path) -> str:
    """Copy the sources with about 5% of rows duplicated and 2% of values set to null."""
    rng = np.random.default_rng(7)

    def inject_duplicates_and_nulls(name: str, table: pa.Table) -> pa.Table:
        if name not in _UNIQUE_KEY_FILES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        row_order = rng.permutation(len(table))
        columns = {}
        for column in table.column_names:
            null_mask = rng.random(len(table)) < (
                0 if column in _NON_NULLABLE_COLUMNS else 0.02
            )
            columns[column] = table[column].take(pa.array(row_order, mask=null_mask))
        return pa.table(columns)

    return write_transformed_sources(
        source_dir, target_dir, inject_duplicates_and_nulls
    )
