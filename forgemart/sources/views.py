"""Load the seven analyst-facing tables and register them as SQL temp views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from forgemart.schemas import MANIFEST, RAW_EVENTS, STAR_TABLES, Table
from forgemart.sources.warehouse import Warehouse


def warehouse_tables(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Read the raw table, the manifest and the star schema from a single snapshot."""
    snapshot = warehouse.snapshot()
    return {
        table: snapshot.read(table) for table in (MANIFEST, RAW_EVENTS, *STAR_TABLES)
    }


def register_views(tables: Mapping[Table, DataFrame]) -> None:
    """Register each table as a temp view, dropping its storage-only partition column."""
    for table, df in tables.items():
        view_df = df.drop(table.partition_by) if table.partition_by else df
        view_df.createOrReplaceTempView(table.name)
