"""Reading the raw tables of a data set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the restaurant and CRM exports.
RAW_TABLES = (
    "pos_orders",
    "order_items",
    "outlets",
    "menu_items",
    "staff",
    "guests",
    "leads",
    "lead_snapshots",
    "rate_payloads",
    "landed_files",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    base = root.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole raw table by name; columns are pruned later by the optimiser."""
    return spark.read.parquet(table_path(root, name))
