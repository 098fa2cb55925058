"""Parquet table access.

Every raw table is one Parquet file (or directory) named ``<name>.parquet``
under a base folder. Reading through ``spark.read.parquet`` keeps projection
and filter push-down into the scan, so callers should select and filter as
early as they like and let Catalyst prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
