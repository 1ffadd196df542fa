"""Access to the Parquet tables a deployment keeps its raw inputs in.

A data folder holds one ``<name>.parquet`` per table.  Reads are lazy and go through
Spark's Parquet source, so projections and filters of the jobs reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "observations",
    "series",
    "measures",
    "sectors",
    "code_lists",
    "population",
    "listing_pages",
    "remote_files",
    "manifest_entries",
    "landed_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """Several tables at once, keyed by name."""
    return {n: read_table(spark, root, n) for n in names}


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by (qualified) name."""
    return spark.table(name)
