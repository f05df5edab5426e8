"""Named Parquet snapshots of the legacy exports and the shared system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a migration run reads, by name.
TABLES = (
    "marc_records",
    "bibs",
    "metarecords",
    "metarecord_sources",
    "merges",
    "holdings_lines",
    "copies",
    "circulations",
    "export_lines",
    "location_map",
    "profile_map",
    "profiles",
    "circ_modifiers",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the snapshot ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazily opened snapshots of one folder, read once per name.

    ``tables["bibs"]`` returns the same DataFrame every time, so a job that
    uses a table in several branches scans one logical relation and Spark
    can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
