"""Linked tables published together, as versions of which readers see all or nothing.

Each publication writes new folders and then a list of the folders that the version
consists of.  A table may be split by a whole-number column, such as the library.  A version that
changes one library lists that library's new folder beside the old folders of all
others, whose files are neither read nor written.  Folders of a publication that was
stopped are in no list, so the last version stays as it was.  Old versions stay readable.

One publisher at a time: two that run at once would claim the same version, and the later fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTS = "name string, columns string, split_by string, folders array<string>"


class VersionedTables:
    """The tables published under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _lists(self, version: int | None = None) -> tuple[int, dict]:
        """A version's number and its tables by name; the last version by default, 0 before the first."""
        try:
            rows = self.spark.read.schema(f"{LISTS}, version int").json(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        if version is None:
            version = rows.agg(F.max("version")).first()[0]
        return version, {row["name"]: row for row in rows.filter(F.col("version") == version).collect()}

    def folders(self, name: str, version: int | None = None) -> list[str]:
        """The folders that hold a table's rows in a version."""
        return sorted(self._lists(version)[1][name]["folders"])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of a version, the last one by default."""
        found = self._lists(version)[1][name]
        schema, base = StructType.fromJson(json.loads(found["columns"])), f"{self.root}/tables/{name}"
        if not found["folders"]:
            return self.spark.createDataFrame([], schema)
        paths = [f"{base}/{folder}" for folder in found["folders"]]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(schema.names)

    def _write(self, name: str, rows: DataFrame, split_by: str | None) -> list[str]:
        """Write rows to new folders of a table and name those."""
        written, base = uuid.uuid4().hex, f"{self.root}/tables/{name}"
        levels = [level for level in (split_by, "written") if level]
        marked = rows.withColumn("written", F.lit(written))
        marked.write.mode("append").partitionBy(*levels).parquet(base)
        made = self.spark.read.schema(marked.schema).parquet(base).filter(F.col("written") == written).select(*levels).distinct()
        return ["/".join(f"{level}={row[level]}" for level in levels) for row in made.collect()]

    def publish(
        self, tables: Mapping[str, DataFrame], split_by: Mapping[str, str] | None = None, only: Mapping[str, Sequence[int]] | None = None
    ) -> int:
        """Publish ``tables`` as the next version and return its number; tables not named stay.

        ``split_by`` names the column by which a table is split.  ``only`` names the values of it
        that change: the given rows replace the rows with those values, and no others.
        """
        version, lists = self._lists()
        for name, rows in tables.items():
            column, changed = (split_by or {}).get(name), (only or {}).get(name)
            columns, kept = rows.schema.json(), []
            if changed is not None:
                before = lists[name]
                column = before["split_by"]
                if StructType.fromJson(json.loads(before["columns"])).simpleString() != rows.schema.simpleString():
                    raise ValueError(f"{name}: the columns differ from those published before")
                columns = before["columns"]
                replaced = {f"{column}={value}" for value in changed}
                kept = [folder for folder in before["folders"] if folder.split("/")[0] not in replaced]
                rows = rows.filter(F.col(column).isin(*changed))
            lists[name] = (name, columns, column, kept + self._write(name, rows, column))
        listed = self.spark.createDataFrame([tuple(row)[:4] for row in lists.values()], LISTS)
        listed.coalesce(1).write.mode("errorifexists").json(f"{self.root}/versions/version={version + 1}")
        return version + 1
