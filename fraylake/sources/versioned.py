"""Partitioned Parquet tables whose partitions change all at once.

Every date has two slots, folders of which one is current. New rows are written
to the other slot of each date they replace, in one job; then a small pointer
file is written that names the current folders. A write that is interrupted
before that changes nothing for readers, and the next one starts from what the
pointer names, whatever the interrupted one left. So rebuilds and merges can
fail, be repeated and follow each other in any order.

The pointer itself is written to two files in turn, each with a version number;
an incomplete one is ignored. Old data is overwritten by the next write to its
slot, so nothing has to be cleaned up. A table has one writer at a time.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraylake.session import file_system, observed

_NO_TABLE = {"version": 0, "dates": {}}


class ConcurrentWrite(RuntimeError):
    """Another writer changed the table during a write."""


class VersionedTable:
    """A table at ``path``, partitioned by ``date`` and perhaps further columns.

    ``schema`` has all columns, partition columns included. A plain Parquet table
    found at ``path`` is read as it is, and replaced as a whole by the first write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]):
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, partition_by

    # -- the pointer ---------------------------------------------------------

    def _pointer_path(self, version: int) -> str:
        return f"{self.path}/_current/{version % 2}.json"

    def _pointer(self) -> dict:
        found = [_NO_TABLE]
        for i in (0, 1):
            fs, p = file_system(self.spark, self._pointer_path(i))
            if fs.exists(p):
                stream = fs.open(p)
                try:
                    text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                finally:
                    stream.close()
                try:
                    found.append(json.loads(text))
                except json.JSONDecodeError:
                    pass  # cut short by an interruption; the other file is complete
        return max(found, key=lambda p: p["version"])

    def _point(self, base: dict, dates: dict) -> None:
        """Make ``dates`` the current folders. The closing brace comes last, so half a file is never taken for one."""
        if self._pointer()["version"] != base["version"]:
            raise ConcurrentWrite(f"{self.path} changed while it was written")
        version = base["version"] + 1
        fs, p = file_system(self.spark, self._pointer_path(version))
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps({"version": version, "dates": dates}), "utf-8"))
        finally:
            out.close()

    # -- reading -------------------------------------------------------------

    def is_plain(self) -> bool:
        """Whether the folder holds a Parquet table that no versioned write has replaced yet."""
        fs, p = file_system(self.spark, self.path)
        return not self._pointer()["version"] and fs.exists(p) and any(
            s.getPath().getName().startswith("date=") for s in fs.listStatus(p)
        )

    def exists(self) -> bool:
        return bool(self._pointer()["version"]) or self.is_plain()

    def _disk_schema(self) -> T.StructType:
        """Partition columns come last in what Spark reads."""
        fields = [f for f in self.schema if f.name not in self.partition_by]
        return T.StructType(fields + [self.schema[c] for c in self.partition_by])

    def read(self, dates: list | None = None) -> DataFrame:
        """The current rows, of all dates or of the given ones; without a table, none."""
        reader = self.spark.read.schema(self._disk_schema()).option("basePath", self.path)
        if self.is_plain():
            rows = reader.parquet(self.path)
            if dates is not None:
                rows = rows.where(F.coalesce(F.col("date").isin([d for d in dates if d]), F.lit(None in dates)))
            return rows.select(*self.schema.names)
        current = self._pointer()["dates"]
        wanted = current if dates is None else {self._folder("date", d) for d in dates} & current.keys()
        folders = [f"{self.path}/{folder}" for d in sorted(wanted) for folder in current[d]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return reader.parquet(*folders).select(*self.schema.names)

    # -- writing -------------------------------------------------------------

    def _folder(self, column: str, value) -> str:
        text = value.isoformat() if isinstance(value, datetime.date) else value
        return self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(column, text)

    def replace(self, rows: DataFrame, dates: list | None = None) -> int:
        """Replace the whole table, or the given dates, by ``rows``; returns their number.

        With ``dates``, all rows must have one of them. A date without rows is
        emptied. ``rows`` may be read from this very table.
        """
        base = self._pointer()
        in_first = [d for d, folders in base["dates"].items() if folders and folders[0].startswith("slot=0/")]
        date_folder = F.concat(F.lit("date="), F.coalesce(F.col("date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        slot = date_folder.isin(in_first).cast("int") if in_first else F.lit(0)
        obs = Observation("versioned_write")
        # Counted in the write stage, after the shuffle, so a task that runs again counts once.
        written = rows.select(*self.schema.names, slot.alias("slot")).hint("rebalance", *self.partition_by).observe(
            obs, F.count(F.lit(1)).alias("n_rows"), F.collect_set(F.struct("slot", *self.partition_by)).alias("folders")
        )
        (
            written.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot", *self.partition_by)
            .parquet(self.path)
        )
        got = observed(obs)
        replaced = base["dates"].keys() if dates is None else {self._folder("date", d) for d in dates}
        current = {d: folders for d, folders in base["dates"].items() if d not in replaced}
        for leaf in got["folders"]:
            parts = [self._folder(c, leaf[c]) for c in self.partition_by]
            current.setdefault(parts[0], []).append("/".join([f"slot={leaf['slot']}", *parts]))
        self._point(base, current)
        return int(got["n_rows"])
