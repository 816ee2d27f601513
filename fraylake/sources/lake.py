"""The bronze/silver/gold lake on a shared file system.

* bronze: row-oriented Avro, append-only, partitioned by ``ingest_date``;
* silver: Parquet, rebuilt (or merged) and partitioned by date (and faction
  for positions), in versioned tables that change all at once;
* gold: small unpartitioned Parquet marts and one JSON serving document.

Readers always pass the declared schema: an empty or missing table then still
has its columns, and no job infers types from data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraylake import schemas
from fraylake.sources.versioned import VersionedTable

# Spark's built-in Avro support, addressed by its class name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


class LakePaths:
    """Folder layout of one lake rooted at ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    @property
    def serving_document(self) -> str:
        return f"{self.root}/gold/serving_document"


def avro_append(df: DataFrame, path: str, partition_by: str = "ingest_date", rebalance: bool = True) -> None:
    """Append rows to an Avro dataset, one folder per ``partition_by`` value.
    Rows are rebalanced on the partition column first (unless the caller did),
    so each date gets a few well-sized files instead of one file per task."""
    (
        (df.hint("rebalance", partition_by) if rebalance else df)
        .write.mode("append")
        .partitionBy(partition_by)
        .format(AVRO)
        .save(path)
    )


def with_ingest_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Archived rows are dated by the UTC date of their event time."""
    from fraylake.functions.timecols import event_date

    return df.withColumn("ingest_date", event_date(ts))


def avro_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an Avro dataset with its partition column recovered (placed last)."""
    return spark.read.format(AVRO).schema(schema).load(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (partitioned) Parquet table with a declared schema; partition
    columns come back as typed columns."""
    return spark.read.schema(schema).parquet(path)


def is_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def optional_scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset that may be absent: an empty typed table when it is."""
    reader = spark.read.schema(schema)
    try:
        df = reader.format(AVRO if fmt == "avro" else fmt).load(path)
        # Listing happens at analysis; touch the schema to surface a missing path now.
        df.schema
        return df
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a lake path exists (through Hadoop's file system API)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, rebalance: bool = True) -> None:
    """Replace a whole table: no file and no partition of an earlier version
    survives (static overwrite mode). Partitioned tables are rebalanced on
    their partition columns first, unless the caller did."""
    writer = df
    if partition_by and rebalance:
        writer = df.hint("rebalance", *partition_by)
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text_document(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-column text DataFrame as a single text file."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def silver_table(spark: SparkSession, lake: LakePaths, name: str) -> VersionedTable:
    """The silver table of positions, alerts or combats. Positions also keep the
    broker coordinates of the record they come from."""
    if name == "positions":
        return VersionedTable(spark, lake.silver(name), schemas.STORED_POSITION, ["date", "faction"])
    return VersionedTable(spark, lake.silver(name), schemas.SILVER_ALERT if name == "alerts" else schemas.SILVER_COMBAT, ["date"])


def read_silver_positions(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Silver positions in their declared column order. Missing positions are
    an error: nothing downstream makes sense without them."""
    table = silver_table(spark, lake, "positions")
    if not table.exists():
        raise FileNotFoundError(f"no silver positions under {table.path}")
    return table.read().select(*schemas.columns(schemas.SILVER_POSITION))


def read_silver_events(spark: SparkSession, lake: LakePaths, name: str) -> DataFrame:
    """Silver alerts or combats, empty when the dataset is absent."""
    return silver_table(spark, lake, name).read()


def _partitioned_last(schema: T.StructType, partition_cols: list[str]) -> T.StructType:
    """The on-disk schema of a partitioned table: partition columns last."""
    data = [f for f in schema.fields if f.name not in partition_cols]
    part = [schema[c] for c in partition_cols]
    return T.StructType(data + part)


def on_disk_schema(schema: T.StructType, partition_cols: list[str]) -> T.StructType:
    return _partitioned_last(schema, partition_cols)
