"""Session helpers: time zone, checkpoint folder and a local session builder."""

from __future__ import annotations

import atexit
import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: dates and hours of events are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def in_utc(job):
    """Run a job with UTC dates and hours, whatever zone its session has, and give
    the session its zone back. The job's first argument is a session or a DataFrame."""

    @functools.wraps(job)
    def run(first, *args, **kwargs):
        conf = (first if isinstance(first, SparkSession) else first.sparkSession).conf
        zone = conf.get("spark.sql.session.timeZone")
        conf.set("spark.sql.session.timeZone", "UTC")
        try:
            return job(first, *args, **kwargs)
        finally:
            conf.set("spark.sql.session.timeZone", zone)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the cluster's shared storage). Only a
    local session, whose driver and tasks share one disk, may leave it unset: a
    fresh local folder then stands in.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fraylake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``, whatever store holds it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    fs, p = file_system(spark, path)
    fs.mkdirs(p)
    return path


def local_session(app: str = "fraylake", cores: int | str = "*", **conf) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def observed(observation, **defaults) -> dict:
    """Metrics of an ``Observation`` after its action. A metric without a value,
    such as the largest id of no rows, takes its default."""
    return {**defaults, **{k: v for k, v in observation.get.items() if v is not None}}


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from driver threads so their jobs share
    the cluster; returns each task's result by name. The first failure is
    raised after all tasks have finished."""
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
    return {k: f.result() for k, f in futures.items()}


class Intermediates:
    """Tables that one job stores on the way to its result.

    ``store`` cuts lineage by writing a frame as Parquet under the shared
    checkpoint root and reading it back (with its schema, so an empty result
    keeps its columns). Unlike an eager ``checkpoint()``, the plan runs once,
    and readers can still prune columns. Used as a context manager, it removes
    its own tables when the job is over; ``keep_until_exit`` leaves them to the
    end of the Python process, for results that are still to be read.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.made = spark, []

    def folder(self, name: str) -> str:
        self.made.append(scratch_folder(self.spark, name))
        return self.made[-1]

    def store(self, df: DataFrame, name: str = "stage") -> DataFrame:
        path = f"{self.folder(name)}/data"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        while self.made:
            fs, p = file_system(self.spark, self.made.pop())
            fs.delete(p, True)

    def keep_until_exit(self) -> "Intermediates":
        atexit.register(self._remove_if_running)
        return self

    def _remove_if_running(self) -> None:
        if not self.spark.sparkContext._jsc or self.spark.sparkContext._jsc.sc().isStopped():
            return
        self.remove()

    def __enter__(self) -> "Intermediates":
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store one intermediate table that lasts until the Python process ends."""
    return Intermediates(df.sparkSession).keep_until_exit().store(df, name)
