"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table on shared storage, bucketed and sorted by digest.
Each batch of documents is reduced to one row per digest, the digests that
earlier batches brought are removed by a sort-merge anti-join, and the rest is
appended. A table of copies, however large its groups, is pre-aggregated before
it is shuffled.

What a batch costs: every bucket of the index is read once (its digests only)
and sorted within its task, since appended files end the order across a bucket,
but it is never shuffled. Few large batches are therefore cheaper than many
small ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylake.llm.text import text_digest, whole_text, with_row


class DigestIndex:
    """The texts seen so far.

    ``path`` is a folder on storage that the whole cluster shares; an index
    found there is continued. ``buckets`` is fixed when the index is created:
    choose it so that a bucket of the final index fits a task comfortably. The
    session's catalog holds the table until ``forget`` is called.

    A batch has a name. Adding the same batch again, after a job was lost half
    way, changes nothing and gives the same answer.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table}"
            " (digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def forget(self) -> None:
        """Remove the table from the session's catalog. Its files stay, and what
        ``mark`` returned can still be read."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def add(self, docs: DataFrame, batch: str) -> None:
        """Append the digests of ``docs`` that no batch has brought yet."""
        groups = (
            docs.select(text_digest(whole_text()).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"))
            .groupBy("digest")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        )
        fresh = groups.repartition(self.buckets, "digest").join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        fresh.withColumn("batch", F.lit(batch)).write.insertInto(self.table)

    def mark(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add a batch and tell for each of its rows which row stays.

        Returns doc_id, keep_id (the document that stands for the text: the
        largest doc_id of the batch that brought it), group_size (rows of that
        batch with this text), kept, and text_sha256. A null text equals an
        empty one. A repeated row is marked like its twin. Ids that are all
        null give a null keep_id.
        """
        self.add(docs, batch)
        digests = docs.select("doc_id", text_digest(whole_text()).alias("digest"))
        # Read as plain files, so that both sides are shuffled: Spark can then split
        # the rows of a text that much of the corpus shares, which it can't in a bucket.
        index = self.spark.read.schema(self.rows().schema).parquet(self.path)
        return digests.join(index, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add a batch and return its documents with new texts, all columns
        unchanged: one row per text, also where a row with the same id repeats."""
        self.add(docs, batch)
        # The id is part of the key, so the rows of a large group of copies are
        # spread out; as a struct, a null id equals a null id.
        stays = self.rows().where(F.col("batch") == batch).select("digest", F.struct(F.col("keep_id").alias("id")).alias("key"))
        rows = with_row(docs, digest=text_digest(whole_text()), key=F.struct(F.col("doc_id").cast("long").alias("id")))
        return rows.join(stays, ["digest", "key"], "left_semi").dropDuplicates(["digest", "key"]).select("row.*")
