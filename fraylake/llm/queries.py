"""The text operators applied to whole tables of a folder.

Each query takes (spark, folder) and returns its full result with production
parameters; tables are ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylake.llm import chats, decontaminate, lattice_lm, license_scan, mixing, pii, simhash, toxicity, url_paths
from fraylake.llm.digest_index import DigestIndex
from fraylake.session import Intermediates
from fraylake.sources.tables import read_table


def _id_hash(divisor: int):
    """Remainder of a hash of the document's id, which assigns held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the strict matches, and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"), Intermediates(spark).keep_until_exit())
    strict = F.filter("found", lambda s: s["base"])
    count = lambda i: F.size(F.filter(strict, lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.BASE_KINDS)],
        F.sha2(pii.listed(strict).cast("binary"), 256).alias("base_sha256"),
        pii.listed(F.col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontaminate.contamination(docs, benchmark, Intermediates(spark).keep_until_exit())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix of 1.5 times the corpus takes from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.fair_mix(docs).select("row.doc_id", "size", "source_size", "target", "taken", "finish_time")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, from a new digest index."""
    index = DigestIndex(spark, Intermediates(spark).keep_until_exit().folder("digest-index"))
    marked = index.mark(read_table(spark, folder, "documents"), "documents")
    index.forget()
    return marked


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated toxicity of each document; one labelled document in five is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _id_hash(5) == 0
    with Intermediates(spark) as tmp:
        model = toxicity.fit(docs.where(~held_out), read_table(spark, folder, "labels"), tmp)
    scored = model.score(docs).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    docs = read_table(spark, folder, "documents")
    return simhash.near_duplicates(docs, Intermediates(spark).keep_until_exit())


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training text, without those that a longer one contains."""
    return chats.render_conversations(read_table(spark, folder, "conversations"), Intermediates(spark).keep_until_exit())


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; one document in seven is held out from training."""
    docs = read_table(spark, folder, "documents")
    return lattice_lm.score_documents(docs, _id_hash(7) == 2, Intermediates(spark).keep_until_exit())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its url."""
    return url_paths.judge(read_table(spark, folder, "pages"), Intermediates(spark).keep_until_exit())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))
