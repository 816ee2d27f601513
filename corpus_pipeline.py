"""From raw documents to a training mix, in stages that each store their result.

``STAGES`` lists (name, function); a function takes (spark, docs, folder) and
returns the documents that go on. ``run`` applies them to the documents of a
folder and returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraylake.llm import decontaminate, mixing, simhash, toxicity
from fraylake.llm.digest_index import DigestIndex
from fraylake.session import Intermediates
from fraylake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return toxicity.clean_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    index = DigestIndex(spark, Intermediates(spark).keep_until_exit().folder("digest-index"))
    return index.new_documents(docs, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs, Intermediates(spark).keep_until_exit())


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"), Intermediates(spark).keep_until_exit())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words from, in training order.

    A document that is read again has a row for each time; ``taken`` counts the
    words read then, from its start."""
    schedule = mixing.in_order(mixing.fair_mix(docs))
    extra = [c for c in ("size", "source_size", "target", "taken", "finish_time") if c not in docs.columns]
    return schedule.select("row.*", *extra)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` of ``folder``, storing each result."""
    tmp = Intermediates(spark).keep_until_exit()
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tmp.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
