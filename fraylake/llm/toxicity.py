"""Toxicity scores from gradient-boosted trees over dense text features.

A text is described by rates: how often words of an insult lexicon occur and
how close to a second-person pronoun, how much is written in capitals, how much
punctuation it has, and how many words are disguised with signs or digits. The
lexicon is a short general list plus the words that tell toxic from clean texts
among the training rows. Boosted trees turn the features into a score, and an
isotonic curve fitted on rows that the trees have not seen calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.llm.text import split_words, whole_text, with_row
from fraylake.session import Intermediates

#: Common insults in English, French, German and Spanish.
INSULTS = (
    "bastard clown coward cretin disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig scum stupid trash vermin worthless "
    "abruti connard crétin débile imbécile minable ordure salaud "
    "abschaum arschloch depp dummkopf idioten schwein trottel versager "
    "asqueroso basura cerdo escoria estúpido idiota imbécil inútil payaso"
).split()

#: Second-person pronouns of the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton vous votre du dich dir dein ihr euch tú ti usted ustedes vosotros".split())

FEATURES = ["insults", "learned", "insult_count", "learned_count", "near_you", "second_person", "capitals", "shouted", "marks", "exclaimed", "disguised", "length"]

#: Words this far apart count as addressed to the reader.
NEAR = 4
#: At most so many labelled rows train the model, the rows with the smallest hash of their id.
TRAINING_ROWS = 20_000
#: Words learned from the training rows, and the toxic rows each must occur in.
LEARNED_WORDS, LEARNED_ROWS = 200, 5

_TOKEN = re.compile(r"[^\W_]+(?:[@$*#!0-9]+[^\W\d_]+)*")
_DISGUISED = re.compile(r"[^\W\d_][@$*#!0-9]+[^\W\d_]")
_MARK = re.compile(r"[^\w\s]")
_PLAIN = str.maketrans("@$!013457", "asioieast")


def _features(text: str, insults: frozenset, learned: frozenset) -> tuple:
    tokens = _TOKEN.findall(text)
    n, chars = max(1, len(tokens)), max(1, len(text))
    lower = [t.lower() for t in tokens]
    disguised = {i for i, t in enumerate(tokens) if not t.isalnum() or not (t.isalpha() or t.isdigit())}
    disguised = {i for i in disguised if _DISGUISED.search(tokens[i])}
    for i in disguised:
        lower[i] = lower[i].translate(_PLAIN)
    hits = [i for i, t in enumerate(lower) if t in insults]
    taught = sum(t in learned for t in lower)
    near = sum(not SECOND_PERSON.isdisjoint(lower[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    return (
        len(hits) / n,
        taught / n,
        float(len(hits)),
        float(taught),
        near / n,
        sum(t in SECOND_PERSON for t in lower) / n,
        sum(map(str.isupper, text)) / chars,
        sum(len(t) > 2 and t.isupper() for t in tokens) / n,
        len(_MARK.findall(text)) / chars,
        text.count("!") / n,
        len(disguised) / n,
        float(n),
    )


def text_features(text: Column, learned: list[str]) -> Column:
    """The dense features of a text as a struct of doubles; empty texts have rates of 0."""
    insults, taught = frozenset(INSULTS), frozenset(learned)

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_features(t or "", insults, taught) for t in texts], columns=FEATURES, dtype="float64")

    return features(text)


def _telling_words(sample: DataFrame) -> list[str]:
    """Words that occur in many toxic and few clean training texts."""
    words = F.array_distinct(split_words(F.lower(whole_text()), r"[^\p{L}]+"))
    per_word = sample.select("toxic", F.explode(words).alias("word")).where(F.length("word") > 2).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    lift = (F.col("bad") + 0.1) / (F.col("n") - F.col("bad") + 1)
    best = per_word.where((F.col("bad") >= LEARNED_ROWS) & (F.col("bad") > 2 * (F.col("n") - F.col("bad"))))
    return [r.word for r in best.orderBy(lift.desc(), "word").limit(LEARNED_WORDS).collect()]


@dataclass
class ToxicityModel:
    """A fitted scorer. Without trees, every text gets the share of toxic training rows."""

    learned: list[str]
    share: float
    trees: object = None
    curve: object = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add nothing to the documents but pack them: (``row``, ``score``), one per input row."""
        rows = with_row(docs, features=text_features(whole_text(), self.learned))
        if self.trees is None:
            return rows.select("row", F.lit(self.share).alias("score"))
        raw = _margin(self.trees, rows.select("row", "features.*"))
        calibrated = self.curve.transform(raw)
        # The curve is flat in places; a trace of the uncalibrated score keeps the order there.
        return calibrated.select("row", (0.998 * F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)) + 0.002 * F.col("raw")).alias("score"))


def _margin(trees, features: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="dense").transform(features)
    return trees.transform(assembled).withColumn("raw", vector_to_array("probability")[1])


def fit(docs: DataFrame, labels: DataFrame, tmp: Intermediates, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks.

    At most ``training_rows`` rows are used. Labels that are null are left out; a
    document labelled twice counts as toxic if either says so. One row in four
    calibrates the trees that the others train.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("double")).alias("toxic"))
    chosen = docs.select("doc_id").join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = tmp.store(docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id"), "training-rows")
    share, kinds = sample.agg(F.avg("toxic"), F.count_distinct("toxic")).first()
    if kinds < 2:
        return ToxicityModel([], share or 0.0)
    learned = _telling_words(sample)
    rows = tmp.store(
        sample.select("toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).alias("part"), text_features(whole_text(), learned).alias("f")).select("toxic", "part", "f.*"),
        "training-features",
    )
    for_trees = rows.where("part > 0")
    if for_trees.select("toxic").distinct().count() < 2:
        for_trees = rows
    gbt = GBTClassifier(labelCol="toxic", featuresCol="dense", maxIter=20, maxDepth=3, stepSize=0.3, seed=7)
    trees = gbt.fit(VectorAssembler(inputCols=FEATURES, outputCol="dense").transform(for_trees.coalesce(1)))
    unseen = _margin(trees, rows.where("part = 0"))
    if unseen.isEmpty():
        unseen = _margin(trees, rows)
    curve = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="calibrated").fit(unseen.select("raw", "toxic"))
    return ToxicityModel(learned, share, trees, curve)


def clean_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged."""
    with Intermediates(docs.sparkSession) as tmp:
        model = fit(docs, labels, tmp)
    return model.score(docs).where(F.col("score") < threshold).select("row.*")
