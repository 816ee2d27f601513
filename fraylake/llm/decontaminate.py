"""Benchmark decontamination by winnowed fingerprints.

A benchmark item is leaked where a document repeats any of its windows of ten
words. Of the word 5-grams in each window, only the one with the smallest hash
is a fingerprint. Equal windows choose the same one, so every shared span of at
least ten words is found, while only about two words in seven have a
fingerprint. Documents that share fingerprints with the benchmark are extended:
the words around each hit are compared with the item's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.llm.text import let, lower_ascii, split_words, text_digest, whole_text, with_row
from fraylake.session import Intermediates

#: What separates words: every ASCII character but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5
#: Grams in a window: the span over which the smallest hash is chosen.
SPAN = WINDOW - GRAM + 1


def words(text: Column) -> Column:
    return split_words(lower_ascii(text), BETWEEN)


def _up_to(n: Column) -> Column:
    """0 .. n-1, empty for n < 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _grams(tokens: Column) -> Column:
    """Hash of each run of GRAM words."""
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.transform(_up_to(F.size(h) - GRAM + 1), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(GRAM)])))


def _single(w: Column) -> Column:
    """Fingerprint of one word, for items shorter than a window."""
    return F.xxhash64(F.lit("word"), w)


def _smallest(grams: Column, i: Column) -> Column:
    return F.least(*[F.get(grams, i + j) for j in range(SPAN)])


def _probes(benchmark: DataFrame) -> DataFrame:
    """One row per window of an item: fingerprint ``fp``, the words before it in
    the window ``back``, the length ``len`` and the text of the window."""
    items = benchmark.select("item_id", words(whole_text()).alias("w")).where("size(w) > 0")
    long = items.where(F.size("w") >= WINDOW).select("item_id", "w", _grams(F.col("w")).alias("g"))
    long = long.select("item_id", "w", "g", F.explode(_up_to(F.size("w") - WINDOW + 1)).alias("i"))
    long = long.select("item_id", "w", "i", F.slice("g", F.col("i") + 1, SPAN).alias("g"), F.lit(WINDOW).alias("len"))
    short = items.where(F.size("w") < WINDOW).select(
        "item_id", "w", F.lit(0).alias("i"), F.transform("w", _single).alias("g"), F.size("w").alias("len")
    )
    return long.union(short).select(
        "item_id",
        F.array_min("g").alias("fp"),
        (F.array_position("g", F.array_min("g")) - 1).cast("int").alias("back"),
        "len",
        F.array_join(F.slice("w", F.col("i") + 1, F.col("len")), " ").alias("window"),
    )


def leaked_windows(docs: DataFrame, benchmark: DataFrame, tmp: Intermediates) -> DataFrame:
    """Every occurrence of a benchmark window in the documents' texts.

    Returns one row per distinct text with a leak, named by its ``digest``: its
    ``spans`` (start and length in words) and the ``items`` they come from. Both
    the hits and the result are stored: joined as tables of known size, they are
    broadcast when small, and large groups of copies can be split when not.
    """
    probes = _probes(benchmark)
    has_short = not probes.where(F.col("len") < WINDOW).isEmpty()

    def chosen(w: Column) -> Column:
        """Distinct fingerprints of a text; single words only if an item needs them."""
        grams = let(_grams(w), lambda g: F.transform(_up_to(F.size(g) - SPAN + 1), lambda i: _smallest(g, i)))
        return F.array_distinct(F.concat(grams, F.transform(w, _single)) if has_short else grams)

    text = whole_text()
    prints = docs.select(F.xxhash64(text).alias("key"), F.explode(let(words(text), chosen)).alias("fp"))
    hits = prints.join(probes.select("fp").distinct(), "fp").groupBy("key").agg(F.collect_set("fp").alias("fps"))
    hits = tmp.store(hits, "shared-fingerprints")

    # Only texts with a hit are read on: each hit with the words around it.
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("key")).join(hits, "key")
    tokens = texts.select(text_digest(F.col("text")).alias("digest"), words(F.col("text")).alias("w"), "fps")

    def found(hashes: Column) -> Column:
        return F.filter(F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("fp"))), lambda x: F.array_contains("fps", x["fp"]))

    places = F.concat(found(_grams(F.col("w"))), found(F.transform("w", _single))) if has_short else found(_grams(F.col("w")))
    around = F.transform(
        places,
        lambda x: F.struct(
            x["fp"].alias("fp"),
            x["at"].alias("at"),
            F.greatest(x["at"] - WINDOW, F.lit(0)).alias("first"),
            F.slice("w", F.greatest(x["at"] - WINDOW, F.lit(0)) + 1, 2 * WINDOW + GRAM).alias("near"),
        ),
    )
    places = tokens.select("digest", F.inline(around)).distinct()
    start = F.col("at") - F.col("back")
    offset = F.greatest(start - F.col("first"), F.lit(0))
    extended = (
        places.join(probes.select("fp", "back", "len").distinct(), "fp")
        .where(start >= 0)
        .select("digest", start.alias("start"), "len", F.array_join(F.slice("near", offset + 1, F.col("len")), " ").alias("window"))
    )
    same = extended.join(probes.select("window", "item_id").distinct(), "window")
    leaks = same.groupBy("digest").agg(
        F.collect_set(F.struct("start", "len")).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items")
    )
    return tmp.store(leaks, "leaked-windows")


def contamination(docs: DataFrame, benchmark: DataFrame, tmp: Intermediates) -> DataFrame:
    """Measure for each document how much of it repeats benchmark items.

    Returns one row per input row: doc_id, n_words, n_hit (words inside an
    occurrence of a window), n_items and items_sha256 (the items, sorted as
    strings, joined by commas), contaminated. An item of fewer than ten words
    is one window; null and empty texts have no words and match nothing; an
    item without an id marks words but is not listed. Repeated documents get
    equal results. ``tmp`` holds tables that the result reads.
    """
    leaks = leaked_windows(docs, benchmark, tmp).select(
        "digest",
        F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["len"] - 1))))).alias("n_hit"),
        F.sort_array("items").alias("items"),
    )
    sized = docs.select("doc_id", text_digest(whole_text()).alias("digest"), F.size(words(whole_text())).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long"))
    return sized.join(leaks, "digest", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, tmp: Intermediates) -> DataFrame:
    """The documents that repeat no benchmark window, all columns unchanged."""
    leaks = leaked_windows(docs, benchmark, tmp).select("digest")
    return with_row(docs, digest=text_digest(whole_text())).join(leaks, "digest", "left_anti").select("row.*")
