"""Column expressions and helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which ends a word; every other character belongs to one.
SPACE = r"[\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(c: Column) -> Column:
    """Lower-case A to Z and nothing else. A text of one byte per character has
    no other letters, and takes the faster way."""
    by_letter = F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(by_letter)


def split_words(text: Column, between: str) -> Column:
    """The words of a text. Splitting is several times faster than extracting matches."""
    return F.array_remove(F.split(text, between), "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` any number of times,
    also inside lambdas, where Spark would otherwise evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def with_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack every input column into ``row`` beside the given columns, so that
    working columns can never clash with the names of the input."""
    return docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in columns.items()])
