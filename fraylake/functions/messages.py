"""Position messages: JSON text <-> the six typed position fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraylake.schemas import POSITION_MESSAGE

# Parsing options. Non-numeric numbers are off so that the text "NaN" in a
# coordinate is a wrong type (null) rather than a NaN coordinate.
PARSE_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


# Read after every message. Only a text that is one whole JSON value leaves this
# as the second and last element of the array that both are read in.
END_OF_MESSAGE = "end-of-message-5d1f0c"


def parse_message(value="value", fields: T.StructType = POSITION_MESSAGE) -> Column:
    """The six position fields of a message, as the first element of an array
    whose second one shows that the whole text was read; ``only_message`` checks it.

    Names are case-sensitive and other fields are ignored. A field of the wrong
    JSON type is null, except that a number in a text field becomes its text.
    """
    v = F.col(value) if isinstance(value, str) else value
    end = F.lit(f',{{"deviceId":"{END_OF_MESSAGE}"}}]')
    return F.from_json(F.concat(F.lit("["), v, end), T.ArrayType(fields), PARSE_OPTIONS)


def only_message(parsed: Column) -> Column:
    """The position of a parsed message; null if the text was not exactly one
    JSON object (junk, truncated, empty, null, several objects, text around it)."""
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["deviceId"] == END_OF_MESSAGE)
    return F.get(parsed, F.when(whole, 0))


def time_sent_as_text(value="value") -> Column:
    """The ``ts`` of a message that sends its digits as text; otherwise null."""
    fields = T.StructType([T.StructField("ts", T.StringType()), POSITION_MESSAGE["deviceId"]])
    text = only_message(parse_message(value, fields))["ts"]
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def as_written(value: Column, field: str, parsed: Column) -> Column:
    """The text of a number in a text field as the message has it (``1e3``), where
    Spark's JSON reader gives the number's own form (``1000.0``)."""
    number = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    written = F.regexp_extract(value, f'"{field}"\\s*:\\s*({number})\\s*[,}}]', 1)
    same = written.try_cast("double") == parsed.try_cast("double")
    return F.when(parsed.contains(".") & same, written).otherwise(parsed)


# Text fields of a message. Spark's JSON reader returns the JSON text of a
# boolean, object or array found in a text field; such values are wrong types.
TEXT_FIELDS = ("deviceId", "faction", "status")


def wrong_type_text(value: Column, field: str, parsed: Column) -> Column:
    """True when a parsed text field came from a JSON boolean, object or array.

    Only values that could be such text (``true``/``false`` or starting with
    ``{`` or ``[``) are checked, by typing the field of the message as a
    variant; ordinary values cost two string comparisons.
    """
    maybe = parsed.isin("true", "false") | parsed.startswith("{") | parsed.startswith("[")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{field}", "variant"))
    return F.when(maybe, (kind == "BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY")).otherwise(F.lit(False))


def encode_message(prefix: str = "") -> Column:
    """Compact JSON object with the six position fields of a row.

    ``to_json`` escapes quotes, backslashes and control characters and writes
    doubles with full round-trip precision; null fields are omitted.
    """
    return F.to_json(
        F.struct(*[F.col(prefix + f.name).alias(f.name) for f in POSITION_MESSAGE.fields])
    )
