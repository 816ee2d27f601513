"""Curation: broker records -> bronze rows -> parsed, validated, deduplicated positions.

Also the deduplication and dating of archived alerts and combats. Every
function is a lazy DataFrame transformation; no action runs here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraylake.functions.messages import TEXT_FIELDS, as_written, only_message, parse_message, time_sent_as_text, wrong_type_text
from fraylake.functions.timecols import day_of_week, event_date, event_time, hour_of_day
from fraylake.schemas import POSITION_MESSAGE, columns

POSITION_FIELDS = columns(POSITION_MESSAGE)
# Column order of parsed positions keyed by their broker record.
PARSED_COLUMNS = ["partition", "offset", "ts", "deviceId", "latitude", "longitude", "faction", "status"]
SILVER_COLUMNS = ["ts", "event_time", "date", "deviceId", "faction", "status", "latitude", "longitude"]


def bronze_envelope(envelopes: DataFrame) -> DataFrame:
    """Broker records as bronze rows: key and value as UTF-8 text, broker time
    renamed ``kafka_ts`` and its UTC date as ``ingest_date``. Nothing is parsed
    or dropped, so late records land under the day they arrived."""
    return envelopes.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        F.to_date("timestamp").alias("ingest_date"),
    )


def parse_positions(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse the ``value`` text (or bytes) of each record into the six typed
    position fields; what does not parse is null. ``keep`` columns lead."""
    value = F.col("value")
    if dict(records.dtypes).get("value") == "binary":
        value = value.cast("string")
    # The parsed message is produced by a generator (one row in, one row out):
    # later filters on its fields then stay above it instead of being pushed
    # down as copies of the parse, so each message is parsed exactly once.
    text = records.select(*keep, value.alias("_text"))
    parsed = text.select(*keep, "_text", F.explode(F.array(parse_message(F.col("_text")))).alias("_parsed"))
    field = only_message(F.col("_parsed")).getField
    fields = [
        F.when(wrong_type_text(F.col("_text"), f, field(f)), F.lit(None).cast("string")).otherwise(as_written(F.col("_text"), f, field(f))).alias(f)
        if f in TEXT_FIELDS
        else field(f).alias(f)
        for f in POSITION_FIELDS
    ]
    # A second one-row generator keeps the check in one place: filters on the
    # checked fields stay above it instead of copying the check into them. The
    # check itself is a column below it, as Spark compiles those and only
    # interprets what stands inside a generator.
    return parsed.select(*keep, F.struct(*fields).alias("_fields")).select(*keep, F.inline(F.array("_fields")))


def valid_positions(parsed: DataFrame) -> DataFrame:
    """Positions carrying both a device id and a timestamp. An empty device id
    counts as present; nothing else is checked and duplicates are kept."""
    return parsed.where(F.col("deviceId").isNotNull() & F.col("ts").isNotNull())


def rejection_reason() -> F.Column:
    """Why curation drops a parsed record; null when it is kept."""
    all_null = F.col("ts").isNull()
    for f in POSITION_FIELDS[1:]:
        all_null = all_null & F.col(f).isNull()
    return (
        F.when(all_null, F.lit("unparsed"))
        .when(F.col("deviceId").isNull(), F.lit("no_device"))
        .when(F.col("ts").isNull(), F.lit("no_ts"))
    )


def rejected_positions(envelopes: DataFrame) -> DataFrame:
    """Quarantine: the broker records that fail validation, with the reason
    ('unparsed', 'no_device' or 'no_ts'). Together with ``valid_positions`` it
    partitions the records."""
    return rejected_from_bronze(bronze_envelope(envelopes))


def rejected_from_bronze(bronze: DataFrame) -> DataFrame:
    """``rejected_positions`` over bronze rows (text key and value)."""
    parsed = parse_positions(bronze, keep=("partition", "offset", "key", "value", "kafka_ts"))
    return (
        parsed.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "key", "value", "kafka_ts", "reason")
    )


def restored_positions(bronze: DataFrame) -> DataFrame:
    """The records that fail validation, with what can be restored from the record
    itself: the device from the key, as records are keyed by device, and the time
    from digits sent as text. Records that still lack either keep a null there."""
    parsed = parse_positions(bronze, keep=("partition", "offset", "key", "value", "kafka_ts")).withColumn("reason", rejection_reason())
    return (
        parsed.where(F.col("reason").isNotNull())
        .withColumn("deviceId", F.coalesce("deviceId", "key"))
        .withColumn("ts", F.coalesce("ts", time_sent_as_text()))
    )


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending),
    with all its values. Deterministic when ``order`` is unique within a key.

    Plans as one shuffle on the keys and a sort; Spark's window group limit
    trims each map-side partition to its first row per key before the shuffle.
    A ``min`` over a struct of all columns would be slightly faster, but it
    hides the columns inside one aggregate, so downstream queries could no
    longer prune unused columns from the Parquet scan.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_positions(valid: DataFrame) -> DataFrame:
    """One position per (deviceId, ts); the lowest (partition, offset) wins,
    even when the copies differ in coordinates or status. Idempotent."""
    return keep_first(valid, ["deviceId", "ts"], ["partition", "offset"])


def dedup_events(df: DataFrame) -> DataFrame:
    """One alert or combat per (ts, device_a, device_b); the lowest id wins.
    Removes detector and handler replays and archives written twice."""
    return keep_first(df, ["ts", "device_a", "device_b"], ["id"])


def with_event_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_time`` (epoch ms as a timestamp) and ``date`` (its date)."""
    return df.withColumn("event_time", event_time(ts)).withColumn("date", event_date(ts))


def with_calendar(df: DataFrame, t: str = "event_time") -> DataFrame:
    """Add ``hour`` (0-23), ``dow`` (Sunday 1 to Saturday 7) and ``is_weekend``."""
    return (
        df.withColumn("hour", hour_of_day(t))
        .withColumn("dow", day_of_week(t))
        .withColumn("is_weekend", F.col("dow").isin(1, 7))
    )


def positions_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parsed and validated positions, keyed by (partition, offset), from raw
    broker records (binary or text values)."""
    return valid_positions(parse_positions(envelopes))


def curate_positions(valid: DataFrame) -> DataFrame:
    """Silver positions from valid parsed positions: deduplicated, dated by
    event time, empty faction stored as null, in silver column order."""
    deduped = dedup_positions(valid)
    faction = F.when(F.col("faction") == "", F.lit(None).cast("string")).otherwise(F.col("faction"))
    return with_event_time(deduped.withColumn("faction", faction)).select(*SILVER_COLUMNS)


def silver_positions_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """The whole curation of positions from broker records."""
    return curate_positions(positions_from_envelopes(envelopes))


def curate_events(archived: DataFrame) -> DataFrame:
    """Silver alerts or combats from bronze: deduplicated on (ts, device_a,
    device_b) with the lowest id winning, all columns kept, plus event time
    and date."""
    return with_event_time(dedup_events(archived))
