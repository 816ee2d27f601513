"""Schemas of every dataset the platform reads or writes.

Declared once so that readers never infer a schema (an empty partitioned table
cannot be inferred) and writers agree with readers.
"""

from pyspark.sql import types as T

# The six fields of a position message, in message order.
POSITION_MESSAGE = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("faction", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# A broker record as a stream consumer receives it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Raw capture of a broker record in the bronze zone.
BRONZE_POSITION = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

# Curated positions (silver); partitioned by date and faction on disk.
SILVER_POSITION = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("faction", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# An alert as the detector produces it, before the database adds id and created_at.
DETECTED_ALERT = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("device_a", T.StringType()),
        T.StructField("device_b", T.StringType()),
        T.StructField("faction_a", T.StringType()),
        T.StructField("faction_b", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("distance_m", T.DoubleType()),
    ]
)

# A combat as the resolver produces it, before the database adds id and created_at.
RESOLVED_COMBAT = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("device_a", T.StringType()),
        T.StructField("device_b", T.StringType()),
        T.StructField("winner_faction", T.StringType()),
        T.StructField("loser_faction", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def _with_db_columns(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType())]
        + list(schema.fields)
        + [T.StructField("created_at", T.TimestampType())]
    )


def _plus(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


# Rows of the operational database tables.
ALERT_ROW = _with_db_columns(DETECTED_ALERT)
COMBAT_ROW = _with_db_columns(RESOLVED_COMBAT)

# Archived rows in bronze: database columns plus the partition column.
BRONZE_ALERT = _plus(ALERT_ROW, T.StructField("ingest_date", T.DateType()))
BRONZE_COMBAT = _plus(COMBAT_ROW, T.StructField("ingest_date", T.DateType()))

# Curated rows in silver: bronze columns plus event time and its date.
SILVER_ALERT = _plus(
    BRONZE_ALERT,
    T.StructField("event_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
)
SILVER_COMBAT = _plus(
    BRONZE_COMBAT,
    T.StructField("event_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
)

# Silver positions as stored, with the broker record that each comes from.
STORED_POSITION = _plus(
    SILVER_POSITION,
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
)

# Gold marts.
POSITIONS_PER_FACTION_DAY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("faction", T.StringType()),
        T.StructField("nb_positions", T.LongType()),
    ]
)
ACTIVITY_PER_HOUR = T.StructType(
    [T.StructField("hour", T.IntegerType()), T.StructField("active_devices", T.LongType())]
)
VOLUME_BY_DAY_TYPE = T.StructType(
    [T.StructField("is_weekend", T.BooleanType()), T.StructField("nb_positions", T.LongType())]
)
FACTION_RANKING = T.StructType(
    [T.StructField("winner_faction", T.StringType()), T.StructField("nb_wins", T.LongType())]
)
COMBAT_HISTORY = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("nb_combats", T.LongType())]
)

GOLD_TABLES = {
    "positions_per_faction_day": POSITIONS_PER_FACTION_DAY,
    "activity_per_hour": ACTIVITY_PER_HOUR,
    "volume_by_day_type": VOLUME_BY_DAY_TYPE,
    "faction_ranking": FACTION_RANKING,
    "combat_history": COMBAT_HISTORY,
}


def columns(schema: T.StructType) -> list[str]:
    """Field names of a schema, in order."""
    return [f.name for f in schema.fields]
