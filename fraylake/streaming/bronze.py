"""Raw capture of the position topic into the bronze zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraylake.operators.curate import bronze_envelope
from fraylake.session import in_utc
from fraylake.sources.lake import AVRO


@in_utc
def start_bronze_capture(
    envelopes: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every record, untouched, as Avro partitioned by broker date.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in ``checkpoint``: a restart from the same checkpoint
    continues after the last committed batch, and a batch retried after a
    failure replaces its own files, so no record is lost or written twice.
    Each consumer of the topic needs its own checkpoint.
    """
    writer = (
        bronze_envelope(envelopes)
        .writeStream.format(AVRO)
        .outputMode("append")
        .partitionBy("ingest_date")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
