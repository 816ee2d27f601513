"""fraylake: the data platform of a location game, built on Spark.

Bracelets report GPS positions to a broker topic. The library captures those
records into a bronze/silver/gold lake, detects opposing-faction devices that
come within a distance threshold, resolves each encounter into a combat result,
and computes rankings, activity profiles and daily histories for reports and a
dashboard document.

Modules:

* ``fraylake.functions`` - column expressions: message parsing, great-circle
  distance, event time and calendar columns.
* ``fraylake.operators`` - DataFrame -> DataFrame transformations: curation,
  the proximity join, combat resolution, marts and sketches.
* ``fraylake.sources`` - readers and writers: table folders, the Avro and
  Parquet lake, JDBC operational tables, the position stream.
* ``fraylake.plans`` - batch jobs composed from the above (archive, silver,
  gold, reports, whole refresh) and the named queries over a table folder.
* ``fraylake.streaming`` - Structured Streaming jobs sharing the batch logic.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
