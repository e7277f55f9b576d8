"""Structured Streaming jobs over annotation lines as they land.

The source is a folder where landed lines arrive as Parquet files (schema of
annotation_lines); the file source takes new files in arrival order and
records what it took in the checkpoint, so a restarted query continues where
it stopped. No watermark is set: late and re-delivered files are counted,
nothing is dropped for lateness.

Aggregating jobs keep their running counts in Spark's state store and emit
the complete (small: keys are events x object names, or activities) result
after each micro-batch into a versioned table, written by batch id. A batch
replayed after a failure writes its own version anew, so the sink is
idempotent and the result exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.operators import events, filters, mining, profile
from reelgraph.plans.upsert import CHANGES_SCHEMA, RESULT_SCHEMA, axiom_changes
from reelgraph.plans.versions import VersionedTable
from reelgraph.sources import lines

LINES_SCHEMA = "line_id bigint, source string, line_no bigint, value string, landed_at timestamp"
TRIPLE_COLUMNS = ["line_id", "source", "line_no", "landed_at", "s", "p", "o"]
FREQ_SCHEMA = "event string, object_name string, count bigint"
ACTIVITY_SCHEMA = "activity string, shot_count bigint"


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines in the Parquet files that land in ``landing_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        return _finish(writer.trigger(availableNow=True).start())
    return writer.start()


def stream_ingest_lines(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse newly landed lines and append them to the triple table in ``table_dir``.

    The file sink commits each micro-batch in its own log, so readers of the
    table see every line_id exactly once even across restarts. Unparsable
    lines are kept as ERROR rows. With once=True the query processes what
    has landed and stops; otherwise it keeps running.
    """
    parsed = lines.parse_landed_lines(landed_lines(spark, landing_dir, max_files_per_trigger))
    writer = parsed.select(*TRIPLE_COLUMNS).writeStream.format("parquet").option("path", table_dir)
    return start(writer, checkpoint_dir, once)


def _snapshot_sink(table: VersionedTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch)

    return write


def latest(table: VersionedTable) -> DataFrame:
    commit = table.last_commit()
    return table.read(None if commit is None else int(commit["v"]))


def event_object_counts_stream(stream: DataFrame, ranges: DataFrame) -> DataFrame:
    """Running (event, object_name, count) of perceived mentions in a stream of landed lines."""
    triples = lines.parse_landed_lines(stream).select("s", "p", "o").filter(filters.is_perceived())
    return profile.object_frequencies(events.tag_events(triples, ranges), ("event",))


def stream_event_object_frequencies(
    spark: SparkSession,
    landing_dir: str,
    ranges: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-event object mention counts current in the versioned table at ``out_dir``."""
    counts = event_object_counts_stream(landed_lines(spark, landing_dir, max_files_per_trigger), ranges)
    table = VersionedTable(spark, out_dir, FREQ_SCHEMA)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(table))
    return start(writer, checkpoint_dir, once)


def stream_activity_shot_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the number of activity statements per decoded activity current at ``out_dir``."""
    parsed = lines.parse_landed_lines(landed_lines(spark, landing_dir, max_files_per_trigger)).select("s", "p", "o")
    counts = profile.activities(parsed).groupBy("activity").agg(F.count(F.lit(1)).alias("shot_count"))
    table = VersionedTable(spark, out_dir, ACTIVITY_SCHEMA)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(table))
    return start(writer, checkpoint_dir, once)


class EventAxiomStream:
    """Versioned tables of the axiom stream: running counts, results and per-batch changes."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.counts = VersionedTable(spark, os.path.join(out_dir, "counts"), FREQ_SCHEMA)
        self.result = VersionedTable(spark, os.path.join(out_dir, "result"), RESULT_SCHEMA)
        self.changes = VersionedTable(spark, os.path.join(out_dir, "changes"), CHANGES_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's complete counts, recompute the axioms and record what changed."""
        self.counts.write(batch_id, batch)
        counts = self.counts.read(batch_id)
        fresh = mining.describe_events(counts, ("event",))
        before = self.result.last_commit(before=batch_id)
        old = self.result.read(None if before is None else int(before["v"]))
        all_events = counts.select("event").unionByName(old.select("event")).distinct()
        self.changes.write(batch_id, axiom_changes(old, fresh, all_events))
        self.result.write(batch_id, fresh)


def stream_describe_events(
    spark: SparkSession,
    landing_dir: str,
    ranges: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each event's axiom candidates current as lines land; each batch also records its changes."""
    counts = event_object_counts_stream(landed_lines(spark, landing_dir, max_files_per_trigger), ranges)
    sink = EventAxiomStream(spark, out_dir)
    writer = counts.writeStream.outputMode("complete").foreachBatch(sink.write_batch)
    return start(writer, checkpoint_dir, once)
