"""Landing health: lines and unparsable lines per hour and source file, kept current as lines land.

An hour is reported once a line of a later hour has landed. Lines that arrive after
that correct the report; Spark's own watermark would drop them. Counts of hours that
are still open are carried from batch to batch, and leave that state once reported.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.plans.versions import VersionedTable
from reelgraph.sources.lines import line_terms
from reelgraph.streaming.jobs import landed_lines, start

COUNTS_SCHEMA = "hour timestamp, source string, lines bigint, errors bigint"
# late: those of the lines that came after their hour's report.
REPORTS_SCHEMA = COUNTS_SCHEMA + ", late bigint, attempt string"
HOUR = 3600


def hour_of(time: Column) -> Column:
    """The full hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / HOUR) * HOUR)


def hourly_counts(lines: DataFrame) -> DataFrame:
    """(hour, source, lines, errors) of landed lines; an error is a line with fewer than three terms."""
    return lines.groupBy(hour_of(F.col("landed_at")).alias("hour"), "source").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.size(line_terms(F.col("value"))) < 3).alias("errors")
    )


def _summed(counts: DataFrame, *more: str) -> DataFrame:
    return counts.groupBy("hour", "source").agg(*(F.sum(name).alias(name) for name in ("lines", "errors", *more)))


class LandingHealth:
    """The tables of the job below ``out_dir``: counts of each batch, open hours and reports.

    A batch counts from the moment its open hours are committed. That commit names
    the batch's reports, so a batch that stops halfway leaves no trace in the
    results, and one that is repeated after its commit is skipped.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.batches = VersionedTable(spark, os.path.join(out_dir, "batches"), COUNTS_SCHEMA)
        self.open = VersionedTable(spark, os.path.join(out_dir, "open"), COUNTS_SCHEMA)
        self.reports_dir = os.path.join(out_dir, "reports")

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Count the lines of one batch, report the hours that are over and correct earlier reports."""
        last = self.open.last_commit()
        if last and int(last["v"]) >= batch_id:
            return
        # Written first, so that the lines themselves are read once.
        fresh = self.batches.read_attempt(self.batches.write_attempt(batch_id, hourly_counts(lines)))
        reported = int(last["reported_until"]) if last else None
        newest = fresh.agg(F.unix_seconds(F.max("hour"))).first()[0]
        until = max((t for t in (reported, newest) if t is not None), default=0)

        is_late = F.lit(False) if reported is None else F.unix_seconds("hour") < reported
        is_over = F.unix_seconds("hour") < until
        current = _summed(self.open.read_attempt(last["folder"] if last else None).unionByName(fresh.filter(~is_late)))
        reports = current.filter(is_over).withColumn("late", F.lit(0).cast("long"))
        corrections = fresh.filter(is_late).withColumn("late", F.col("lines"))
        attempt = uuid.uuid4().hex
        reports.unionByName(corrections).write.parquet(os.path.join(self.reports_dir, f"attempt={attempt}"))
        self.open.write(batch_id, current.filter(~is_over), reported_until=until, attempt=attempt)

    def reports(self) -> DataFrame:
        """Every report and correction so far. Those of one hour and source add up to its counts."""
        commits = self.open.commits()
        if commits is None:
            return self.spark.createDataFrame([], REPORTS_SCHEMA)
        return self.spark.read.schema(REPORTS_SCHEMA).parquet(self.reports_dir).join(commits, "attempt", "left_semi")

    def reported(self) -> DataFrame:
        """(hour, source, lines, errors, late) of the hours that are over, corrections included."""
        return _summed(self.reports(), "late")

    def result(self) -> DataFrame:
        """(hour, source, lines, errors) of all lines so far, those of open hours included."""
        last = self.open.last_commit()
        still_open = self.open.read_attempt(last["folder"] if last else None)
        return _summed(self.reports().drop("late", "attempt").unionByName(still_open))


def stream_landing_health(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the tables of LandingHealth at ``out_dir`` current as lines land."""
    stream = landed_lines(spark, landing_dir, max_files_per_trigger)
    return start(stream.writeStream.foreachBatch(LandingHealth(spark, out_dir).write_batch), checkpoint_dir, once)
