"""Jobs that start from the landed N-Triples lines (annotation_lines).

Every job parses every landed line, re-deliveries included, with the line
parser of ``reelgraph.sources.lines``; parsing is a projection, so it fuses
with the filters that follow it in one scan. Jobs that save something take
an optional output folder; without one they use a new folder below the
shared folder that the session names in spark.checkpoint.dir.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import activities, events, filters, mining, profile
from reelgraph.operators.shared import shuffle_tasks
from reelgraph.plans.outputs import materialize, output_dir
from reelgraph.sources import lines, sinks, tables

REPORT_SCHEMA = "landed_date date, lines bigint, error_rows bigint, batch string"
TRIPLE_COLUMNS = ["line_id", "source", "line_no", "landed_at", "s", "p", "o"]
TRIPLE_SCHEMA = "line_id bigint, source string, line_no bigint, landed_at timestamp, s string, p string, o string"


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as (line_id, source, line_no, landed_at, s, p, o); bad lines are ERROR rows."""
    return lines.parse_landed_lines(tables.annotation_lines(spark, tables_dir))


def _triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_lines(spark, tables_dir).select("s", "p", "o")


def _tagged(spark: SparkSession, tables_dir: str, perceived_only: bool = False) -> DataFrame:
    t = _triples(spark, tables_dir)
    if perceived_only:
        t = t.filter(filters.is_perceived())
    return events.tag_events(t, tables.event_ranges(spark, tables_dir))


def ingest_annotation_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every landed line into a triple table with line provenance and write it.

    The lines are read twice, however many dates are open: their times to find the
    open dates, and then once to parse and write all of those. The batch goes to a
    folder of its own and is committed with each date's number of lines and of ERROR
    rows. A rerun with the same out_dir leaves dates alone whose committed number of
    lines still holds and writes the others anew. ingested_triples() reads each date's
    latest committed batch, so every line_id is there once, wherever an earlier run
    stopped.
    """
    out = output_dir(spark, "triples", out_dir)
    landed = tables.annotation_lines(spark, tables_dir).withColumn("landed_date", F.to_date("landed_at"))
    done = ingest_report(spark, out).select("landed_date", F.col("lines").alias("done"))
    there = landed.groupBy("landed_date").agg(F.count("*").alias("lines"))
    open_dates = there.join(done, "landed_date", "left").filter("done is null or done != lines")
    dates = [row["landed_date"] for row in open_dates.select("landed_date").orderBy("landed_date").collect()]
    if dates:
        day_after = F.lit(dates[-1] + datetime.timedelta(days=1)).cast("timestamp")
        near = landed.filter((F.col("landed_at") >= F.lit(dates[0]).cast("timestamp")) & (F.col("landed_at") < day_after))
        parsed = lines.parse_landed_lines(near.filter(F.col("landed_date").isin(dates)))
        batch = uuid.uuid4().hex
        folder = os.path.join(out, "triples", f"batch={batch}")
        parsed.withColumn("landed_date", F.to_date("landed_at")).write.partitionBy("landed_date").parquet(folder)
        written = spark.read.schema("s string, landed_date date").parquet(folder).groupBy("landed_date")
        report = written.agg(F.count("*").alias("lines"), F.count_if(F.col("s") == lines.ERROR).alias("error_rows"))
        report.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(os.path.join(out, "report"))
    return ingested_triples(spark, out)


def ingested_triples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed triples of an ingest folder, with line provenance."""
    committed = F.broadcast(ingest_report(spark, out_dir).select("landed_date", "batch"))
    schema = f"{TRIPLE_SCHEMA}, batch string, landed_date date"
    # A missing folder means that no line has landed yet.
    try:
        written = spark.read.schema(schema).parquet(os.path.join(out_dir, "triples"))
    except AnalysisException:
        written = spark.createDataFrame([], schema)
    return written.join(committed, ["landed_date", "batch"], "left_semi").select(*TRIPLE_COLUMNS)


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each ingested landing date with its lines, error rows and the batch that holds them."""
    try:
        commits = spark.read.schema(REPORT_SCHEMA).parquet(os.path.join(out_dir, "report"))
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)
    # A date that was redone after more lines landed has its latest, largest count.
    latest = F.max(F.struct("lines", "error_rows", "batch")).alias("latest")
    return commits.groupBy("landed_date").agg(latest).select("landed_date", "latest.*")


def count_shots_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of shot-typing statements in the landed files, not distinct."""
    return profile.shot_count(_triples(spark, tables_dir))


def event_activities_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activities.activities_by_event(_triples(spark, tables_dir))


def event_activity_counts_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activities.activity_count_by_event(_triples(spark, tables_dir))


def list_event_subjects_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.event_subjects(_triples(spark, tables_dir))


def activity_count_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.activity_count(_triples(spark, tables_dir))


def export_activity_triples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the activity statements as a text folder, one '(s,p,o)' per line; return the lines."""
    out = output_dir(spark, "activity-triples", out_dir)
    rows = filters.activity_triples(_triples(spark, tables_dir))
    sinks.write_text(sinks.render_tuples(rows, ["s", "p", "o"]), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def event_activity_object_bags_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activities.activity_object_bags(_tagged(spark, tables_dir), ("event",))


def describe_events_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship job: landed lines to axiom candidates per event, written as a table.

    Plan: one scan of the lines, parse and filter to perceived rows, broadcast
    range join to the (size-checked) catalogue, one partial/final aggregation
    per (event, object name), the mean and deviation of each event from partial
    sums, and a final grouping into arrays.
    """
    out = output_dir(spark, "event-axioms", out_dir)
    freqs = profile.object_frequencies(_tagged(spark, tables_dir, perceived_only=True), ("event",))
    sinks.write_table(mining.describe_events(freqs, ("event",)), out)
    return spark.read.parquet(out)


def activity_shot_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity statements per decoded activity, saved as '(activity,shot_count)' lines, largest first."""
    out = output_dir(spark, "activity-shots", out_dir)
    report = materialize(profile.shot_count_by_activity(_triples(spark, tables_dir)))
    sinks.write_text(sinks.render_tuples(report), out)
    return report


def activity_object_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of each activity term (shot count, object total, object histogram), saved as text by shot_count."""
    out = output_dir(spark, "activity-objects", out_dir)
    profile_df = activities.activity_object_profile(_triples(spark, tables_dir), ())
    report = materialize(profile_df.orderBy(F.col("shot_count").desc(), F.col("activity_term")))
    sinks.write_text(sinks.render_tuples(report), out)
    return report


def refresh_triple_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed lines into the stored graph: (s, p, o, is_new), each statement once.

    is_new tells that only landed lines make the statement. The merged table is
    written below out_dir as ``triples``, and lines that can't be parsed as
    ``unparsed``, with their source, number and text. Delivery order and repeats
    don't matter.
    """
    out = output_dir(spark, "triple-store", out_dir)
    landed = tables.annotation_lines(spark, tables_dir)
    unparsed = landed.filter(F.size(lines.line_terms(F.col("value"))) < 3)
    sinks.write_table(unparsed.select("line_id", "source", "line_no", "value").dropDuplicates(["line_id"]), os.path.join(out, "unparsed"))
    stored = tables.media_triples(spark, tables_dir).withColumn("is_new", F.lit(False))
    arrived = lines.parse_landed_lines(landed).select("s", "p", "o", F.lit(True).alias("is_new"))
    statements = stored.unionByName(arrived).filter(~((F.col("s") == lines.ERROR) & (F.col("p") == lines.ERROR) & (F.col("o") == lines.ERROR)))
    # A task holds all statements that it merges, so the tasks grow in number with the parts in which the input is read.
    with shuffle_tasks(spark, 2 * statements.rdd.getNumPartitions()):
        sinks.write_table(statements.groupBy("s", "p", "o").agg(F.bool_and("is_new").alias("is_new")), os.path.join(out, "triples"))
    return spark.read.parquet(os.path.join(out, "triples"))
