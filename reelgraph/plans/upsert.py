"""Incremental upkeep of the event axiom table as annotation files land.

Each run takes only the lines landed since the previous run, parses them, adds their per-event
object counts to the kept counts, recomputes the axioms of the events whose
counts changed, and applies the difference to the result table: changed
(event, axiom) rows are replaced, vanished ones deleted, the rest kept. The
counts are bounded by events x object names, so a run costs one scan of the
new lines plus work on small tables.

The kept high-water mark is the newest landed_at that was read. Lines may still
land with that same timestamp, so the ids taken at it are kept as well, and the
next run reads from the mark on without them.

A run first writes its counts, ids and changes, and then commits the result
together with the names of their folders. A run that stops part-way leaves
folders that no commit names. The next one starts from the last commit, whatever
has landed since, so no line is counted twice and none is lost.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import events, filters, mining, profile
from reelgraph.plans.versions import VersionedTable
from reelgraph.session import job_dir
from reelgraph.sources import lines, tables

COUNTS_SCHEMA = "event string, object_name string, count bigint, touched boolean"
# Text form of the landed_at high-water mark (session time zone, microseconds).
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
RESULT_SCHEMA = "event string, axiom string, objects array<string>"
TAKEN_SCHEMA = "line_id bigint"
CHANGES_SCHEMA = "event string, axiom string, objects array<string>, op string"


def event_counts(landed: DataFrame, ranges: DataFrame) -> DataFrame:
    """(event, object_name, count): perceived mentions in a set of landed lines."""
    triples = lines.parse_landed_lines(landed).select("s", "p", "o").filter(filters.is_perceived())
    return profile.object_frequencies(events.tag_events(triples, ranges), ("event",))


def merge_counts(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Add count increments to kept counts, one row per (event, object_name).

    ``touched`` marks the names that this increment changed.
    """
    kept = old.select("event", "object_name", "count", F.lit(False).alias("touched"))
    added = delta.select("event", "object_name", "count", F.lit(True).alias("touched"))
    return kept.unionByName(added).groupBy("event", "object_name").agg(
        F.sum("count").alias("count"), F.max("touched").alias("touched")
    )


def axiom_changes(old_result: DataFrame, new_rows: DataFrame, changed_events: DataFrame) -> DataFrame:
    """(event, axiom, objects, op) for the changed events: 'upsert' for new or changed rows, 'delete' for gone ones."""
    before = old_result.join(changed_events, "event", "left_semi").withColumnRenamed("objects", "before")
    both = before.join(new_rows, ["event", "axiom"], "full_outer")
    return both.filter(
        F.col("before").isNull() | F.col("objects").isNull() | (F.col("before") != F.col("objects"))
    ).select(
        "event", "axiom", "objects",
        F.when(F.col("objects").isNull(), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
    )


def apply_changes(old_result: DataFrame, changes: DataFrame) -> DataFrame:
    """The result table with the change set applied (a merge on (event, axiom))."""
    kept = old_result.join(changes.select("event", "axiom"), ["event", "axiom"], "left_anti")
    return kept.unionByName(changes.filter(F.col("op") == "upsert").select("event", "axiom", "objects"))


def default_work_dir(spark: SparkSession, tables_dir: str) -> str:
    """A stable work folder per input folder below the shared folder."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return job_dir(spark, f"event-axioms-upsert-{key}")


class EventAxiomUpsert:
    """The state of the upsert job in ``work_dir``: counts, ids at the mark, result and change sets."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.counts = VersionedTable(spark, os.path.join(work_dir, "counts"), COUNTS_SCHEMA)
        self.taken = VersionedTable(spark, os.path.join(work_dir, "taken"), TAKEN_SCHEMA)
        self.result = VersionedTable(spark, os.path.join(work_dir, "result"), RESULT_SCHEMA)
        self.changes = VersionedTable(spark, os.path.join(work_dir, "changes"), CHANGES_SCHEMA)

    def last_commit(self) -> dict:
        """Version, high-water mark and folders of the last committed run; empty before the first."""
        return self.result.last_commit() or {}

    def current(self) -> DataFrame:
        """The result table after the last committed run."""
        return self.result.read_attempt(self.last_commit().get("folder"))

    def last_changes(self) -> DataFrame:
        """What the last committed run changed."""
        return self.changes.read_attempt(self.last_commit().get("changes"))

    def run(self, landed: DataFrame, ranges: DataFrame, until: str | None = None) -> DataFrame:
        """Take the lines landed after the last run (and not after ``until``), update, and return the table.

        ``until`` and the kept high-water mark are timestamps written as text
        in the session time zone.
        """
        last = self.last_commit()
        new = landed
        if last:
            new = new.filter(F.col("landed_at") >= F.lit(last["watermark"]).cast("timestamp"))
            new = new.join(self.taken.read_attempt(last["taken"]), "line_id", "left_anti")
        if until is not None:
            new = new.filter(F.col("landed_at") <= F.lit(until).cast("timestamp"))
        newest = new.agg(F.date_format(F.max("landed_at"), TS_FORMAT)).first()[0]
        if newest is None:
            return self.current()
        version = int(last["v"]) + 1 if last else 0

        # Files are listed when a table is opened, so landed holds the same lines throughout.
        at_mark = landed.filter(F.col("landed_at") == F.lit(newest).cast("timestamp")).select("line_id")
        taken = self.taken.write_attempt(version, at_mark)
        before = self.counts.read_attempt(last.get("counts"))
        kept = self.counts.write_attempt(version, merge_counts(before, event_counts(new, ranges)))
        counts = self.counts.read_attempt(kept)
        changed_events = counts.filter("touched").select("event").distinct()
        fresh = mining.describe_events(counts.join(changed_events, "event", "left_semi"), ("event",))
        old_result = self.current()
        changes = self.changes.write_attempt(version, axiom_changes(old_result, fresh, changed_events))
        result = apply_changes(old_result, self.changes.read_attempt(changes))
        self.result.write(version, result, watermark=newest, taken=taken, counts=kept, changes=changes)
        return self.current()


def describe_events_upsert(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """One run of the incremental axiom table over the landed lines of ``tables_dir``."""
    job = EventAxiomUpsert(spark, work_dir or default_work_dir(spark, tables_dir))
    return job.run(tables.annotation_lines(spark, tables_dir), tables.event_ranges(spark, tables_dir), until)
