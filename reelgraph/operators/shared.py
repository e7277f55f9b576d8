"""Building blocks of several operators: shared count tables, tasks of bounded size and distributed numbering.

One count table serves both sides of a self-join, so the input is read once.

A job that joins two selections of the same rows would scan them twice.
Instead each row is counted once into a table of (keys, own count, other
count), and each side keeps the rows whose own count is positive. Filters
only on aggregate results stay above the aggregation, and with both counts
named on both sides, column pruning leaves the two aggregations identical,
so Spark computes the table once and reuses its shuffle for the second side.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.session import shared_dir


def side(own: str, other: str) -> Column:
    """Rows of one side of a shared count table: its own count is positive, the other is named too."""
    return (F.col(own) > 0) & (F.col(other) >= 0)


# Spark cuts files into parts of limited size, so the number of parts grows with the input.
TASKS_PER_PART = 8


def task_count(*inputs: DataFrame) -> int:
    """How many tasks should share an aggregation or sort of all rows of these inputs.

    With spark.sql.shuffle.partitions, a fixed number, each task's tables in memory
    would grow with the input. Stored tables are only planned for this, not read.
    """
    return TASKS_PER_PART * sum(rows.rdd.getNumPartitions() for rows in inputs)


@contextmanager
def shuffle_tasks(spark: SparkSession, least: int) -> Iterator[None]:
    """Shuffles of queries that start inside are dealt to this many tasks or more; Spark may still merge small ones.

    Unlike after a repartition by key, equal rows are combined before they are
    shuffled, so a key that comes very often doesn't fill one task.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(least, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """rows with a column of this name that numbers them from 0 without gaps in ascending order.

    The sort is spread over tasks. Each sorted part is counted and then starts
    where the one before it ends, so no task and no driver sees all rows.
    """
    shared_dir(rows.sparkSession)
    placed = rows.orderBy(*order).select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__at"))
    placed = placed.checkpoint()
    parts = placed.groupBy("__part").agg(F.count("*").alias("n"), F.min("__at").alias("first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("__part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("__shift"))
    return placed.join(F.broadcast(shifts), "__part").select(*rows.columns, (F.col("__at") + F.col("__shift")).alias(name))
