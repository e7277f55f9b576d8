"""Readers for the Parquet tables that the jobs take as input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def media_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested triple store: s, p, o."""
    return read_table(spark, tables_dir, "media_triples").select("s", "p", "o")


def annotation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed N-Triples lines: line_id, source, line_no, value, landed_at."""
    return read_table(spark, tables_dir, "annotation_lines")


def event_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event catalogue: event, lo, hi (video-id range, both ends inclusive)."""
    return read_table(spark, tables_dir, "event_ranges").select("event", "lo", "hi")


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller's column list for count matrices: pos, name."""
    return read_table(spark, tables_dir, "feature_columns").select("pos", "name")


def class_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller's column list for class matrices: pos, name."""
    return read_table(spark, tables_dir, "class_columns").select("pos", "name")


def shot_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External per-shot object counts: shot, model, counts."""
    return read_table(spark, tables_dir, "shot_histograms")
