"""Word rules, table readers and lineage cuts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.session import fresh_dir

BLANKS = " \t\n\x0b\f\r"
# Tasks over which the rows of one frequent key may be spread.
PARTS = 1024


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write df below the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread of one
    file instead of a recompute of everything before it.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named(columns: Iterable[str]) -> list[Column]:
    """Columns by name, whatever characters the names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in columns]


def words(text: Column) -> Column:
    """The runs of characters other than space, tab and line breaks; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def let(value: Column, use) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def part_of(column: str) -> Column:
    """One of PARTS parts, the same for equal values."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")
