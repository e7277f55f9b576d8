"""Where jobs put what they write, and how a result is made durable once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.session import fresh_dir, shared_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The caller's folder, or a new one below the shared folder."""
    return out_dir if out_dir else fresh_dir(spark, job)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result once into the shared checkpoint folder and return it.

    Used before a result is both written and returned, so the work is not
    repeated; the checkpoint is reliable storage, so a lost executor does not
    force a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
