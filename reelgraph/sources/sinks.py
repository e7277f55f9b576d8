"""Writers for results: text folders (one record per line) and Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tuple_line(*cols: str | Column) -> Column:
    """Render strings as one text line '(a,b,c)'; a missing one is written as null, so that every line has all fields."""
    fields = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))


def _as_text(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(c))
    return F.col(c).cast("string")


def render_tuples(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One column 'line' holding each row rendered as '(a,b,...)'; nested values are written as JSON."""
    cols = cols or df.columns
    return df.select(tuple_line(*[_as_text(df, c) for c in cols]).alias("line"))


def write_text(df: DataFrame, path: str, single_file: bool = False, mode: str = "error",
               partition_by: list[str] | None = None) -> None:
    """Write a one-string-column DataFrame (plus partition columns) as a text folder.

    single_file=True funnels all rows through one writer task; leave it off for
    large outputs. An existing folder is an error unless mode says otherwise.
    """
    data_cols = [c for c in df.columns if c not in (partition_by or [])]
    if len(data_cols) != 1:
        raise ValueError(f"write_text needs one data column, got {data_cols}")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_table(df: DataFrame, path: str, mode: str = "error",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
