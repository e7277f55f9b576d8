"""Ingest of N-Triples text lines into an (s, p, o) table.

A line's terms are the successive leftmost matches of ``<\\S*>|_:\\S*|".*"``:
IRIs, blank nodes and greedy literals, delimiters kept. The first three are
s, p and o; language tags, datatypes and further terms are dropped. A line
with fewer than three terms (a prefix declaration, a cut line, an empty line)
becomes the row ('ERROR', 'ERROR', 'ERROR'), so that no line is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Term pattern of a statement line: IRI, blank node or greedy literal.
TERM_PATTERN = r'<\S*>|_:\S*|".*"'
ERROR = "ERROR"


def line_terms(value: Column) -> Column:
    """Array of the terms of a line, in order."""
    return F.regexp_extract_all(value, F.lit(TERM_PATTERN), 0)


def parse_lines(lines: DataFrame, value: str = "value", on_error: str = "keep") -> DataFrame:
    """Add s, p, o parsed from the text column ``value`` and drop that column.

    on_error: 'keep' turns unparsable lines into ERROR rows, 'drop' removes
    them and 'fail' raises on the first one (checked on the data, so it runs a job).
    """
    if on_error not in ("keep", "drop", "fail"):
        raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}")
    terms = line_terms(F.col(value))
    ok = F.size(terms) >= 3
    parsed = lines.withColumn("__terms", terms).withColumns(
        {
            name: F.when(F.size("__terms") >= 3, F.get(F.col("__terms"), i)).otherwise(F.lit(ERROR))
            for i, name in enumerate(("s", "p", "o"))
        }
    )
    if on_error == "drop":
        parsed = parsed.filter(F.size("__terms") >= 3)
    elif on_error == "fail":
        bad = lines.filter(~ok).limit(1).collect()
        if bad:
            raise ValueError(f"unparsable N-Triples line: {bad[0][value]!r}")
    return parsed.drop("__terms", value)


def read_ntriples(spark: SparkSession, path: str | list[str], on_error: str = "keep") -> DataFrame:
    """Read N-Triples text files (one statement per line) into (s, p, o)."""
    return parse_lines(spark.read.text(path), "value", on_error)


def parse_landed_lines(lines: DataFrame, on_error: str = "keep") -> DataFrame:
    """Parse a landed-lines table, keeping its provenance columns.

    Output: line_id, source, line_no, landed_at, s, p, o.
    """
    cols = [c for c in ("line_id", "source", "line_no", "landed_at") if c in lines.columns]
    return parse_lines(lines.select(*cols, "value"), "value", on_error).select(*cols, "s", "p", "o")
