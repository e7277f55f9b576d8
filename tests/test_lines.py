"""Ingest of N-Triples lines: the first three terms, or an ERROR row."""

import pytest

from reelgraph.sources.lines import parse_landed_lines, parse_lines

CASES = [
    ('<a> <b> "x y"@en .', ("<a>", "<b>", '"x y"')),
    ('<a> <b> "5"^^<int> .', ("<a>", "<b>", '"5"')),
    ("_:n1 <b> _:n2.", ("_:n1", "<b>", "_:n2.")),
    ("<a> <b> <c> <g> .", ("<a>", "<b>", "<c>")),
    ("# <a> <b> <c> .", ("<a>", "<b>", "<c>")),
    ('<a> <b> "x" . # "y"', ("<a>", "<b>", '"x" . # "y"')),
    ("\t  <a> <b> <c> .\r", ("<a>", "<b>", "<c>")),
    ("<a><b><c>.", ("ERROR", "ERROR", "ERROR")),
    ("@prefix m: <x> .", ("ERROR", "ERROR", "ERROR")),
    ("", ("ERROR", "ERROR", "ERROR")),
    ("<a> <b>", ("ERROR", "ERROR", "ERROR")),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    got = {r["i"]: (r["s"], r["p"], r["o"]) for r in parse_lines(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_drop_and_fail(spark):
    df = spark.createDataFrame([("<a> <b> <c> .",), ("@prefix m: <x> .",)], "value string")
    assert parse_lines(df, on_error="drop").count() == 1
    with pytest.raises(ValueError):
        parse_lines(df, on_error="fail")


def test_landed_lines_keep_provenance(spark):
    # Made-up landed lines, with a repeated delivery of the same line.
    rows = [(1, "f.nt", 1, "<a> <b> <c> .", "2026-03-02 00:00:00"), (2, "f.nt", 1, "<a> <b> <c> .", "2026-03-03 00:00:00"),
            (3, "f.nt", 2, "", "2026-03-02 00:00:01")]
    df = spark.createDataFrame(rows, "line_id long, source string, line_no long, value string, landed_at string")
    out = parse_landed_lines(df.withColumn("landed_at", df.landed_at.cast("timestamp")))
    assert out.columns == ["line_id", "source", "line_no", "landed_at", "s", "p", "o"]
    assert sorted((r.line_id, r.s) for r in out.collect()) == [(1, "<a>"), (2, "<a>"), (3, "ERROR")]
