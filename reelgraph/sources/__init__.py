"""Readers and writers: N-Triples lines, Parquet tables, text folders."""
