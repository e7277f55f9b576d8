"""The quality classifier on held-out documents and odd rows."""

import os
import zlib

import numpy as np

from reelgraph.llm import quality_model
from reelgraph.llm.common import read


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    rows = quality_model.score_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    ranked = np.mean([g > b for g in good for b in bad])
    assert ranked > 0.95 and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_labels_of_held_out_documents_change_nothing(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    third = "crc32(cast(doc_id as string)) % 3 = 1"
    flipped = labels.selectExpr("doc_id", f"if({third}, 1 - quality, quality) as quality")
    scores = [{r["doc_id"]: r["score"] for r in quality_model.score_documents(docs, some).collect()} for some in (labels, flipped)]
    assert scores[0].keys() == scores[1].keys() and all(abs(scores[1][i] - s) < 1e-9 for i, s in scores[0].items())


def test_odd_rows_have_scores(spark):
    # Made-up texts: null, empty, blank, repeated and very long ones.
    texts = [None, "", " \n ", "word", "word", "x" * 200_000, "so it goes. " * 20_000, "%%% &&&", "\x00 漢字"]
    docs = spark.createDataFrame([(i // 2, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(5)] + [(1, None, "x"), (0, 7, "x")], "doc_id long, quality int, text string")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        rows = quality_model.score_documents(docs, known).collect()
        assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert quality_model.score_documents(docs.limit(0), labels).count() == 0
