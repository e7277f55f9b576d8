"""Token alignment against a plain walk over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelgraph.llm import alignment
from reelgraph.llm.common import read

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made-up texts: odd blanks, control strings, letters beyond both vocabularies, the mark that stands for a space, long text without blanks.
ODD = [
    None, "", " ", "  a  b ", "a\n b\n\n c\t", "\n", "<|endoftext|> <s> x</s>", "a▁b c", "　x  y\x85", "Grüße 한국어 \U0001f600\U0001f600 don't",
    "漢字かな" * 300, "x" * 5000, "a\x00b \x1c c", "ab" * 40 + " " * 70 + "\n \n" + "q.", "same text", "same text", " lead", "trail \n",
]


def plain(texts, paths):
    """The report of each text, from tokens of whole texts compared one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    entries = {i: token for token, i in a.get_vocab().items()}
    rows, documents = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(alignment.BYTE_OF[c] for c in entries[i]) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        groups, at_a, at_b = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
            groups.append((at_a, to_a, at_b, to_b))
            at_a, at_b = to_a, to_b
        links = [
            (ids_a[i], ids_b[j])
            for a0, a1, b0, b1 in groups
            for i in range(a0, a1)
            for j in range(b0, b1)
            if max(ends_a[i] - len(bytes_a[i]), ends_b[j] - len(bytes_b[j])) < min(ends_a[i], ends_b[j])
        ]
        line = ";".join(",".join(map(str, ids_a[a0:a1])) + "|" + ",".join(map(str, ids_b[b0:b1])) for a0, a1, b0, b1 in groups)
        rows.append((len(ids_a), len(ids_b), [hashlib.sha256(line.encode()).hexdigest(), len(groups)], links))
        documents.update(set(links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [
        (n_a, n_b, found[1] if found else 0, len(links), found[0] if found else "", sum(documents[k] == best[k[0]] for k in links), sum(documents[k] for k in links))
        for n_a, n_b, found, links in rows
    ]


def test_report_equals_plain_walk(spark, data_root):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]
    docs = read(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(-i, text) for i, text in enumerate(ODD, 1)], "doc_id long, text string")
    rows = docs.union(odd).withColumn("links", F.lit("own"))
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    want = sorted((i, *found) for i, found in zip(texts, plain(texts.values(), paths), strict=True))
    got = alignment.alignment_report(rows, *paths)
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, alignment.alignment_report(rows, *paths, max_broadcast=0).collect())) == want
    assert alignment.alignment_report(rows.limit(0), *paths).count() == 0


def test_shared_cuts_of_random_ends():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 10, 500):
        for _ in range(50):
            a, b = ([*sorted(rng.choice(size, rng.integers(0, size), replace=False).tolist()), size] for _ in "ab")
            want = [[a.index(end) + 1, b.index(end) + 1] for end in sorted({*a} & {*b})]
            for known in ([want[-1]], want[:: -2][::-1]):
                assert alignment.shared_cuts(np.array(a), np.array(b), np.array(known)).tolist() == want
