"""Token counts of whole texts under a public tokenizer.

A tokenizer that splits at white space never lets a token reach from a
non-blank character over a following blank. That is a safe boundary: a text cut
there gives the same tokens piece by piece as it gives whole. Texts are cut at
all of these, each distinct piece is encoded once, and only lengths leave the
encoder. Long texts therefore need no more memory than short ones.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# An encoder forgets its pieces when they hold more characters than this; a piece counts as some more than it has.
MAX_KNOWN, EXTRA = 24_000_000, 50
BATCH_CHARS = 8_000_000


class Encoder:
    """Remembers what each piece of text encodes to, within a bounded memory."""

    def __init__(self, path: str, value: Callable) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.known: dict = {}
        self.size = 0

    def learn(self, pieces: set[str]) -> dict:
        """Encode the pieces not seen before; returns the table of all that are known."""
        if self.size > MAX_KNOWN:
            self.known, self.size = {}, 0
        new = [p for p in pieces if p not in self.known]
        self.size += sum(map(len, new)) + EXTRA * len(new)
        for start in range(0, len(new), 10_000):
            self.known.update(self.encoded(new[start : start + 10_000]))
        return self.known

    def encoded(self, pieces: list[str]) -> Iterator[tuple[str, object]]:
        """Each piece with what it encodes to, in any order."""
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return zip(pieces, map(self.value, found), strict=True)


@functools.cache
def length_encoder(path: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return Encoder(path, len)


def balanced(sizes: pd.Series, limit: int) -> Iterator[slice]:
    """Consecutive row ranges of about equal total size; a larger row stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of a text, 0 for null; tokenizer is the path of a tokenizers .json file.

    The tokenizer must split at white space, as byte-level and word tokenizers do.
    Strings of special tokens inside a text count as the library's default has it.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = length_encoder(tokenizer)
        for texts in batches:
            texts = texts.fillna("")
            counts: list[int] = []
            for rows in balanced(texts.str.len(), BATCH_CHARS):
                pieces = [PIECE.findall(text) for text in texts.iloc[rows]]
                known = encoder.learn(set().union(*pieces))
                counts += [sum(map(known.__getitem__, found)) for found in pieces]
            yield pd.Series(counts, dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than limit tokens.

    Null texts count as empty. Repeated rows stay repeated, and an empty table
    gives an empty result. Other columns of docs are neither read nor returned.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
