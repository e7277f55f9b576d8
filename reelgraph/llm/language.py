"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with every
dictionary, and the language whose dictionary leaves the fewest bytes is chosen.
If the runner-up comes close, the choice isn't accepted.
"""

from __future__ import annotations

import functools
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sample documents for each language, and characters taken from each.
SAMPLES, SAMPLE_CHARS = 512, 1_024
# Whole texts are compressed in blocks, so that a long text can't serve as its own dictionary.
BLOCK_BYTES = 4_096
LEVEL = 3
# Least lead over the runner-up, as a share of the runner-up's bytes.
MIN_MARGIN = 0.02
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text in lower case with single spaces for everything but letters."""
    return NOT_LETTERS.sub(" ", text.lower()).encode()


def learn(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text for each language of the column lang.

    The sample is bounded: in each language, documents are dealt into as many
    buckets as samples by a hash of doc_id, and chars characters of one document of
    each bucket are taken, from a place that the hash draws. Rows without lang or text are left out.
    """
    known = labelled.where("lang is not null and text is not null")
    draw = F.xxhash64("doc_id")
    bucket = F.pmod(draw, F.lit(samples))
    chosen = known.select("lang", draw.alias("draw")).groupBy("lang", F.pmod("draw", F.lit(samples)).alias("bucket"))
    chosen = chosen.agg(F.min("draw").alias("draw")).select(F.col("lang").alias("of_lang"), F.col("draw").alias("of_draw"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    rows = known.select("lang", draw.alias("draw"), bucket.alias("bucket"), F.substring(F.col("text"), start, F.lit(chars)).alias("text"))
    rows = rows.join(F.broadcast(chosen), (F.col("lang") == F.col("of_lang")) & (F.col("draw") == F.col("of_draw")))
    rows = rows.groupBy("lang", "bucket").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "bucket").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {language: letters(" ".join(found)) for language, found in texts.items()}


@functools.lru_cache(maxsize=2)
def compressors(samples: tuple[tuple[str, bytes], ...]) -> dict:
    """A compressor for each language, kept from batch to batch."""
    import zstandard

    found = {}
    for language, text in samples:
        dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        found[language] = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False
        )
    return found


def sizes(text: str, by_language: dict) -> list[tuple[int, str]]:
    """Compressed bytes of the whole text and language, smallest first; ties go to the first language by name."""
    data = letters(text)
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return sorted((sum(len(c.compress(block)) for block in blocks), language) for language, c in by_language.items())


def identify(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The columns of docs as struct doc, with lang_pred, score (0 to 1) and accepted.

    Only text decides. Null texts and texts without a letter are `und`, with score
    0, and not accepted; so are all texts if nothing was learnt. The score is the
    lead over the runner-up on a scale on which min_margin gives one half.
    """
    languages = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        by_language = compressors(languages)
        found = []
        for text in texts:
            if not by_language or text is None or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            ranked = sizes(text, by_language)
            lead = 1.0 if len(ranked) == 1 else 1 - ranked[0][0] / ranked[1][0]
            found.append((ranked[0][1], lead / (lead + min_margin) if lead else 0.0))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("doc"), predict("text").alias("found"))
    accepted = (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= 0.5)
    return rows.select("doc", "found.lang_pred", "found.score", accepted.alias("accepted"))


def held_out(docs: DataFrame) -> DataFrame:
    """docs with held_out: a fixed quarter, by doc_id, from which nothing is learnt."""
    quarter = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    return docs.withColumn("held_out", quarter)


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and accepted of every document, learnt from those not held out."""
    rows = held_out(docs.select("doc_id", "text", "lang"))
    found = identify(rows.select("doc_id", "held_out", "text"), learn(rows.where("not held_out")))
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score", "accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with their columns unchanged."""
    samples = learn(held_out(docs.select("doc_id", "text", "lang")).where("not held_out"))
    return identify(docs, samples).where("accepted").select("doc.*")
