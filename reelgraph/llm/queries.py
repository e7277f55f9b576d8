"""The corpus operators applied to whole tables: each query takes a session and a folder of tables.

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import alignment, html_text, language, mixing, packing, quality, quality_model, search, sharding, simhash, tokens
from reelgraph.llm.common import read, saved


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return tokens.count_tokens(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens, with a checksum of its ids.

    Pieces are written before they are packed, so that a task needs one Python worker at a time.
    """
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"))


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into as few sequences as best-fit finds."""
    return packed_documents(read(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read(spark, sf_dir, "pages"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return search.top_products(read(spark, sf_dir, "embeddings"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, judged by its text."""
    return language.predict_languages(read(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether it is kept."""
    return quality.quality_report(read(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document among 24 shards."""
    return sharding.place_documents(read(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix of sources by weight takes."""
    return mixing.mix_report(read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return quality_model.score_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.alignment_report(read(spark, sf_dir, "documents"), *files)
