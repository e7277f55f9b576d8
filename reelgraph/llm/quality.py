"""Quality rules: counts of words and repeats, and how far a text lies from its language.

Each document's histograms of character classes and of common words are held
against those of whole languages by Jensen-Shannon distance. A text near none of
them is rejected. The languages and their common words come from the documents
themselves; those in a language with too little text aren't judged this way. The
fewer words a text has, the farther chance alone takes it from its language, so the
limit for common words widens as texts get shorter. Texts of few characters aren't
compared by character classes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.common import let, named, saved, words

# How many of a language's most frequent words are compared.
COMMON_WORDS = 12
# With fewer words a language's shares are too uncertain to judge others by.
MIN_REFERENCE_WORDS = 5_000
# Language codes that name no language.
UNKNOWN = ("", "und")
# Character classes, removed one after the other; what is left forms a last class.
CLASSES = (r"\p{Ll}+", r"\s+", r"\p{Lu}+", r"[.,;:?'()\-]+", r"\p{N}+", r"\p{L}+")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Below so many characters their histogram says too little.
MIN_CHARS = 400
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25
# Divided by a text's words: the squared distance to expect between a random sample of so many words and its source.
# It is the mean of chi-squared, one for each common word, over 8 ln 2.
WORD_NOISE = COMMON_WORDS / (8 * math.log(2))


def repeated_words(found: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in the array found.

    Windows are compared by a 64-bit hash.
    """

    def marks(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def twins(marks: Column) -> Column:
        def near(i: Column) -> Column:
            return F.coalesce(F.get(marks, i)["hash"], F.lit(0))

        return F.filter(marks, lambda mark, i: (near(i - 1) == mark["hash"]) | (near(i + 1) == mark["hash"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(F.sort_array(let(marks(hashes), twins)["at"]), covered)).otherwise(0)

    windows = F.transform(found, lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)))
    return let(F.slice(windows, 1, F.greatest(F.size(found) - 2, F.lit(0))), count)


def class_counts(text: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    """Characters of each class in turn, the rest last."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, classes[0], ""),
        lambda rest: F.concat(F.array(F.length(text) - F.length(rest)), class_counts(rest, classes[1:])),
    )


def common_word_counts(found: Column, common: list[str]) -> Column:
    """How often each of the common words occurs in the array found, as a map of those that do."""

    def counts(present: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(present, "  "), F.lit(" "))
        return let(line, lambda line: let(F.array_distinct(present), lambda each: F.map_from_arrays(each, F.transform(each, times(line)))))

    def times(line: Column):
        """Remove a word from the line; the loss in length tells how often it stood there."""
        rest = lambda word: F.replace(line, F.concat(F.lit(" "), word, F.lit(" ")), F.lit(""))
        return lambda word: ((F.length(line) - F.length(rest(word))) / (F.length(word) + 2)).cast("int")

    return let(F.filter(F.transform(found, lambda w: F.lower(w)), lambda w: w.isin(common)), counts)


def word_references(docs: DataFrame) -> dict[str, dict[str, float]]:
    """The most frequent words of each language with enough text, and their shares of all its words.

    The driver receives COMMON_WORDS rows for each language at most.
    """
    known = docs.where(F.col("lang").isNotNull() & ~F.col("lang").isin(*UNKNOWN))
    counts = known.select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    # Signs and numbers belong to no language; they only count towards the total.
    word = F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+$"), F.lower("word")).alias("word")
    counts = saved(counts.select("lang", word, "n").groupBy("lang", "word").agg(F.sum("n").alias("n")), "quality-words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_REFERENCE_WORDS)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.where("word is not null").withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    references: dict[str, dict[str, float]] = {row["lang"]: {} for row in totals.collect()}
    for row in top.join(totals, "lang").orderBy("lang", "rank").collect():
        references[row["lang"]][row["word"]] = row["n"] / row["total"]
    return references


def tells_words_apart(shares: dict[str, float]) -> bool:
    """Whether a text without any of a language's common words lies beyond the limit from it."""
    others = 1 - sum(shares.values())
    half = others * math.log2(2 * others / (1 + others)) if others > 0 else 0
    return math.sqrt((math.log2(2 / (1 + others)) + half + 1 - others) / 2) > MAX_WORD_DISTANCE


def measured(docs: DataFrame, keep: list[str], common: list[str]) -> DataFrame:
    """Counts and histograms of each document, with the columns to keep as struct doc."""
    rows = docs.select(F.struct(*named(keep)).alias("doc"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    # A line counts as repeated if it has a word and equals an earlier one.
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return rows.withColumn("words", words(F.col("text"))).select(
        "doc",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        class_counts(F.col("text")).alias("classes"),
        common_word_counts(F.col("words"), common).alias("common"),
    )


def class_references(found: DataFrame, languages: list[str]) -> list[list[float]]:
    """The shares of the character classes over all documents of each language."""
    sums = [F.sum(F.col("classes")[i]).alias(f"class{i}") for i in range(len(CLASSES) + 1)]
    rows = found.where(F.col("lang").isin(languages)).groupBy("lang").agg(*sums).orderBy("lang").collect()
    return [[n / max(1, sum(row[1:])) for n in row[1:]] for row in rows]


def divergence(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between a histogram and reference shares."""

    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    total = F.greatest(F.aggregate(counts, F.lit(0), lambda a, b: a + b), F.lit(1))
    terms = let(
        total, lambda n: F.zip_with(counts, shares, lambda c, q: let(c / n, lambda p: half(p, q) + half(q, p)))
    )
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def nearest_words(references: list[dict[str, float]]) -> Column:
    """Distance of a document's common words to the nearest language, each compared by its own words and all others."""

    def distance(reference: Column) -> Column:
        counts = F.transform(reference["words"], lambda w: F.coalesce(F.try_element_at("common", w), F.lit(0)))
        others = lambda c: F.col("n_words").cast("int") - F.aggregate(c, F.lit(0), lambda a, b: a + b)
        return divergence(let(counts, lambda c: F.concat(c, F.array(others(c)))), reference["shares"])

    known = [
        F.struct(F.lit([*shares]).alias("words"), F.lit([*shares.values(), 1 - sum(shares.values())]).alias("shares"))
        for shares in references
    ]
    return F.array_min(F.transform(F.array(*known), distance)) if known else F.lit(None).cast("double")


def judged(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each document's counts, distances to the nearest language and verdict, with struct doc.

    The counts are written once, since references need all documents before any
    can be judged. Null texts count as empty and fail, as all texts under
    MIN_WORDS do. A distance is null, and only the other rules decide, where the
    document's language has no reference for it. Documents that name no language
    are held against all. Repeated rows are judged alike.
    """
    by_language = word_references(docs)
    telling = {language: shares for language, shares in by_language.items() if tells_words_apart(shares)}
    found = saved(measured(docs, keep, sorted(set().union(*telling.values()))), "quality")
    classes = [F.lit(shares) for shares in class_references(found, [*by_language])]
    nearest_class = F.array_min(F.transform(F.array(*classes), lambda s: divergence(F.col("classes"), s))) if classes else F.lit(None).cast("double")

    def applies(languages: dict[str, dict[str, float]]) -> Column:
        return F.coalesce(F.col("lang"), F.lit("")).isin(*UNKNOWN, *languages)

    found = found.withColumn("class_distance", F.when(applies(by_language), nearest_class))
    found = found.withColumn("word_distance", F.when(applies(telling), nearest_words([*telling.values()])))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = ((F.col("n_chars") >= MIN_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        F.pow("word_distance", F.lit(2)) > MAX_WORD_DISTANCE**2 + WORD_NOISE / F.greatest("n_words", F.lit(1))
    )
    return found.withColumn("base_failed", failed).withColumn("kept", ~(failed | F.coalesce(far, F.lit(False))))


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of each document, by doc_id."""
    return judged(docs, ["doc_id"]).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judged(docs, docs.columns).where("kept").select("doc.*")
