"""Labels that are probably spellings of one name: an exact edit-distance join.

Labels are compared by a plain form of letters, marks and numbers. If a form turns
into another by few edits, and the longer one is cut into one more part than there
may be edits, then one part stands unchanged in the shorter one, near its old place.
So forms meet by their parts, and only those that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.filters import label_triples
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary

# A form may differ from a longer one in one character for each so many of the longer one.
CHARS_PER_EDIT = 5


def plain_form(label: Column) -> Column:
    """Lower case, with one space for each run of other characters than letters, marks and numbers."""
    return F.trim(F.regexp_replace(F.lower(label), r"[^\p{L}\p{M}\p{N}]+", " "))


def _lengths_that_meet(forms: DataFrame) -> DataFrame:
    """(length, longer): lengths of different forms that may be similar; a single form of its length doesn't meet itself."""
    lengths = forms.groupBy("length").agg(F.count("*").alias("n"))
    most = F.floor(F.col("length") * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1)).cast("int")
    reach = lengths.withColumn("longer", F.explode(F.sequence("length", most)))
    met = reach.join(lengths.select(F.col("length").alias("longer")), "longer")
    return met.filter((F.col("longer") > F.col("length")) | (F.col("n") > 1)).select("length", "longer")


def similar_forms(forms: DataFrame) -> DataFrame:
    """(one, two, distance): pairs of different forms within the allowed distance, from distinct rows (form).

    The work for a form grows with the cube of its length, but only for lengths that
    another form has or comes near.
    """
    forms = forms.withColumn("length", F.length("form")).filter(F.col("length") >= CHARS_PER_EDIT - 1)
    edits = F.floor(F.col("longer") / CHARS_PER_EDIT).cast("int")

    def start(part: Column) -> Column:
        return F.floor(part * F.col("longer") / (F.col("edits") + 1)).cast("int")

    def cut(rows: DataFrame, place: Column) -> DataFrame:
        """The text of each part's length that stands at a place."""
        return rows.withColumn("text", F.substring(F.col("form"), place + 1, start(F.col("part") + 1) - start(F.col("part"))))

    def parted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("edits", edits).filter("edits > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))

    longer = cut(parted(forms.withColumnRenamed("length", "longer")), start(F.col("part")))
    # Edits before a part move it by one place each, and so do edits behind it, counted from the end.
    shorter = parted(forms.join(F.broadcast(_lengths_that_meet(forms)), "length"))
    place, lack, behind = start(F.col("part")), F.col("length") - F.col("longer"), F.col("edits") - F.col("part")
    size = start(F.col("part") + 1) - place
    low = F.greatest(place - F.col("part"), place + lack - behind, F.lit(0))
    high = F.least(place + F.col("part"), place + lack + behind, F.col("length") - size)
    shorter = shorter.withColumn("low", low).withColumn("high", high).filter("low <= high")
    shorter = cut(shorter.withColumn("place", F.explode(F.sequence("low", "high"))), F.col("place"))

    key = ["longer", "part", "text"]
    met = longer.select(*key, "edits", F.col("form").alias("one")).join(shorter.select(*key, "length", F.col("form").alias("two")).distinct(), key)
    met = met.filter((F.col("length") < F.col("longer")) | (F.col("one") < F.col("two"))).select("one", "two", "edits").distinct()
    return met.withColumn("distance", F.levenshtein("one", "two")).filter("distance <= edits").select("one", "two", "distance")


def similar_labels(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(label, other_label, distance, terms, other_terms): pairs of labels whose forms are equal or similar.

    distance counts the edits between both forms, and terms the distinct subjects
    that carry a label. Labels without letters, marks and numbers are skipped.
    """
    shared_dir(triples.sparkSession)
    carried = label_triples(triples, vocab).select("s", "o").distinct().groupBy("o").agg(F.count("*").alias("terms"))
    labels = carried.withColumn("form", plain_form(F.col("o"))).filter("form != ''").checkpoint()
    near = similar_forms(labels.select("form").distinct().checkpoint())
    one, two = (labels.select(F.col("form").alias(side), F.struct("o", "terms").alias(f"of_{side}")) for side in ("one", "two"))
    pairs = near.join(one, "one").join(two, "two").select("of_one", "of_two", "distance")
    equal = one.join(two.withColumnRenamed("two", "one"), "one").filter("of_one.o < of_two.o").select("of_one", "of_two", F.lit(0).alias("distance"))
    first, last = F.least("of_one", "of_two"), F.greatest("of_one", "of_two")
    return pairs.unionByName(equal).select(
        first["o"].alias("label"), last["o"].alias("other_label"), "distance", first["terms"].alias("terms"), last["terms"].alias("other_terms")
    )
