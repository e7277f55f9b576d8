"""Assignment of triples to catalogue events by video-id range (a range join).

The catalogue is normally a handful of rows. Its size is checked first:
- up to ``MAX_LOOP_ROWS`` ranges it is broadcast and each row is tested
  against every range next to the scan (a broadcast nested-loop join whose
  cost per row is a few comparisons);
- up to ``max_broadcast_rows`` ranges it is cut into video-id buckets and
  broadcast as a hash table, so each row probes one bucket;
- beyond that both sides are shuffled on the bucket (an equi-join).
No variant materialises all pairs of rows and ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.filters import with_video_id
from reelgraph.vocabulary import DEFAULT, Vocabulary

MAX_LOOP_ROWS = 64
MAX_BROADCAST_ROWS = 100_000
# Bucket width of the fallback join is chosen so that no range spans more
# than this many buckets.
MAX_BUCKETS_PER_RANGE = 64


def catalogue_fits_broadcast(ranges: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the catalogue has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return ranges.limit(max_rows + 1).count() <= max_rows


def tag_events(
    triples: DataFrame,
    ranges: DataFrame,
    vocab: Vocabulary = DEFAULT,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Pair each row with every event whose [lo, hi] holds its video id; add video_id and event.

    Rows in no range or without a video id drop out; a row in two overlapping
    ranges appears once per event.
    """
    tagged = with_video_id(triples, vocab)
    r = ranges.select(F.col("event"), F.col("lo").alias("__lo"), F.col("hi").alias("__hi"))
    if catalogue_fits_broadcast(ranges, min(MAX_LOOP_ROWS, max_broadcast_rows)):
        # Spark would put a null test below a plain comparison and extract every id again for it; here null is simply false.
        inside = F.coalesce(F.col("video_id").between(F.col("__lo"), F.col("__hi")), F.lit(False))
        return tagged.join(F.broadcast(r), inside).drop("__lo", "__hi")
    return _bucketed_range_join(tagged, r, catalogue_fits_broadcast(ranges, max_broadcast_rows))


def _bucketed_range_join(tagged: DataFrame, r: DataFrame, broadcast: bool) -> DataFrame:
    span = r.agg(F.max(F.col("__hi") - F.col("__lo") + 1).alias("span")).first()["span"] or 1
    width = max(1, -(-int(span) // MAX_BUCKETS_PER_RANGE))
    buckets = r.filter(F.col("__lo") <= F.col("__hi")).withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(F.col("__lo") / width), F.floor(F.col("__hi") / width))),
    )
    left = tagged.filter(F.col("video_id").isNotNull()).withColumn("__bucket", F.floor(F.col("video_id") / width))
    right = F.broadcast(buckets) if broadcast else buckets
    joined = left.join(right, "__bucket").filter(F.col("video_id").between(F.col("__lo"), F.col("__hi")))
    return joined.drop("__bucket", "__lo", "__hi")
