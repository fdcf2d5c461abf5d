"""Join of short texts by edit distance, without comparing all pairs.

An edit changes at most three of a text's trigrams. Two texts within ``k`` edits
therefore share one of their first ``3k + 1`` distinct trigrams, in any order common to both
sides. Rare trigrams come first in it, so few pairs meet that aren't similar, also where
many texts share an ending such as "(Live)".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Trigrams are counted by hash in a table of at most this size, which is broadcast.
COUNTERS = 1 << 16


def allowed_edits(text: Column) -> Column:
    """A quarter of the characters, and two at most."""
    return F.least(F.lit(MAX_EDITS), F.floor(F.length(text) / 4)).cast("int")


def _trigrams(text: Column) -> Column:
    # Marks that stand for the text's start and end give short texts enough trigrams.
    padded = F.concat(F.lit("\x01\x01"), text, F.lit("\x02\x02"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) + 2), lambda i: F.substring(padded, i, F.lit(3))))


def _counter(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(COUNTERS)).alias("counter")


def _rarest(texts: DataFrame, name: str, counts: DataFrame, edits: Column) -> DataFrame:
    """The trigrams by which a text is looked up, one per row."""
    grams = texts.select(name, F.explode(_trigrams(F.col(name))).alias("gram")).withColumn("counter", _counter(F.col("gram")))
    ranked = grams.join(F.broadcast(counts), "counter", "left").groupBy(name).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram"))).alias("grams")
    )
    return ranked.select(name, F.explode(F.slice("grams", F.lit(1), edits * 3 + 1)).alias("found")).select(name, "found.gram")


def closest_texts(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For each text of ``wanted``, the texts of ``known`` with the fewest edits: (wanted, known, distance).

    Both tables have one column, ``wanted`` and ``known``. Texts that need more than the allowed
    edits aren't similar; ties all stay. NULLs match nothing, repeated texts count once.
    """
    wanted, known = wanted.dropna().distinct(), known.dropna().distinct()
    same = wanted.join(known, F.col("wanted") == F.col("known")).select("wanted", "known", F.lit(0).alias("distance"))
    others = wanted.join(known, F.col("wanted") == F.col("known"), "left_anti").where(allowed_edits(F.col("wanted")) > 0)

    counts = known.select(F.explode(_trigrams(F.col("known"))).alias("gram")).groupBy(_counter(F.col("gram"))).agg(F.count(F.lit(1)).alias("n"))
    lengths = F.explode(F.sequence(F.length("wanted") - MAX_EDITS, F.length("wanted") + MAX_EDITS)).alias("size")
    left = _rarest(others, "wanted", counts, allowed_edits(F.col("wanted"))).select("wanted", "gram", lengths)
    right = _rarest(known, "known", counts, F.lit(MAX_EDITS)).withColumn("size", F.length("known"))
    pairs = left.join(right, ["gram", "size"]).select("wanted", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("wanted", "known", MAX_EDITS))
    near = near.where((F.col("distance") >= 0) & (F.col("distance") <= allowed_edits(F.col("wanted"))))
    least = near.groupBy("wanted").agg(F.min("distance").alias("distance"))
    return same.unionByName(near.join(least, ["wanted", "distance"]))
