"""Join of texts that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(text: Column, length: Column, number: Column, edits: int, shift: Column) -> Column:
    """The piece of ``text`` that stands where segment ``number`` of a text of ``length`` stands, moved by ``shift``."""
    start, stop = F.floor(length * number / (edits + 1)), F.floor(length * (number + 1) / (edits + 1))
    at = (start + shift).cast("int")
    inside = (at >= 0) & (at + stop - start <= F.length(text))
    return F.when(inside, F.struct(length.alias("length"), number.alias("number"), F.substring(text, at + 1, (stop - start).cast("int")).alias("part")))


def similar_texts(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (``text``, ``similar``, ``distance``) of the texts of two one-column tables that at most ``edits`` letters,
    added, left out or replaced, tell apart. NULLs are similar to nothing; repeated texts count once.

    If a text is cut into one more segment than there are errors, one segment is unharmed and stands at most that many
    places from its own in the other text. Only texts that share such a segment are compared.
    """
    texts, others = (df.toDF("text").where("text IS NOT NULL").distinct() for df in (left, right))
    numbers, shifts = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))
    size, text = F.length("text"), F.col("text")
    own = F.transform(numbers, lambda number: _segment(text, size, number, edits, F.lit(0)))
    lengths = F.sequence(F.greatest(F.lit(0), size - edits), size + edits)
    near = F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(numbers, lambda number: F.transform(
        shifts, lambda shift: _segment(text, length, number, edits, shift))))))
    held = others.select(F.col("text").alias("similar"), F.explode(own).alias("segment"))
    asked = texts.select("text", F.explode(F.array_distinct(F.array_compact(near))).alias("segment"))
    pairs = asked.join(held, "segment").select("text", "similar").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "similar", edits)).where("distance >= 0")
