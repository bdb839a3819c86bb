"""Suggests lookup titles for played titles that have no slot length because they are spelt differently.

Two titles within a few edits of each other share most of their pairs of neighbouring characters.  Of each
title only the rarest pairs are joined, just so many that two close titles must have one in common,
and only the titles that meet are compared character by character.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 2


def _grams(title: str) -> Column:
    """The distinct pairs of neighbouring characters of a title."""
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(title) - (GRAM - 1)), lambda i: F.substring(title, i, F.lit(GRAM)))
    return F.array_distinct(F.when(F.char_length(title) >= GRAM, pairs).otherwise(F.array().cast("array<string>")))


def _keys(titles: DataFrame, frequency: DataFrame, edits: Column) -> DataFrame:
    """(title, key) with the rarest grams of each title; ``edits`` may separate it from a match.

    Edits can destroy every gram of a very short title; all of those meet under the empty key.
    """
    rows = titles.select("title", F.explode_outer(_grams("title")).alias("gram")).join(frequency, "gram", "left")
    ordered = rows.groupBy("title").agg(F.array_sort(F.collect_list(F.when(F.col("gram").isNotNull(), F.struct("n", "gram")))).alias("grams"))
    needed = (GRAM * edits).cast("int")
    short = F.when(F.size("grams") <= needed, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return ordered.select("title", F.explode(F.concat(F.slice("grams", 1, needed + 1)["gram"], short)).alias("key"))


def suggest_title_matches(playback: DataFrame, title_durations: DataFrame, max_share: float = 0.2) -> DataFrame:
    """The nearest lookup titles of each played title that the lookup lacks, with its plays and their slot lengths.

    Titles are compared in lower case.  A suggestion needs at most ``max_share`` edits for each character of the longer
    title; equally near ones are all given.
    """
    share = Fraction(max_share).limit_denominator(1000)
    if not 0 < share < Fraction(1, 2):
        raise ValueError("max_share must lie between 0 and one half")
    listed = title_durations.where("title is not null").groupBy(F.lower("title").alias("title")).agg(F.sort_array(F.collect_set(F.col("set_duration").cast("long"))).alias("set_durations"))
    played = playback.where("title is not null").groupBy(F.lower("title").alias("title")).agg(F.count("*").alias("playback_rows")).join(listed, "title", "left_anti")

    # The longer title of a pair has at most the played one's length / (1 - share).
    per_character = share / (1 - share)
    edits = lambda ratio: F.floor(F.char_length("title") * ratio.numerator / ratio.denominator)
    grams = played.select("title").unionByName(listed.select("title")).select(F.explode(_grams("title")).alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count("*").alias("n"))
    ours = _keys(played, frequency, edits(per_character))
    theirs = _keys(listed, frequency, edits(per_character / (1 - per_character))).withColumnRenamed("title", "suggestion")
    near = F.abs(F.char_length("title") - F.char_length("suggestion")) <= edits(per_character)
    pairs = ours.join(theirs, "key").where(near).select("title", "suggestion").distinct()
    # Counting stops once a pair is too far apart, which gives -1.
    most = edits(per_character).cast("int")
    pairs = pairs.withColumn("most", most).withColumn("distance", F.expr("levenshtein(title, suggestion, most)").cast("long")).where("distance >= 0")
    nearest = F.min("distance").over(Window.partitionBy("title"))
    longer = F.greatest(F.char_length("title"), F.char_length("suggestion"))
    # A nearer title that is itself too far rules out the others, so distances are compared first.
    close = pairs.withColumn("nearest", nearest)
    close = close.where((F.col("distance") == F.col("nearest")) & (F.col("distance") * share.denominator <= longer * share.numerator))
    return close.join(played, "title").join(listed.withColumnRenamed("title", "suggestion"), "suggestion").select("title", "suggestion", "distance", "playback_rows", "set_durations")
