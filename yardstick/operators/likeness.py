"""Likeness of services by the words in their names, rare words counting more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("reporting_agency", "service")


def words(*texts: str) -> Column:
    """Distinct lower-case runs of letters and digits, of any script, in several columns."""
    joined = F.lower(F.concat_ws(" ", *texts))
    return F.array_distinct(F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def suggest_units(unmapped: DataFrame, crosswalk: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` likeliest budget units for every service.

    ``unmapped`` holds services without a unit and ``crosswalk`` is the usable
    crosswalk.  Likeness is the weight of the words that two services share as
    a part of the weight of all their words.  Each service is compared with
    the mapped ones that share a word with it, found through an index of
    words, and never with itself; so the mapped services test the suggestions.
    """
    mapped = crosswalk.select(*PAIR).distinct()
    pairs = unmapped.select(*PAIR, F.lit(False).alias("mapped")).distinct().unionByName(mapped.withColumn("mapped", F.lit(True)))
    indexed = pairs.withColumn("word", F.explode(words(*PAIR)))
    total = pairs.agg(F.count(F.lit(1)).alias("pairs"))
    weights = indexed.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(total))  # one row
    weights = weights.select("word", F.log(1 + F.col("pairs") / F.col("n")).alias("weight"))
    indexed = indexed.join(weights, "word")
    sums = indexed.groupBy(*PAIR).agg(F.sum("weight").alias("all"))
    known = indexed.where("mapped").select("word", F.struct(*PAIR).alias("other"))
    shared = (
        indexed.join(known, "word")
        .where(F.struct(*PAIR) != F.col("other"))
        .groupBy(*PAIR, "mapped", "other")
        .agg(F.sum("weight").alias("shared"))
        .join(sums, list(PAIR))
        .join(sums.select(F.struct(*PAIR).alias("other"), F.col("all").alias("others")), "other")
    )
    likeness = F.round(F.col("shared") / (F.col("all") + F.col("others") - F.col("shared")), 6)
    units = crosswalk.select(F.struct(*PAIR).alias("other"), "agency_code", "unit_code").distinct()
    best = (
        shared.withColumn("likeness", likeness)
        .join(units, "other")
        .groupBy(*PAIR, "mapped", "agency_code", "unit_code")
        .agg(F.max("likeness").alias("likeness"))
        .where(F.col("likeness") > 0)
    )
    order = Window.partitionBy(*PAIR).orderBy(F.desc("likeness"), "agency_code", "unit_code")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    right = crosswalk.select(*PAIR, "agency_code", "unit_code", F.lit(True).alias("right")).distinct()
    return ranked.join(right, [*PAIR, "agency_code", "unit_code"], "left").select(
        *PAIR,
        "mapped",
        "rank",
        "agency_code",
        "unit_code",
        "likeness",
        F.when(F.col("mapped"), F.coalesce("right", F.lit(False))).alias("correct"),
    )
