"""Pairs of similar texts, found without comparing every text with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3


def text_parts(text: Column) -> Column:
    """The different runs of three neighbouring characters of a text, lower-cased; a shorter text is its own part."""
    low = F.lower(text)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(low) - RUN + 1)), lambda k: F.substring(low, k, F.lit(RUN)))
    return F.array_distinct(runs)


def similar_pairs(texts: DataFrame, names: DataFrame, min_similarity: float) -> DataFrame:
    """(text, name, similarity) for the rows of two one-column tables that share enough of their parts.

    ``similarity`` is the number of parts in both over the number in either. With their parts in
    order of rarity, two texts that are similar enough share one of the first few of each, so
    only texts that meet there are compared.
    """
    sides = [side.toDF("text").distinct().withColumn("parts", text_parts(F.col("text"))) for side in (texts, names)]
    each = [side.select("text", F.explode("parts").alias("part")) for side in sides]
    rarity = each[0].unionByName(each[1]).groupBy("part").agg(F.count(F.lit(1)).alias("uses"))
    # A similar text has at least this share of a text's parts; one of the others and one more suffice.
    leading = F.size("parts") - F.ceil(F.size("parts") * min_similarity - 1e-9) + 1
    text, name = (
        rows.join(rarity, "part").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("uses", "part"))).alias("ordered"))
        .select("text", F.col("ordered.part").alias("parts")).select("text", "parts", F.explode(F.slice("parts", F.lit(1), leading.cast("int"))).alias("key"))
        .alias(side) for rows, side in zip(each, ("text", "name")))
    met = text.join(name, "key").select(F.col("text.text").alias("text"), F.col("name.text").alias("name"),
                                        F.col("text.parts").alias("a"), F.col("name.parts").alias("b")).distinct()
    both = F.size(F.array_intersect("a", "b"))
    return met.withColumn("similarity", both / (F.size("a") + F.size("b") - both)).where(
        F.col("similarity") >= min_similarity).select("text", "name", "similarity")
