"""Filling in missing names and codes of raw flight rows from their other fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small, held_in_memory
from contrail.operators.lineage import cut
from contrail.operators.revisions import null_safe_match


def city_codes(raw: DataFrame) -> DataFrame:
    """(city, code) for every city text that stands beside exactly one airport code in all of ``raw``."""
    ends = raw.select(F.explode(F.array(
        F.struct(F.col("ORIGIN_CITY").alias("city"), F.col("ORIGIN").alias("code")),
        F.struct(F.col("DEST_CITY").alias("city"), F.col("DEST").alias("code")))).alias("end")).select("end.*")
    return (ends.where("city IS NOT NULL AND code IS NOT NULL").groupBy("city")
            .agg(F.min("code").alias("code"), F.max("code").alias("other")).where("code = other").drop("other"))


def repaired_rows(raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` in which a NULL airline, origin or destination could be filled in, filled in.

    The airline is named in ``AIRLINE_DOT`` before the last colon and blank; an airport follows
    from its city where only one code ever stands beside that. Other fields stay as they are.
    """
    named = F.nullif(F.regexp_extract("AIRLINE_DOT", r"(?s)^(.*): ", 1), F.lit(""))
    codes = broadcast_if_small(city_codes(raw))
    rows = raw.where("AIRLINE IS NULL OR ORIGIN IS NULL OR DEST IS NULL")
    for end in ("ORIGIN", "DEST"):
        known = codes.select(F.col("city").alias(f"_{end}_city"), F.col("code").alias(f"_{end}"))
        rows = rows.join(known, F.col(f"{end}_CITY") == F.col(f"_{end}_city"), "left")
    filled = {"AIRLINE": named, "ORIGIN": F.col("_ORIGIN"), "DEST": F.col("_DEST")}
    gained = [F.col(c).isNull() & value.isNotNull() for c, value in filled.items()]
    return rows.where(gained[0] | gained[1] | gained[2]).select(
        *(F.coalesce(F.col(c), filled[c]).alias(c) if c in filled else F.col(c) for c in raw.columns))


def not_among(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The ``rows`` that ``known``, a much larger table with the same columns, lacks; NULLs compare equal.

    Only ``rows`` are kept in memory while those of ``known`` pass by, which are never sorted.
    """
    met = cut(known.join(held_in_memory(rows), null_safe_match(known, rows, rows.columns), "left_semi"))
    return rows.join(held_in_memory(met), null_safe_match(rows, met, rows.columns), "left_anti")
