"""Replacing airline and city names by those of the registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small


def current_names(carriers: DataFrame) -> DataFrame:
    """(airline_code, name): the name in effect last; an open end is latest, an open start earliest."""
    order = F.struct(F.col("valid_to").isNull(), "valid_to", "valid_from", "airline_name")
    return carriers.where("airline_code IS NOT NULL").groupBy("airline_code").agg(F.max_by("airline_name", order).alias("name"))


def with_register_names(silver: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Cleaned rows with register names and ``unknown``, the columns whose code no register has.

    ``unknown`` is an array of (column, code); rows where it is empty are fully conformed.
    """
    cities = airports.where("airport_code IS NOT NULL").groupBy("airport_code").agg(F.max("city_name").alias("name"))
    out, unknown = silver, []
    for code, name, register in (("airline_code", "airline", current_names(carriers)),
                                 ("origin", "origin_city", cities), ("dest", "dest_city", cities)):
        known = broadcast_if_small(register.toDF(f"_code_{code}", f"_name_{code}"))
        out = out.join(known, F.col(code) == F.col(f"_code_{code}"), "left")
        found = F.col(f"_code_{code}").isNotNull()
        out = out.withColumn(name, F.when(found, F.col(f"_name_{code}")).otherwise(F.col(name)))
        unknown.append(F.when(~found, F.struct(F.lit(code).alias("column"), F.col(code).alias("code"))))
    return out.select(*silver.columns, F.filter(F.array(*unknown), lambda x: x.isNotNull()).alias("unknown"))
