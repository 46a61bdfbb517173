"""Additive effects: how much of a mean each category accounts for, all taken together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def additive_effects(rows: DataFrame, value: str, factors: list[str], penalty: float = 10.0) -> tuple[float, list[dict]]:
    """The overall level and one {category: effect} for each factor that explain ``value`` best.

    Minimises the squared differences of the rows from level + effects, plus ``penalty`` times
    the squared effects. Null categories count as one. Spark adds the rows up for each
    combination of categories; only those totals reach the driver, so the work there depends
    on the number of codes in use and not on the number of rows. Without rows the level is 0.
    """
    totals = rows.where(F.col(value).isNotNull()).groupBy(*factors).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).cast("double").alias("_sum")).toPandas()
    if totals.empty:
        return 0.0, [{} for _ in factors]
    columns, names, size = [np.zeros(len(totals), int)], [], 1
    for factor in factors:
        code, known = totals[factor].factorize(use_na_sentinel=False)
        columns.append(code + size)
        names.append([None if x != x else x for x in known])
        size += len(known)
    normal, right = np.zeros((size, size)), np.zeros(size)
    for a in columns:
        np.add.at(right, a, totals["_sum"])
        for b in columns:
            np.add.at(normal, (a, b), totals["_n"])
    normal[np.arange(1, size), np.arange(1, size)] += penalty
    found = np.linalg.solve(normal, right).tolist()
    effects = iter(found[1:])
    return found[0], [{name: next(effects) for name in group} for group in names]
