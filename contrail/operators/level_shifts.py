"""Lasting shifts in the level of a series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def periods(rows: np.ndarray, total: np.ndarray, squares: np.ndarray, weight: float = 10.0) -> list[int]:
    """Where the periods of a series begin, given rows, sum and sum of squares of each of its days.

    Minimises the squared differences from the periods' means plus ``weight`` times the variance
    of the series times the logarithm of its rows for every cut; of equal totals the fewest cuts.
    """
    n, s, q = (np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for x in (rows, total, squares))
    spread = q[-1] - s[-1] ** 2 / n[-1]
    if spread <= 1e-9 * max(1.0, q[-1]):
        return [0]
    penalty = weight * spread / n[-1] * np.log(n[-1])
    tie = 1e-11 * spread
    best, cuts, origin = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    for end in range(1, len(n)):
        size, part = n[end] - n[:end], s[end] - s[:end]
        cost = best[:end] + q[end] - q[:end] - part * part / size
        cost[1:] += penalty
        near = np.flatnonzero(cost <= cost.min() + tie)
        k = near[(cuts[near] + (near > 0)).argmin()]
        best[end], cuts[end], origin[end] = cost[k], cuts[k] + (k > 0), k
    starts = [int(origin[-1])]
    while starts[-1]:
        starts.append(int(origin[starts[-1]]))
    return starts[::-1]


def level_periods(rows: DataFrame, series: list[str], day: str, value: str) -> DataFrame:
    """(*series, first_date, last_date, arrivals, mean): the periods of each series of ``value`` over ``day``.

    Spark adds up the days first, so a series takes one row per calendar day into its task,
    however many rows it has.
    """
    x = F.col(value).cast("double")
    centre = rows.agg(F.avg(x)).first()[0] or 0.0  # keeps the sums of squares small
    days = rows.groupBy(*series, day).agg(F.count(F.lit(1)).alias("n"), F.sum(x - centre).alias("s"), F.sum((x - centre) ** 2).alias("q"))

    def cut_series(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(day, ignore_index=True)
        starts = periods(found["n"].to_numpy(), found["s"].to_numpy(), found["q"].to_numpy())
        ends = [*starts[1:], len(found)]
        n, s = (np.add.reduceat(found[c].to_numpy(), starts) for c in ("n", "s"))
        out = {c: [found[c][0]] * len(starts) for c in series}
        return pd.DataFrame(out | {"first_date": found[day][starts].to_numpy(), "last_date": found[day][[e - 1 for e in ends]].to_numpy(),
                                   "arrivals": n, "mean": s / n + centre})

    names = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in series)
    return days.groupBy(*series).applyInPandas(cut_series, f"{names}, first_date date, last_date date, arrivals long, mean double")
