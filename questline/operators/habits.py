"""When a character's weekly play time changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.functions.time import parse_time

SEGMENTS = "character string, segment bigint, first_week date, weeks bigint, mean_seconds double"


def best_cuts(series: np.ndarray, strength: float = 3.0) -> list[int]:
    """Where to cut a series into level stretches: the first index of each stretch.

    The cuts minimise the squared differences from each stretch's mean, plus ``strength *
    v * ln(n)`` for each stretch after the first, with ``v`` the variance of the whole.
    Of equally good cuts the fewest win, then the earliest.
    """
    n = len(series)
    # Scaled, so that what counts as equal doesn't depend on the unit.
    values = (series - series.mean()) / (np.abs(series).max() or 1)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values * values))
    penalty = strength * squares[-1] / n * np.log(n)
    best: list[tuple[float, int, tuple[int, ...]]] = [(-penalty, 0, ())]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        costs = np.array([cost for cost, _, _ in best]) + np.maximum(spread, 0) + penalty
        lowest = costs.min()
        ties = np.flatnonzero(costs <= lowest + 1e-9)
        count, cuts = min((best[i][1] + 1, (*best[i][2], int(i))) for i in ties)
        best.append((lowest, count, cuts))
    return list(best[n][2])


def play_habit_changes(current: DataFrame, strength: float = 3.0) -> DataFrame:
    """Stretches of weeks in which each character's play time stayed on one level.

    Weeks run from Monday; those without a session between a character's first and last
    count as 0.  Spark adds up the weeks, so a task holds one number per calendar week.
    """
    week = F.to_date(F.date_trunc("week", parse_time("date"))).alias("week")
    weekly = current.select("character", week, "sessionDuration").where("week IS NOT NULL")
    weekly = weekly.groupBy("character", "week").agg(F.coalesce(F.sum("sessionDuration"), F.lit(0)).alias("seconds"))

    def segments(weeks: pd.DataFrame) -> pd.DataFrame:
        by_week = weeks.set_index(pd.to_datetime(weeks["week"]))["seconds"].sort_index()
        series = by_week.reindex(pd.date_range(by_week.index[0], by_week.index[-1], freq="7D"), fill_value=0)
        starts = best_cuts(series.to_numpy(float), strength)
        parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        return pd.DataFrame(
            {
                "character": weeks["character"].iloc[0],
                "segment": range(1, len(parts) + 1),
                "first_week": [part.index[0].date() for part in parts],
                "weeks": [len(part) for part in parts],
                "mean_seconds": [part.mean() for part in parts],
            }
        )

    return weekly.groupBy("character").applyInPandas(segments, SEGMENTS)
