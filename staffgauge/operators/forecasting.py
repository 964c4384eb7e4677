"""Weekly hours forecast per person, learned from each person's own history.

Weekly hours are summed in Spark; each person's weekly series (one row per
Monday, bounded by the calendar, not by data volume) then goes to one pandas
call.  There, a few simple forecasters are backtested on the person's history
with rolling origins, and the one with the lowest mean absolute error over the
forecast horizon predicts the weeks after the training end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_SCHEMA = "associate string, week_start date, predicted_hours double"


def weekly_hours(clean: DataFrame) -> DataFrame:
    """Summed hours per person and Monday-start week."""
    return clean.groupBy("associate", F.date_trunc("week", "task_date").cast("date").alias("week_start")).agg(
        F.coalesce(F.sum("hours").cast("double"), F.lit(0.0)).alias("hours")
    )


def _ends(history: np.ndarray, n: int, summary: Callable) -> np.ndarray:
    """``summary`` of the last ``n`` weeks, or of all if fewer, after each week of a history."""
    first = [summary(history[:i], axis=0) for i in range(1, min(n, history.size + 1))]
    if history.size < n:
        return np.array(first)
    whole = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(history, n))
    return np.append(first, summary(whole, axis=1))


def _candidates(history: np.ndarray) -> dict[str, np.ndarray]:
    """What each forecaster expects after each week of a history."""
    level, levels = 0.0, []
    for x in history.tolist():
        level = 0.7 * level + 0.3 * x
        levels.append(level)
    return {
        "mean4": _ends(history, 4, np.mean),
        "median4": _ends(history, 4, np.median),
        "median8": _ends(history, 8, np.median),
        "median13": _ends(history, 13, np.median),
        "mean13": _ends(history, 13, np.mean),
        "smoothed": np.array(levels),
    }


def _forecaster(train_end: dt.date, horizon: int):
    weeks = [train_end + dt.timedelta(days=7 * (i + 1)) for i in range(horizon)]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pdf["week_start"].to_numpy().astype("datetime64[D]")
        first, last = days.min(), np.datetime64(train_end)
        y = np.zeros((last - first).astype(int) // 7 + 1)
        y[(days - first).astype(int) // 7] = pdf["hours"].to_numpy()
        guesses, best = _candidates(y), "mean4"
        if y.size >= 4 + horizon:
            actual = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(y[4:], horizon))
            errors = {
                name: np.abs(actual - guess[3 : 3 + len(actual), None]).mean(axis=1).cumsum()[-1]
                for name, guess in guesses.items()
            }
            best = min(errors, key=lambda n: (errors[n], n != "mean4"))
        value = max(0.0, float(guesses[best][-1]))
        who = pdf["associate"].iloc[0]
        return pd.DataFrame({"associate": [who] * horizon, "week_start": weeks, "predicted_hours": [value] * horizon})

    return run


def weekly_hours_forecast(
    weekly: DataFrame,
    train_end: dt.date = dt.date(2018, 6, 25),
    horizon: int = 4,
) -> DataFrame:
    """Predicted hours for the ``horizon`` weeks after ``train_end`` for everyone with a training week.

    Only weeks starting on or before ``train_end`` are used.  Predictions are
    never negative.
    """
    train = weekly.where(F.col("week_start") <= F.lit(train_end))
    return train.groupBy("associate").applyInPandas(_forecaster(train_end, horizon), FORECAST_SCHEMA)
