"""Parameters of a staffing analysis, with the defaults the analysis was designed around."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Config:
    """Every tunable constant of the pipeline.

    start, end: the analysis period, both days inclusive.
    marker: character stripped from project and work-type labels.
    leave_types / leave_label: leave work types merged into one label.
    excluded_types: work types that are not work and are dropped.
    lookback_months: length of each person's trailing window of recent work.
    p: percentile used as the outlier cutoff on entry hours.
    bands: HHI thresholds between even, moderate and concentrated tasks.
    hours_per_week: hours that make one week of availability.
    top_n: how many of a person's best skills count as their skills.
    skip_types: work types never recommended for.
    share_mode: 'integer' truncates the count shares of the composite scores to
        whole numbers, 'fractional' keeps true fractions.
    """

    start: dt.date = dt.date(2017, 7, 7)
    end: dt.date = dt.date(2018, 6, 29)
    marker: str = "*"
    # Leave work types, merged into the single label below.
    leave_types: tuple[str, ...] = ("xHOLIDAY", "xJury Duty", "xPTO")
    leave_label: str = "PTO et al"
    # Work types that mark entries as not real work.
    excluded_types: tuple[str, ...] = ("xUnwanted Entry", "xTrivial", "xNOT LISTED")
    lookback_months: int = 1
    p: float = 0.99
    bands: tuple[float, float] = (1500, 2500)
    hours_per_week: float = 40
    top_n: int = 10
    skip_types: tuple[str, ...] = ("Meetings",)
    share_mode: str = "integer"

    def with_period(self, start: dt.date, end: dt.date) -> "Config":
        return replace(self, start=start, end=end)

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)


DEFAULT = Config()
