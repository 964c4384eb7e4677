"""When a person's work changed for good: change points of their weekly mix of work types."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = "associate string, from_week date, to_week date, weeks long, top_work_type string"
KINDS = pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.string()
#: Stretches that a task hands over at a time.
GATHERED = 1000
#: Divisions whose costs differ by less count as equally good.
EQUAL = 1e-9


def stretch_costs(mixes: np.ndarray) -> np.ndarray:
    """``costs[i, j]``: squared distances of the mixes ``i`` to ``j - 1`` from their mean, summed; infinite for none."""
    count = len(mixes)
    sums = np.vstack([np.zeros(mixes.shape[1]), np.cumsum(mixes, axis=0)])
    squares = np.concatenate([[0.0], np.cumsum((mixes**2).sum(axis=1))])
    costs = np.full((count + 1, count + 1), np.inf)
    for i in range(count):
        size = np.arange(1, count - i + 1)
        costs[i, i + 1 :] = squares[i + 1 :] - squares[i] - ((sums[i + 1 :] - sums[i]) ** 2).sum(axis=1) / size
    return costs


def best_division(mixes: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches begin that cost least in all, each with ``penalty`` on top.

    ``least[k][i]`` is the least cost of dividing the weeks from ``i`` on into ``k + 1`` stretches.
    As each costs the penalty, there is no need to look further once that alone is dearer than the best.
    """
    costs = stretch_costs(mixes)
    least, count = [costs[:, -1]], len(mixes)
    best = least[0][0] + penalty
    while len(least) < count and (len(least) + 1) * penalty <= best:
        least.append((costs + least[-1]).min(axis=1))
        best = min(best, least[-1][0] + len(least) * penalty)
    stretches = next(k for k, c in enumerate(least) if c[0] + (k + 1) * penalty < best + EQUAL)
    starts, spent = [0], 0.0
    for k in range(stretches, 0, -1):
        total = spent + costs[starts[-1]] + least[k - 1]
        after = int(np.flatnonzero(total < least[stretches][0] + EQUAL)[0])
        spent += costs[starts[-1], after]
        starts.append(after)
    return starts


def _people(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one person after another, from rows in order that batches may cut anywhere."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column("associate").dictionary_encode("encode").indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(names)) + 1), len(names)]
        for a, b in itertools.pairwise(cuts if len(names) else ()):
            if held and held[0]["associate"][0].as_py() != batch["associate"][int(a)].as_py():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _stretches(penalty: float):
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for rows in _people(batches):
            associate = rows["associate"][0].as_py()
            weeks, place = np.unique(rows["week"].to_numpy(), return_inverse=True)
            kinds, column = np.unique(rows["work_type"].to_numpy(), return_inverse=True)
            mixes = np.zeros((len(weeks), len(kinds)))
            mixes[place, column] = rows["hours"].to_numpy()
            mixes /= mixes.sum(axis=1, keepdims=True)
            starts = best_division(mixes, penalty)
            for a, b in zip(starts, [*starts[1:], len(weeks)], strict=True):
                mean = mixes[a:b].mean(axis=0)
                top = kinds[int(np.flatnonzero(mean > mean.max() - EQUAL)[0])]
                found.append((associate, weeks[a].item(), weeks[b - 1].item(), b - a, top))
            if len(found) >= GATHERED:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    return divide


def _batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), KINDS, strict=True)],
        [x.split()[0] for x in STRETCH.split(", ")],
    )


def work_mix_changes(clean: DataFrame, penalty: float = 1.1) -> DataFrame:
    """Each person's weeks in stretches of steady work, from clean entries.

    A week's mix is each work type's share of the positive hours; weeks start on Monday and those
    without hours are skipped.  The stretches are those with the lowest sum of squared distances
    between each week's mix and the mean of its stretch, plus ``penalty`` for each stretch.  Of equally
    good divisions the one with the fewest stretches counts, then the one that changes earliest.
    Hours are added up by week first, and a task reads those of one person at a time, so its memory
    does not depend on how many people there are.
    """
    week = F.date_sub("task_date", F.weekday("task_date")).alias("week")
    hours = clean.where("hours > 0").groupBy("associate", week, "work_type").agg(F.sum("hours").cast("double").alias("hours"))
    people = hours.repartition("associate").sortWithinPartitions("associate")
    return people.mapInArrow(_stretches(penalty), STRETCH)
