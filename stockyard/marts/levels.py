"""The weeks in which a product's demand moved to a new level.

A product's weeks are cut into segments so that the squared distances from
each segment's mean, plus a penalty per segment, are least. The penalty grows
with how much demand changes from week to week anyway. The best cut of the weeks
from any one on depends on later weeks only, so all cuts are judged by
working backwards; products with equally many weeks are handled at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The last whole week of the year's orders.
LAST_WHOLE_WEEK = dt.date(2025, 12, 22)
#: Costs that differ by less, relatively, are equal.
EQUAL = 1e-9


def best_cuts(demand: np.ndarray) -> np.ndarray:
    """For rows of n weeks each, marks the weeks that begin a segment of the cheapest cut.

    Of equally cheap cuts the one with fewer segments wins, then the one whose second segment begins earlier, and so on.
    """
    rows, n = demand.shape
    centred = demand - demand.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    penalty = (np.diff(demand, axis=1) ** 2).mean(axis=1) * np.log(n) if n > 1 else np.zeros(rows)
    every = np.arange(rows)
    cost, segments, following = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), int), np.zeros((rows, n), int)
    for i in reversed(range(n)):
        end = np.arange(i + 1, n + 1)
        spread = squares[:, end] - squares[:, i, None] - (sums[:, end] - sums[:, i, None]) ** 2 / (end - i)
        total = np.maximum(spread, 0) + penalty[:, None] + cost[:, end]
        # Sums over all weeks carry rounding of their own size.
        least = total.min(axis=1) * (1 + EQUAL) + 1e-12 * squares[:, -1]
        order = np.where(total <= least[:, None], segments[:, end] * (n + 1) + end, (n + 2) ** 2)
        best = order.argmin(axis=1)
        cost[:, i], segments[:, i], following[:, i] = total[every, best], segments[every, end[best]] + 1, end[best]
    begins, at = np.zeros((rows, n + 1), bool), np.zeros(rows, int)
    while (at < n).any():
        begins[every, at] = True
        at = np.where(at < n, following[every, np.minimum(at, n - 1)], n)
    return begins[:, :n]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(product_id, first_week, demand) to a row per segment, with its level and the change from the one before."""
    for batch in batches:
        weeks = pc.list_value_length(batch.column("demand")).to_numpy()
        for n in np.unique(weeks):
            same = batch.filter(pa.array(weeks == n))
            demand = same.column("demand").flatten().to_numpy().reshape(-1, n).astype(float)
            row, start = np.nonzero(best_cuts(demand))
            last = np.append(row[1:] != row[:-1], True)
            length = np.where(last, n, np.append(start[1:], n)) - start
            first = same.column("first_week").cast(pa.int32()).to_numpy()
            level = np.add.reduceat(demand.ravel(), row * n + start) / length
            change = np.diff(level, prepend=0.0)
            yield pa.record_batch(
                {
                    "product_id": same.column("product_id").take(pa.array(row)),
                    "week_start": pa.array((first[row] + 7 * start).astype(np.int32)).cast(pa.date32()),
                    "n_weeks": length.astype(np.int32),
                    "level": level,
                    "change": pa.array(change, mask=start == 0),
                }
            )


def demand_level_shifts(weekly: DataFrame) -> DataFrame:
    """Segments of each product's weekly demand (product_id, week_start, demand; no week missing), with their mean level."""
    series = weekly.groupBy("product_id").agg(
        F.min("week_start").alias("first_week"),
        F.sort_array(F.collect_list(F.struct("week_start", "demand"))).getField("demand").alias("demand"),
    )
    return series.mapInArrow(_segments, "product_id string, week_start date, n_weeks int, level double, change double")
