"""Weekly demand forecasts for products, their categories and the total.

A forecast blends a node's recent mean demand with that of its peers, the
products of its category. The blend is chosen per level on the history: three
past months are forecast from what came before them, and the blend with the
least absolute error wins. Forecasts of several levels are then made to add up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.marts.demand import weekly_demand
from stockyard.session import ensure_checkpoint_dir

FORECAST_START = dt.date(2025, 12, 1)
FORECAST_WEEKS = 4
#: Recent demand is averaged over so many weeks.
SPANS = (4, 8, 13)
#: Past periods, each as long as the forecast, on which blends are judged.
PAST_PERIODS = 3
#: Rows whose errors are worked out at once.
BATCH = 512


def blends() -> np.ndarray:
    """All blends, a column each: the weights of the three recent means and of the peers. The plain first mean comes first."""
    tenths = range(11)
    found = [(1.0, 0.0, 0.0, 0.0)]
    for peers in (0.0, 0.1, 0.2, 0.3, 0.4):
        for level in (0.9, 0.95, 1.0, 1.05, 1.1, 1.15):
            for a in tenths:
                for b in range(11 - a):
                    own = level * (1 - peers) / 10
                    found.append((own * a, own * b, own * (10 - a - b), level * peers))
    return np.array(found).T


def product_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.upper(F.trim("category")).alias("category"))


def _with_levels(weekly: DataFrame) -> DataFrame:
    """Weekly demand per product, per category and in total, as (level, node, category, week_start, demand)."""
    none = F.lit(None).cast("string")
    by_category = weekly.groupBy("category", "week_start").agg(F.sum("demand").alias("demand"))
    in_total = by_category.groupBy("week_start").agg(F.sum("demand").alias("demand"))
    return (
        weekly.select(F.lit("product").alias("level"), F.col("product_id").alias("node"), "category", "week_start", "demand")
        .unionByName(by_category.select(F.lit("category").alias("level"), F.col("category").alias("node"), "category", "week_start", "demand"))
        .unionByName(in_total.select(F.lit("total").alias("level"), none.alias("node"), none.alias("category"), "week_start", "demand"))
    )


def _recent_demand(nodes: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """Per node and period: recent means before it, the peers' mean, and what was then sold in each of its weeks.

    Period 0 is the one to forecast; period 1 ends where it starts, and so on.
    """
    back = (F.datediff(F.lit(start), "week_start") / 7).cast("int")
    demand = F.col("demand").cast("double")

    def period(i: int) -> Column:
        ends = i * weeks
        means = [F.avg(F.when((back > ends) & (back <= ends + n), demand)).alias(f"mean_{n}") for n in SPANS]
        sold = [F.sum(F.when(back == ends - week, demand)) for week in range(weeks)] if i else []
        return F.struct(F.lit(i).alias("period"), *means, F.array(*sold).cast("array<double>").alias("sold"))

    periods = F.array(*[period(i) for i in range(PAST_PERIODS + 1)])
    seen = nodes.where(back.between(1, PAST_PERIODS * weeks + max(SPANS)))
    recent = seen.groupBy("level", "node", "category").agg(periods.alias("periods")).select(
        "level", "node", "category", F.inline("periods")
    ).where(F.col(f"mean_{SPANS[0]}").isNotNull())
    group = F.struct("level", "category", "period").alias("group")
    peers = recent.groupBy(group).agg(F.avg(f"mean_{SPANS[-1]}").alias("peers"))
    return recent.withColumn("group", group).join(peers, "group").drop("group")


def _errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The absolute errors of every blend, summed per level over the rows of a task."""
    weights, sums = blends(), {}
    for batch in batches:
        for level, rows in batch.groupby("level"):
            for at in range(0, len(rows), BATCH):
                part = rows.iloc[at : at + BATCH]
                guess = np.maximum(part[[*(f"mean_{n}" for n in SPANS), "peers"]].to_numpy(float) @ weights, 0)
                for sold in np.stack(part["sold"].to_numpy()).astype(float).T:
                    sums[level] = sums.get(level, 0) + np.abs(guess - sold[:, None]).sum(axis=0)
    for level, error in sums.items():
        yield pd.DataFrame({"level": level, "blend": np.arange(len(error)), "error": error})


def _forecasts(nodes: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """(level, node, category, forecast): a node's mean weekly demand from ``start`` on, from its own level's best blend."""
    ensure_checkpoint_dir(nodes.sparkSession)
    recent = _recent_demand(nodes, start, weeks).checkpoint()
    past = recent.where("period > 0").drop("node", "category", "period")
    errors = past.mapInPandas(_errors, "level string, blend int, error double").groupBy("level", "blend").agg(F.sum("error").alias("error"))
    best = errors.groupBy("level").agg(F.min(F.struct("error", "blend"))["blend"].alias("blend"))
    chosen = {row["level"]: row["blend"] for row in best.collect()}  # a row per level
    weights = blends()
    inputs = [*(f"mean_{n}" for n in SPANS), "peers"]

    def blend(i: int) -> Column:
        return sum((F.col(c) * float(w) for c, w in zip(inputs, weights[:, i], strict=True)), F.lit(0.0))

    forecast = blend(0)
    for level, i in chosen.items():
        forecast = F.when(F.col("level") == level, blend(i)).otherwise(forecast)
    return recent.where("period = 0").select("level", "node", "category", F.greatest(forecast, F.lit(0.0)).alias("forecast"))


def _each_week(forecasts: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    days = F.array(*[F.lit(start + dt.timedelta(7 * i)) for i in range(weeks)])
    return forecasts.withColumn("week_start", F.explode(days))


def _training_demand(sales: DataFrame, products: DataFrame, start: dt.date) -> DataFrame:
    weekly = weekly_demand(sales, start - dt.timedelta(days=7))
    return weekly.join(product_categories(products), "product_id", "left")


def weekly_demand_forecast(
    sales: DataFrame, products: DataFrame, start: dt.date = FORECAST_START, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Weekly demand for ``weeks`` weeks from ``start`` of every product sold before it."""
    nodes = _training_demand(sales, products, start).select(
        F.lit("product").alias("level"), F.col("product_id").alias("node"), "category", "week_start", "demand"
    )
    return _each_week(_forecasts(nodes, start, weeks), start, weeks).select(
        F.col("node").alias("product_id"), "week_start", F.col("forecast").alias("forecast_qty")
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` (level, node, category, forecast) of products, categories and the total, changed so that they add up.

    The changes are the least in squares, each divided by the forecast it
    changes, as large demand is less certain in units. For a tree this takes
    two passes. Upwards, a category's own forecast meets the sum of its
    products, and the total's the sum of the categories so found. Downwards,
    each node's share of the difference is in proportion to it, so no forecast
    turns negative. A forecast of 0 is taken as certain.
    """
    products = forecasts.where("level = 'product'")
    summed = products.groupBy("category").agg(F.sum("forecast").alias("parts"))
    own = forecasts.where("level = 'category'").select(F.col("category").alias("of"), F.col("forecast").alias("own"))
    both = summed.join(own, F.col("category").eqNullSafe(F.col("of")))

    def meet(own: str, parts: str, estimates: int) -> Column:
        """The weighted mean of a node's own forecast and a sum that already rests on so many forecasts."""
        certain = (F.col(own) == 0) | (F.col(parts) == 0)
        return F.when(certain, 0.0).otherwise((1 + estimates) / (1 / F.col(own) + estimates / F.col(parts)))

    categories = both.select("category", "parts", meet("own", "parts", 1).alias("met"))
    total = (
        categories.agg(F.sum("met").alias("parts"))
        .crossJoin(forecasts.where("level = 'total'").select(F.col("forecast").alias("own")))  # one row each
        .select(meet("own", "parts", 2).alias("total"), F.col("parts").alias("all_parts"))
    )
    share = F.when(F.col("all_parts") == 0, 0.0).otherwise(F.col("total") / F.col("all_parts"))
    categories = categories.crossJoin(F.broadcast(total)).select(  # total is a single row
        F.col("category").alias("of"), "parts", (F.col("met") * share).alias("forecast_qty")
    )
    scale = F.when(F.col("parts") == 0, 0.0).otherwise(F.col("forecast_qty") / F.col("parts"))
    factors = categories.select("of", scale.alias("scale"))
    return (
        products.join(factors, F.col("category").eqNullSafe(F.col("of")))
        .select("level", "node", (F.col("forecast") * F.col("scale")).alias("forecast_qty"))
        .unionByName(categories.select(F.lit("category").alias("level"), F.col("of").alias("node"), "forecast_qty"))
        .unionByName(total.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("node"), F.col("total").alias("forecast_qty")))
    )


def reconciled_forecast(
    sales: DataFrame, products: DataFrame, start: dt.date = FORECAST_START, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecasts per product, per category and in total, each from its own history, that add up in every week."""
    ensure_checkpoint_dir(sales.sparkSession)
    nodes = _with_levels(_training_demand(sales, products, start).checkpoint())
    adding_up = reconcile(_forecasts(nodes, start, weeks).checkpoint())
    return _each_week(adding_up, start, weeks).select("level", "node", "week_start", "forecast_qty")
