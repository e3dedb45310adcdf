"""Weekly market figures per location, and alerts for saved searches.

All jobs first reduce the batches to one row per listing and date, week or
location, so a listing shown on every page of every search weighs little.
Weeks start on Monday; a price of 0 means that none was shown.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.models import normal_location


def _week(date: str | Column) -> Column:
    return F.date_trunc("week", date).cast("date")


def _located(rows: DataFrame, searches: DataFrame) -> DataFrame:
    places = searches.select("search_id", normal_location("location").alias("location"))
    return rows.filter("id is not null and bedrooms is not null").join(places, "search_id")


def _first_dates(rows: DataFrame, history: DataFrame) -> DataFrame:
    """The first run date of each listing that the history does not know."""
    first = rows.filter("id is not null").groupBy("id").agg(F.min("run_date").alias("run_date"))
    return first.join(history.select("id"), "id", "left_anti")


def mix_adjusted_price_index(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Weekly price level per location, and overall (null location), unmoved by which homes are on sale.

    Each listing's last price of the week is compared, as a logarithm, with the
    mean of all weeks for its location and bedroom count; 100 is the usual level.
    """
    keys = ["week_start", "location", "bedrooms", "id"]
    daily = (
        _located(rows, searches).filter("price > 0").withColumn("week_start", _week("run_date"))
        .groupBy(*keys, "run_date").agg(F.min("price").alias("price"))
    )
    seen = daily.groupBy(*keys).agg(F.log(F.max_by("price", "run_date").cast("double")).alias("level"))
    usual = seen.groupBy("location", "bedrooms").agg(F.avg("level").alias("usual"))
    per = seen.join(usual, ["location", "bedrooms"]).groupBy("week_start", "location").agg(
        F.count(F.lit(1)).alias("observations"), F.sum(F.col("level") - F.col("usual")).alias("deviation")
    )
    overall = per.groupBy("week_start").agg(
        F.lit(None).cast("string").alias("location"),
        F.sum("observations").alias("observations"),
        F.sum("deviation").alias("deviation"),
    )
    index = 100 * F.exp(F.col("deviation") / F.col("observations"))
    return per.unionByName(overall).select("week_start", "location", "observations", index.alias("price_index"))


def saved_search_alerts(rows: DataFrame, searches: DataFrame, history: DataFrame) -> DataFrame:
    """New and reduced listings of each run date for every saved search that they match.

    A listing matches a search for its location with at most its bedroom count.
    Listings without news are dropped before they meet the searches.
    """
    w = Window.partitionBy("id").orderBy("run_date")
    shown_price = F.min(F.when(F.col("price") > 0, F.col("price")))
    daily = rows.filter("id is not null").groupBy("id", "run_date").agg(shown_price.alias("price"))
    before = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    fresh = _first_dates(rows, history).withColumn("is_new", F.lit(True))
    news = (
        daily.withColumn("old_price", before)
        .join(fresh, ["id", "run_date"], "left")
        .withColumn("reason", F.when(F.col("is_new"), "new").when(F.col("price") < F.col("old_price"), "reduced"))
        .filter("reason is not null")
        .select("id", "run_date", "reason", "price", F.when(F.col("reason") == "reduced", F.col("old_price")).alias("old_price"))
    )
    shown = _located(rows, searches).groupBy("id", "run_date", "location").agg(F.max("bedrooms").alias("bedrooms"))
    saved = searches.filter("min_beds is not null").select(
        "search_id", "min_beds", normal_location("location").alias("location")
    )
    return (
        news.join(shown, ["id", "run_date"]).join(saved, "location").filter("bedrooms >= min_beds")
        .select("search_id", "run_date", "id", "reason", "price", "old_price")
    )


def market_dashboard(rows: DataFrame, searches: DataFrame, history: DataFrame) -> DataFrame:
    """Weekly supply, new and reduced listings and price levels per location and bedroom count, with totals.

    A null location stands for all locations and a null bedroom count for all
    counts.  Each listing counts once in every row that it belongs to.
    """
    daily = rows.filter("id is not null and price > 0").groupBy("id", "run_date").agg(F.min("price").alias("price"))
    weekly = daily.groupBy("id", _week("run_date").alias("week_start")).agg(F.max_by("price", "run_date").alias("price"))
    before = F.lag("price").over(Window.partitionBy("id").orderBy("week_start"))
    weekly = weekly.withColumn("reduced", F.when(F.col("price") < before, F.lit(1)))
    fresh = _first_dates(rows, history).select("id", _week("run_date").alias("week_start"), F.lit(1).alias("new"))

    cells = _located(rows, searches).select(_week("run_date").alias("week_start"), "location", "bedrooms", "id").distinct()
    totals = F.explode(
        F.array(
            F.struct("location", "bedrooms"),
            F.struct("location", F.lit(None).cast("bigint").alias("bedrooms")),
            F.struct(F.lit(None).cast("string").alias("location"), "bedrooms"),
            F.struct(F.lit(None).cast("string").alias("location"), F.lit(None).cast("bigint").alias("bedrooms")),
        )
    )
    counted = cells.select("week_start", "id", totals.alias("cell")).select("week_start", "id", "cell.*").distinct()
    return (
        counted.join(weekly, ["id", "week_start"], "left").join(fresh, ["id", "week_start"], "left")
        .groupBy("week_start", "location", "bedrooms")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("new").alias("new_listings"),
            F.count("reduced").alias("reduced_listings"),
            F.avg("price").alias("mean_price"),
            F.percentile("price", 0.5).alias("median_price"),
        )
    )


def split_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> list[tuple[int, int]]:
    """Split weeks, each given by its number, sum and sum of squares of deviations, where their mean changes for good.

    Returns the first and last week's position of every period.  The split has
    the least squared distance to the periods' means, each period after the
    first costing 4 ln(weeks) times the variance; equal costs take fewer periods.
    """
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts, sums, squares))
    weeks, spread = len(counts), max(q[-1] - s[-1] ** 2 / n[-1], 0.0)
    price, rounding = 4 * np.log(weeks) * spread / n[-1], 1e-9 * spread + 1e-12
    cost, periods, start = np.zeros(weeks + 1), np.zeros(weeks + 1, dtype=int), np.zeros(weeks + 1, dtype=int)
    cost[0] = -price
    for end in range(1, weeks + 1):
        within = q[end] - q[:end] - (s[end] - s[:end]) ** 2 / (n[end] - n[:end])
        whole = cost[:end] + price + within
        equal = np.flatnonzero(whole <= whole.min() + rounding)
        start[end] = equal[periods[equal].argmin()]
        cost[end], periods[end] = whole[start[end]], periods[start[end]] + 1
    found, end = [], weeks
    while end:
        found.append((int(start[end]), end - 1))
        end = start[end]
    return found[::-1]


def price_break_dates(rows: DataFrame, searches: DataFrame, history: DataFrame) -> DataFrame:
    """Periods between lasting changes in the level of new asking prices, per location and overall (null location).

    Each new listing's price is compared, as a logarithm, with the mean for its
    location and bedroom count; 100 is the usual level.  Spark reduces the
    listings to one row per location and week, so a task that looks for breaks
    holds one series of weeks, however many listings these had.
    """
    new = (
        _located(rows, searches).filter("price > 0").join(_first_dates(rows, history), ["id", "run_date"])
        .groupBy("location", "bedrooms", "id").agg(F.log(F.min("price").cast("double")).alias("level"), _week(F.min("run_date")).alias("week"))
    )
    usual = new.groupBy("location", "bedrooms").agg(F.avg("level").alias("usual"))
    same = F.col("new.location").eqNullSafe(F.col("usual.location")) & (F.col("new.bedrooms") == F.col("usual.bedrooms"))
    off = new.alias("new").join(usual.alias("usual"), same).select("new.location", "week", (F.col("level") - F.col("usual")).alias("off"))
    weekly = off.groupBy("location", "week").agg(F.count("*").alias("n"), F.sum("off").alias("s"), F.sum(F.col("off") ** 2).alias("q"))
    overall = weekly.groupBy("week").agg(*[F.sum(c).alias(c) for c in "nsq"])
    series = weekly.withColumn("whole", F.lit(False)).unionByName(overall.withColumns({"location": F.lit(None).cast("string"), "whole": F.lit(True)}))

    def periods(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        found = split_periods(*(weeks[c].to_numpy(dtype=float) for c in "nsq"))
        parts = [weeks.iloc[first : last + 1] for first, last in found]
        return pd.DataFrame({
            "location": [p["location"].iloc[0] for p in parts],
            "first_week": [p["week"].iloc[0] for p in parts],
            "last_week": [p["week"].iloc[-1] for p in parts],
            "observations": [int(p["n"].sum()) for p in parts],
            "price_index": [float(100 * np.exp(p["s"].sum() / p["n"].sum())) for p in parts],
        })

    kinds = "location string, first_week date, last_week date, observations bigint, price_index double"
    return series.groupBy("whole", "location").applyInPandas(periods, kinds)
