"""Market statistics over listings: price ranges, means and quantiles.

Aggregations are written so that Spark can combine map-side before any
shuffle: a hot bedroom count or a listing that fills a third of a table is
reduced inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(price: Column, rows: Column | None = None) -> Column:
    """Mean price from an exact decimal sum, so very large tables neither overflow nor drift."""
    total = F.sum(price.cast("decimal(38,0)"))
    count = F.count(price) if rows is None else rows
    return (total.cast("double") / count).alias("mean")


def price_stats(rows: DataFrame, by: str | list[str] = "bedrooms", order_by: list[str] | None = None) -> DataFrame:
    """Minimum, maximum and mean price per group, every row counted, zero prices included.

    With ``order_by`` (row-order columns), groups come out in the order they
    were first seen; the sort runs on the aggregated groups only.
    """
    keys = [by] if isinstance(by, str) else list(by)
    stats = [F.min("price").alias("min"), F.max("price").alias("max"), exact_mean(F.col("price"))]
    if not order_by:
        return rows.groupBy(*keys).agg(*stats)
    first = F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first")
    return rows.groupBy(*keys).agg(*stats, first).orderBy("_first").drop("_first")


def price_stats_first_seen(rows: DataFrame, order: list[str], by: str = "bedrooms") -> DataFrame:
    """``price_stats`` plus the least ``order`` position of each group's rows.

    Sorting groups by that position gives the order in which the groups were
    first seen, which Spark's unordered aggregation does not keep by itself.
    Rows are first reduced to one per group and leading ``order`` columns; a
    null position comes first.
    """
    *leading, last = order
    per = rows.groupBy(by, *leading).agg(
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("total"),
        F.count("price").alias("n"),
        F.when(F.count(last) == F.count(F.lit(1)), F.min(last)).alias(last),
    )
    stats = per.groupBy(by).agg(
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean"),
        F.min(F.struct(*order)).alias("first"),
    )
    return stats.select(by, "min", "max", "mean", *[F.col("first")[c].alias(f"first_{c}") for c in order])


def distinct_price_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: distinct listings, and min, max and mean over distinct (listing, price) pairs.

    A listing shown many times at one price counts once.  The first
    aggregation on (group, id, price) is combined map-side, so a listing
    repeated across a whole table is reduced inside each task.
    """
    pairs = rows.select(*keys, "id", "price").distinct()
    per_listing = pairs.groupBy(*keys, "id").agg(
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_listing.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean"),
    )


def price_stats_by_location(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Price statistics per normalized search location and bedroom count, each listing price once."""
    location = F.lower(F.regexp_replace("location", "^\\s+|\\s+$", ""))
    # Repeats of a listing price within one search collapse before the join.
    shown = rows.filter(F.col("price").isNotNull() & F.col("bedrooms").isNotNull()).select(
        "search_id", "bedrooms", "id", "price"
    ).distinct()
    located = shown.join(searches.select("search_id", location.alias("location")), "search_id")
    out = distinct_price_stats(located, ["location", "bedrooms"])
    return out.select("location", "bedrooms", "listings", "min", "max", "mean")


def price_stats_by_run_date(rows: DataFrame) -> DataFrame:
    """Daily statistics: per run date and bedroom count, listings and their price range and mean."""
    valid = rows.filter(F.col("price").isNotNull() & F.col("bedrooms").isNotNull())
    return distinct_price_stats(valid, ["run_date", "bedrooms"]).select(
        "run_date", "bedrooms", "listings", "min", "max", "mean"
    )


def price_quartiles(rows: DataFrame, by: str = "bedrooms") -> DataFrame:
    """Exact p25, median and p75 of price per group, linearly interpolated, with the group size.

    Spark's exact ``percentile`` keeps one count per distinct price, merged
    across tasks, so its memory follows the number of distinct prices rather
    than the number of rows.
    """
    q = F.percentile(F.col("price"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(by, "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))


def approx_price_quantiles(rows: DataFrame, by: str = "bedrooms", accuracy: int = 10_000) -> DataFrame:
    """Approximate p25, p50, p75 and p90 of price per group from a mergeable sketch.

    Each reported value is a price of the group whose rank is within
    ``rows / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(F.col("price"), [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        by,
        "rows",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_listings_per_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run date: exact rows, and sketch estimates of distinct listings and distinct fingerprints."""
    pair = F.when(F.col("price").isNotNull(), F.struct("id", "price"))
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("listings"),
        F.approx_count_distinct(pair, rsd).alias("fingerprints"),
    )


def price_series(stats: DataFrame) -> DataFrame:
    """The two series the analysis charts: bedroom count and mean price."""
    return stats.select("bedrooms", "mean")
