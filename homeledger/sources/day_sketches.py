"""Stored summaries of which listings each run date showed, to count distinct ones over any range of dates.

The table has one row per run date with a HyperLogLog sketch of its ids.
Sketches can be merged, so a listing seen on several dates counts once, and no
batch is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.sources.commits import commit, read_committed
from homeledger.sources.tables import TableNotFoundError

#: Sketches have two to this power registers of a byte at most; the relative standard error is 0.8 %.
PRECISION = 14


def read_sketches(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries: ``run_date`` and ``ids``."""
    return read_committed(spark, root)


def add_batch(batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch into the summaries of its own run dates, others staying as they are; returns all of them.

    Late rows and repeated batches may come in any order.
    """
    sketches = batch.groupBy("run_date").agg(F.hll_sketch_agg("id", PRECISION).alias("ids"))
    try:
        sketches = sketches.unionByName(read_sketches(batch.sparkSession, root))
    except TableNotFoundError:
        pass
    return commit(sketches.groupBy("run_date").agg(F.hll_union_agg("ids").alias("ids")), root, replaces_all=True)


def rolling_distinct(sketches: DataFrame, days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per run date, about how many listings the last so many calendar days showed, from the summaries alone."""
    longest = max(days)
    ahead = sketches.select(F.col("run_date").alias("day"), "ids", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"))
    ranges = ahead.withColumn("run_date", F.date_add("day", F.col("age"))).join(sketches.select("run_date"), "run_date")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < d, F.col("ids")))).alias(f"listings_{d}") for d in days]
    return ranges.groupBy("run_date").agg(*counts)
