"""Dated snapshots: each run date's listing batch as a Parquet partition.

Snapshots live under one root partitioned by ``snapshot_date``.  Writing a
date replaces only that date's partition (dynamic partition overwrite), so
a rerun on the same date replaces its earlier snapshot and leaves every
other date untouched.  An empty batch writes nothing and keeps what is there;
before any snapshot was written it reads back as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.schema import LISTING_COLUMNS, POSITION_COLUMNS
from homeledger.sources.tables import TableNotFoundError, load_table

SNAPSHOT_COLUMNS = ["snapshot_date", *POSITION_COLUMNS, *LISTING_COLUMNS]


def write_snapshot(rows: DataFrame, root: str, snapshot_date, fmt: str = "parquet") -> DataFrame:
    """Write ``rows`` (positions and the listing record) as the snapshot of one date; return it read back."""
    spark = rows.sparkSession
    day = F.lit(snapshot_date).cast("date")
    data = rows.withColumn("snapshot_date", day).select(*SNAPSHOT_COLUMNS)
    if not data.isEmpty():
        (
            data.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .format(fmt)
            .save(root)
        )
    try:
        return read_snapshots(spark, root, fmt).filter(F.col("snapshot_date") == day)
    except TableNotFoundError:
        return spark.createDataFrame([], data.schema)


def read_snapshots(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All snapshots, with ``snapshot_date`` read from the partition folders."""
    return load_table(spark, root, fmt).select(*SNAPSHOT_COLUMNS)
