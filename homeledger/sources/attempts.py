"""Outputs keyed by a batch or day, where a rerun takes the place of the earlier attempt.

A rerun of the same key (a replayed micro-batch, a repeated daily run)
commits a new folder; readers see the latest completed attempt of each key,
also when it holds no rows.  Nothing already written is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.sources.commits import commit, read_committed


def write_attempt(df: DataFrame, root: str, key: str, value, fmt: str = "parquet") -> DataFrame:
    """Write the rows of ``key=value`` and return them read back, with the ``key`` column."""
    return commit(df.withColumn(key, F.lit(value)), root, slot=f"{key}={value}", fmt=fmt)


def read_latest_attempts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every key's rows from its latest completed attempt, with the key column."""
    return read_committed(spark, root, fmt)
