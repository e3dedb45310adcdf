"""Tables that cut a job's lineage, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homeledger.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the shared root and read it back.

    Later steps read the files, so a lost executor costs no more than its own
    unfinished tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
