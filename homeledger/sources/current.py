"""The current-state table: one row per listing with its latest seen values.

Each upsert commits the merged table in place of the one before it, which
stays on storage, so a stopped upsert leaves the current table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators.lifecycle import upsert_current
from homeledger.sources.commits import commit, read_committed
from homeledger.sources.tables import TableNotFoundError


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table; ``TableNotFoundError`` when nothing was upserted yet."""
    return read_committed(spark, root)


def upsert_batch(batch: DataFrame, root: str) -> DataFrame:
    """Fold a batch of listing rows into the current-state table at ``root`` and return the new table.

    Older rows never replace newer ones, whatever order batches arrive in.
    """
    try:
        current = read_current(batch.sparkSession, root)
    except TableNotFoundError:
        current = None
    return commit(upsert_current(current, batch), root, replaces_all=True)
