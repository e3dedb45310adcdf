"""Rejected rows, stored with their error code beside the good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homeledger.operators.records import Split


def set_aside(split: Split, path: str) -> DataFrame:
    """Write the rejects to the new folder ``path`` and return the good rows."""
    split.rejects.write.parquet(path)
    return split.good
