"""Stored tables whose rows become visible through a commit record.

Layout under a table's root::

    _rows/<id>/part-*             data folders, each written once and never changed
    _commits/log/part-*.parquet   the record: one row for each commit, naming the folder that it adds

A write stores its rows in a new folder first and then appends one file to
the record.  Readers load only the folders that the record names, so rows of
a stopped write are never seen and its rerun starts afresh.  Nothing stored
is ever changed or deleted.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.sources.tables import TableNotFoundError, is_missing_path

_RECORD = "number long, slot string, folder string, labels array<string>, replaces_all boolean, committed_at timestamp"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit record, one row for each commit; empty when nothing was committed."""
    try:
        return spark.read.schema(_RECORD).parquet(f"{root}/_commits/log")
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], _RECORD)
        raise


def next_number(spark: SparkSession, root: str) -> int:
    return (commits(spark, root).agg(F.max("number")).first()[0] or 0) + 1


def committed_folders(spark: SparkSession, root: str, up_to: int | None = None) -> list[str]:
    """The data folders that make up the table now, or did after commit ``up_to``."""
    live: dict[str, str | None] = {}
    for c in sorted(commits(spark, root).select("number", "slot", "folder", "replaces_all").collect()):
        if up_to is not None and c.number > up_to:
            break
        if c.replaces_all:
            live.clear()
        live[c.slot] = c.folder
    return [f"{root}/_rows/{folder}" for folder in live.values() if folder]


def _record(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Append commits (slot, folder, labels, replaces_all) to the record, all in one file."""
    first, now = next_number(spark, root), datetime.now(timezone.utc)
    rows = [(first + i, *entry, now) for i, entry in enumerate(entries)]
    spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").parquet(f"{root}/_commits/log")


def commit(
    rows: DataFrame,
    root: str,
    slot: str | None = None,
    labels: Iterable[str] = (),
    replaces_all: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Store ``rows`` and make them part of the table; return them read back.

    They take the place of what was last committed to the same ``slot``, or
    of the whole table with ``replaces_all``; otherwise they are added to it.
    ``labels`` are kept in the record.
    """
    spark = rows.sparkSession
    folder = uuid.uuid4().hex
    rows.write.mode("errorifexists").format(fmt).save(f"{root}/_rows/{folder}")
    _record(spark, root, [(slot or folder, folder, list(labels), replaces_all)])
    return spark.read.format(fmt).load(f"{root}/_rows/{folder}")


def commit_parts(rows: DataFrame, root: str, label_col: str, labels: list[str], fmt: str = "parquet") -> None:
    """Store ``rows`` in one pass and add them to the table as one commit for each label, in the given order.

    ``label_col`` says which commit a row belongs to.  A label without rows
    gives a commit that adds nothing.  After a stop either all of these
    commits are recorded or none is.
    """
    spark = rows.sparkSession
    folder = uuid.uuid4().hex
    path = f"{root}/_rows/{folder}"
    # Rebalancing gives each label few files, and a label with most of the rows several tasks.
    rows.hint("rebalance", F.col(label_col)).write.mode("errorifexists").partitionBy(label_col).format(fmt).save(path)
    stored = spark.read.schema(rows.schema).format(fmt).load(path)
    filled = {r[0] for r in stored.select(label_col).distinct().collect()}
    _record(
        spark, root, [(f"{folder}/{x}", f"{folder}/{label_col}={x}" if x in filled else None, [x], False) for x in labels]
    )


def read_committed(spark: SparkSession, root: str, fmt: str = "parquet", up_to: int | None = None) -> DataFrame:
    """The table's rows as of now, or after commit ``up_to``; ``TableNotFoundError`` when nothing was committed."""
    folders = committed_folders(spark, root, up_to)
    if not folders:
        raise TableNotFoundError(root)
    return spark.read.format(fmt).load(folders)
