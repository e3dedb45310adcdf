"""Session-level helpers: shared work folders and UTC date arithmetic."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage (HDFS, object store) and is
    used as is.  Only when it is unset, as in a local test session, a fresh
    local folder is made and installed as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors") from exc
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    root = tempfile.mkdtemp(prefix="homeledger-")
    sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one job's tables."""
    return f"{shared_root(spark)}/homeledger/{name}-{uuid.uuid4().hex[:12]}"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)
