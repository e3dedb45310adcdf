"""Reading the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.schema import TABLE_SCHEMAS
from homeledger.session import fresh_path


class SchemaMismatchError(ValueError):
    """Stored files do not carry the declared columns and types."""


class TableNotFoundError(LookupError):
    """No table exists at the given path."""


def is_missing_path(exc: AnalysisException) -> bool:
    """Whether a read failed because no table is stored at its path."""
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    name = cond() if cond else None
    # A folder holding no committed data files (only a stopped write's hidden
    # leftovers) has no schema to infer: there is no table there yet.
    return name in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or (name is None and "Path does not exist" in str(exc))


def load_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table in a file format (Parquet by default), turning a missing path, or one with no
    data files, into ``TableNotFoundError``.

    Every other failure is raised unchanged.
    """
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise TableNotFoundError(path) from exc
        raise


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields)
        )
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    # Timestamps written with or without a zone both carry instants here.
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(b, (T.TimestampType, T.TimestampNTZType)):
        return type(a) is type(b)
    return a == b


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read Parquet at ``path`` and insist that it holds ``schema``'s columns and types.

    Extra or missing columns, or a column of another type, raise
    ``SchemaMismatchError``; nothing is cast silently.  The result has the
    declared columns in the declared order.
    """
    df = load_table(spark, path, fmt)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            got, want = found[field.name].simpleString(), field.dataType.simpleString()
            problems.append(f"column {field.name} is {got}, expected {want}")
    extra = sorted(set(found) - {f.name for f in schema.fields})
    if extra:
        problems.append(f"unexpected columns {extra}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``folder`` under its declared schema."""
    return read_declared(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def read_result_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored result pages (search_id, page_no, url, html, fetched_at), schema enforced."""
    return read_declared(spark, path, TABLE_SCHEMAS["result_pages"], fmt)


def read_page_files(spark: SparkSession, path: str, key_pattern: str) -> DataFrame:
    """Result pages stored one HTML file per page, as (search_id, page_no, url, html, fetched_at).

    ``key_pattern`` is a regular expression with two groups, matched against
    each file's path, giving the search id and the page number; the file's
    modification time is the fetch time and its path the URL.  Files whose
    path does not match raise an error instead of being dropped silently.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("html"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    search_id = F.regexp_extract("url", key_pattern, 1)
    page_no = F.regexp_extract("url", key_pattern, 2)
    matched = (F.length(search_id) > 0) & (F.length(page_no) > 0)
    checked = files.filter(
        F.when(matched, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("page file name not understood: "), F.col("url"))))
    )
    return checked.select(
        search_id.cast("bigint").alias("search_id"),
        page_no.cast("bigint").alias("page_no"),
        "url",
        "html",
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
    )


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read to a new folder under the shared root, and read it back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
