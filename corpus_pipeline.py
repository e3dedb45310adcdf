"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm import decontamination, line_runs, packing, queries, set_join, toxicity
from homeledger.llm.storage import stored


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Name each row by its id and text, as an id can occur with different texts; null without an id.

    Returns the documents and the new column's name, which no other column has.
    """
    key = "row_key"
    while key.lower() in [c.lower() for c in docs.columns]:
        key += "_"
    return docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity score rejects."""
    scored = toxicity.score_toxicity(docs, queries.toxic_examples(spark, sf_dir), threshold=0.7)
    return scored.where("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs of 50 words or more; every document stays, with what is left of its text."""
    out = line_runs.remove_repeated_runs(docs, min_words=50)
    length = F.when(F.size("removed_runs") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies, and one of repeated rows."""
    keyed, key = _keyed(docs)
    named = keyed.where(F.col(key).isNotNull())
    groups = set_join.jaccard_groups(keyed, id_col=key, words=5, percent=80).where(F.col(key).isNotNull())
    groups = groups.groupBy(key).agg(F.min("component_id").alias("component"), F.count("*").alias("n"))
    ids = named.groupBy(key).agg(F.min("doc_id").alias("doc_id"))
    rows = stored(groups.join(ids, key), "near-copies")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}", F.lit(True).alias("kept"))
    # Most rows stay, so the texts are joined with the few keys that are left out or repeated, not with those that stay.
    marked = rows.join(first, key, "left").where("kept is null or n > 1").select(key, F.col("kept").isNotNull().alias("repeated"))
    marked = stored(marked, "copied-rows")
    once = keyed.join(marked, key, "anti")
    repeated = keyed.join(marked.where("repeated"), key, "semi").dropDuplicates()
    return once.unionByName(repeated).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed, key = _keyed(docs)
    leaks = stored(decontamination.find_benchmark_passages(keyed, benchmark, id_col=key).select(key).distinct(), "leaks")
    return keyed.join(leaks, key, "anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(), capacity=1024, separator=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
