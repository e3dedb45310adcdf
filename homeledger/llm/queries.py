"""The text-preparation operators applied to whole stored tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, archives, decontamination, licenses, line_runs, main_text, manifest, packing, quality, set_join, sharding, toxicity, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed with, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels to learn from; fold 1 of 3 is held out."""
    return _table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to seekable archives and read back: size, digest and kind of each record."""
    return archives.archive_round_trip(spark, _table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 1,024 tokens, one row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(), capacity=1024, separator=0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embedding vectors with a cosine of 0.9 or more."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its nearest labelled examples."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxic_examples(spark, folder), threshold=0.7)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "evidence")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and the similarity of the passage."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 of the labels is held out."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(_table(spark, folder, "documents"), labels, threshold=0.3)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of line runs of 50 words or more."""
    return line_runs.remove_repeated_runs(_table(spark, folder, "documents").select("doc_id", "text"), min_words=50)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets overlap by 85 % or more."""
    return set_join.jaccard_groups(_table(spark, folder, "documents"), words=4, percent=85)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, each proof tried on a copy of the documents.

    In the copy, half of the documents have lost their line breaks; those that had any must fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = _table(spark, folder, "documents").withColumn("copied_leaf", manifest.row_digest(*map(F.col, fields[:-1]), copied))
    sealed = manifest.seal(docs, fields, tree_col="source", id_col="doc_id", keep=["copied_leaf"])
    sealed = sealed.withColumn("folded_root", manifest.fold(F.col("copied_leaf"), F.col("proof")))
    return sealed.select(
        "doc_id", "leaf", "subroot", "root", manifest.digest(manifest.siblings(F.col("proof"))).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license statements: how many places name one plainly, where, and which licenses."""
    plain = F.transform(F.filter("hits", lambda h: h["plain_name"].isNotNull()), lambda h: F.struct(h["start"].cast("long").alias("start"), h["plain_name"].alias("label")))
    own = F.transform(F.filter("hits", lambda h: ~h["contained"]), lambda h: h["label"])
    found = licenses.scan_licenses(_table(spark, folder, "documents")).withColumns({"plain": plain, "own": own})
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("plain").cast("long").alias("n_base"),
        F.array_min("plain.start").alias("first_word"), F.array_max("plain.start").alias("last_word"),
        joined(F.col("plain.label")).alias("base_labels"), joined(F.concat("plain.label", "own")).alias("labels"),
        F.coalesce(F.array_max("hits.confidence"), F.lit(0.0)).alias("score"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document: groups between common ends, and how usual their overlaps are."""
    return alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
