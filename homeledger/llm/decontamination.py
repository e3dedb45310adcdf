"""Search of documents for passages of benchmark items.

Windows as long as an item are laid wherever a document shares a word shingle
with it; elsewhere no window could be similar.  Windows and items get a SimHash
of their weighted shingles.  With a radius of r, two fingerprints agree in at
least one of r + 1 blocks of bits, so joins on the blocks find all within the
radius.  The weighted Jaccard similarity of the shingles then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Bits of 64 in which fingerprints may differ.  At a similarity of 0.8 they differ in 10 on average.
RADIUS = 20
_BLOCK_BITS = 64 // (RADIUS + 1)
#: Numbers of 64 marks each that are sent to every task, whatever the size of the tables.
MARK_WORDS = 1 << 18


def _words(text: str) -> Column:
    lower = F.translate(F.trim(F.regexp_replace(text, r"[\x09-\x0D ]+", " ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.length(lower) > 0, F.split(lower, " ")).otherwise(F.array().cast("array<string>"))


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; the words are evaluated once for each text."""
    runs = lambda w: F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[w[i + k] for k in range(size)])),
    ).otherwise(F.array().cast("array<bigint>"))
    return F.transform(F.array(words), runs)[0]


def _marked(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key may be among the wanted ones, told by marks of fixed total size before any row is shuffled."""
    place = F.pmod(F.xxhash64(key), F.lit(64 * MARK_WORDS)).alias("mark_place")
    marks = wanted.select(place).groupBy(F.shiftright("mark_place", 6).alias("mark_word")).agg(F.bit_or(F.expr("shiftleft(1L, int(mark_place & 63))")).alias("marks"))
    found = table.select("*", place).join(F.broadcast(marks), F.shiftright("mark_place", 6) == F.col("mark_word"))
    return found.where(F.getbit("marks", F.col("mark_place").bitwiseAND(F.lit(63)).cast("int")) == 1).drop("mark_place", "mark_word", "marks")


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group's weighted shingles, as a 64-bit number."""
    sums = [
        F.sum(F.when(F.shiftrightunsigned("shingle", i).bitwiseAND(F.lit(1)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"b{i}")
        for i in range(64)
    ]
    bits = [F.when(F.col(f"b{i}") > 0, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(64)]
    summed = shingles.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)
    return summed.select(*keys, "total", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def _blocks(fingerprint: str) -> Column:
    mask = F.lit((1 << _BLOCK_BITS) - 1).cast("long")
    return F.posexplode(F.array(*[F.shiftrightunsigned(fingerprint, i * _BLOCK_BITS).bitwiseAND(mask) for i in range(RADIUS + 1)])).alias("block", "bits")


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The best window of each document for each benchmark item it contains.

    Columns: the document's id, the item's id, ``start_word`` (from 0),
    ``n_words`` and ``similarity``, the weighted Jaccard similarity of runs of
    ``words`` words with A-Z lower-cased, at least the argument of that name.  A shingle
    weighs more the fewer items have it.

    Texts and items with fewer than ``words`` words match nothing, null and
    empty ones included, and neither do rows without an id.  Repeated rows
    and items count once.  Other columns are not read.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), _words(item_text_col).alias("w"))
    items = items.select("item", F.size("w").alias("n_words"), F.posexplode(_shingles(F.col("w"), words)).alias("item_at", "shingle"))
    items = stored(items.distinct(), "item-shingles")
    n_items = items.select("item").distinct().count()
    weights = items.groupBy("shingle").agg(F.log1p(n_items / F.countDistinct("item")).alias("weight"))
    rarest = F.lit(float(n_items)) if n_items else F.lit(1.0)

    docs = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    shingles = docs.select("doc", F.posexplode(_shingles(_words("text"), words)).alias("at", "shingle"))
    shared = _marked(shingles, "shingle", items).join(items, "shingle")
    windows = shared.select("doc", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"), "n_words").distinct()
    windows = stored(windows, "windows")

    wanted = stored(windows.groupBy("doc").agg(F.collect_list(F.struct("start", "n_words")).alias("windows")), "documents-with-windows")
    texts = _marked(docs, "doc", wanted).join(wanted, "doc").select("doc", "windows", _shingles(_words("text"), words).alias("all"))
    texts = texts.select("doc", "all", F.explode("windows").alias("w")).select("doc", "w.start", "w.n_words", F.slice("all", F.col("w.start") + 1, F.col("w.n_words") - (words - 1)).alias("own"))
    inside = texts.select("doc", "start", "n_words", F.explode(F.array_distinct("own")).alias("shingle")).distinct()
    weighted = inside.join(weights, "shingle", "left").withColumn("weight", F.coalesce("weight", F.log1p(rarest)))
    weighted = stored(weighted, "window-shingles")

    keys = ["doc", "start", "n_words"]
    found = _fingerprints(weighted, keys)
    items_weighted = stored(items.select("item", "n_words", "shingle").distinct().join(weights, "shingle"), "weighted-items")
    known = _fingerprints(items_weighted, ["item", "n_words"]).withColumnsRenamed({"total": "item_total", "fingerprint": "item_fingerprint"})
    near = (
        found.select("*", _blocks("fingerprint"))
        .join(known.select("*", _blocks("item_fingerprint")), ["n_words", "block", "bits"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .select(*keys, "item", "total", "item_total").distinct()
    )
    common = (
        near.join(weighted, keys).join(items_weighted.select("item", "shingle"), ["item", "shingle"])
        .groupBy(*keys, "item", "total", "item_total").agg(F.sum("weight").alias("both"))
    )
    scored = common.withColumn("similarity", F.round(F.col("both") / (F.col("total") + F.col("item_total") - F.col("both")), 9))
    best = scored.where(F.col("similarity") >= similarity).groupBy("doc", "item").agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("b"))
    return best.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), (-F.col("b")["col2"]).alias("start_word"), F.col("b.n_words").alias("n_words"), F.col("b.similarity").alias("similarity")
    )
