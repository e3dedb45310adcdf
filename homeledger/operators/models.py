"""Asking-price estimates from rooms, tenure terms and location, with Spark ML.

Training and scoring are distributed: feature encoding is a Spark ML
pipeline and the regression's gradient sums are tree-aggregated across
partitions.  Prices are modelled on a log scale, as a listing's price grows
roughly by a factor per extra room rather than by a fixed amount.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions import cleaning as C

# Term badges turned into yes/no features, as they appear on the cards.
TERM_FEATURES = ["Freehold", "Leasehold", "Share of freehold", "Chain free"]


def normal_location(name: str) -> Column:
    """A location in lower case, without white space around it."""
    return F.lower(F.regexp_replace(name, "^\\s+|\\s+$", ""))


def listing_locations(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Each listing's normalized search location: the one it was shown under most.

    Of several shown equally often, the shortest name counts, and of those the last in order.
    """
    shown = rows.join(searches.select("search_id", normal_location("location").alias("location")), "search_id")
    counts = shown.groupBy("id", "location").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("id").agg(F.max(F.struct("n", (F.lit(0) - F.length("location")).alias("k"), "location")).alias("b"))
    return best.select("id", F.col("b.location").alias("location"))


def features(listings: DataFrame) -> DataFrame:
    """Model inputs: rooms, one flag per known term badge, and the location (or 'unknown')."""
    terms = C.parse_terms_literal("terms")
    flags = [F.array_contains(terms, t).cast("double").alias(f"term_{i}") for i, t in enumerate(TERM_FEATURES)]
    return listings.select(
        "*",
        *flags,
        F.coalesce(F.col("location"), F.lit("unknown")).alias("area"),
        F.col("bedrooms").cast("string").alias("beds_band"),
    )

#: Accuracy of medians over continuous values: their rank is off by at most one part in this many.
MEDIAN_ACCURACY = 10_000


def _pipeline() -> Pipeline:
    term_cols = [f"term_{i}" for i in range(len(TERM_FEATURES))]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["area", "beds_band"], outputCols=["area_ix", "beds_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["area_ix", "beds_ix"], outputCols=["area_vec", "beds_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["bedrooms", "bathrooms", "livingrooms", *term_cols, "area_vec", "beds_vec"],
                outputCol="features",
                handleInvalid="keep",
            ),
            LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01, elasticNetParam=0.0, solver="l-bfgs"),
        ]
    )


def holdout_flag(id_col: Column, share: int = 5) -> Column:
    """A stable one-in-``share`` split of listings for held-out evaluation."""
    return F.pmod(F.xxhash64(id_col), F.lit(share)) == 0


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the estimator on listings with a positive price."""
    data = features(train.filter(F.col("price") > 0)).withColumn("log_price", F.log(F.col("price").cast("double")))
    return _pipeline().fit(data)


def estimate_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Listings with ``estimated_price`` in pounds."""
    scored = model.transform(features(listings))
    return scored.withColumn("estimated_price", F.exp("prediction"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """One row: held-out listings, mean absolute log error, median absolute percentage error, and the
    same log error for a constant guess (the held-out median), to show what the model adds.

    The ranks of both medians are within 1 / ``MEDIAN_ACCURACY`` of the middle."""
    ev = scored.filter(F.col("held_out") & (F.col("price") > 0)).select(
        F.log(F.col("price").cast("double")).alias("actual"), F.log("estimated_price").alias("guess"),
        (F.abs(F.col("estimated_price") - F.col("price")) / F.col("price")).alias("ape"),
    )
    median_log = F.lit(ev.agg(F.percentile_approx("actual", 0.5, MEDIAN_ACCURACY)).first()[0])
    return ev.agg(
        F.count(F.lit(1)).alias("held_out_listings"),
        F.avg(F.abs(F.col("guess") - F.col("actual"))).alias("mean_abs_log_error"),
        F.percentile_approx("ape", 0.5, MEDIAN_ACCURACY).alias("median_abs_pct_error"),
        F.avg(F.abs(F.col("actual") - median_log)).alias("constant_mean_abs_log_error"),
    )


def asking_vs_estimate(scored: DataFrame) -> DataFrame:
    """Per location and bedroom count: listings, median asking-to-estimate ratio, share priced above the estimate."""
    priced = scored.filter((F.col("price") > 0) & F.col("estimated_price").isNotNull())
    ratio = F.col("price") / F.col("estimated_price")
    return priced.groupBy("location", "bedrooms").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(ratio, 0.5, MEDIAN_ACCURACY).alias("median_ratio"),
        F.avg((ratio > 1).cast("double")).alias("share_above"),
    )
