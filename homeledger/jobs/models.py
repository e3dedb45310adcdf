"""Price estimation job: fit on current listings, score every current listing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import lifecycle
from homeledger.operators import models as M
from homeledger.sources.tables import read_table


def price_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated asking price of every current listing from its rooms, terms and location.

    The model is fitted on four in five listings with a positive price; the
    fifth, flagged ``held_out``, measures accuracy on listings it never saw.
    Listing prices come from the latest batch values; stored history prices
    of listings not in the batches add training rows without a location.
    """
    rows = read_table(spark, folder, "listing_batches")
    searches = read_table(spark, folder, "searches")
    # Fitting runs several passes (indexing, then the regression), so the inputs are kept once computed.
    current = lifecycle.current_listings(rows).join(M.listing_locations(rows, searches), "id", "left").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    history = read_table(spark, folder, "listing_history")
    past = history.join(current.select("id"), "id", "left_anti").select(
        "id", "price", "bedrooms", "bathrooms", "livingrooms", "terms", F.lit(None).cast("string").alias("location")
    )
    cols = ["id", "price", "bedrooms", "bathrooms", "livingrooms", "terms", "location"]
    labelled = (
        current.select(*cols)
        .unionByName(past)
        .withColumn("held_out", M.holdout_flag(F.col("id")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    model = M.fit_price_model(labelled.filter(~F.col("held_out")))
    scored = M.estimate_prices(model, current.select(*cols).withColumn("held_out", M.holdout_flag(F.col("id"))))
    return scored.select(
        "id", "location", "bedrooms", "bathrooms", "livingrooms", "terms", "price",
        F.round("estimated_price", 0).alias("estimated_price"), "held_out",
    )


def price_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the price estimates, next to a constant guess."""
    return M.held_out_accuracy(price_estimate_model(spark, folder))


def asking_vs_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and bedroom count, how asking prices sit against the price model's estimates."""
    return M.asking_vs_estimate(price_estimate_model(spark, folder))
