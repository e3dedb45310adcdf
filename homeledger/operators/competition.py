"""How listings stand against each other: time on the market, rivals, comparable homes, known prices.

A crowded location or a featured listing never becomes one task's work: rows
are first reduced to one per day, price or hour, and only those are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions import cleaning as C
from homeledger.operators.lifecycle import current_listings
from homeledger.operators.models import normal_location


def listing_spans(rows: DataFrame) -> DataFrame:
    """Per id: first and last run date, and the greatest bedroom count."""
    return rows.groupBy("id").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"), F.max("bedrooms").alias("bedrooms"))


def main_locations(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Each id's normalized location: the one that most of its rows were read under, the first in order on ties."""
    places = searches.select("search_id", normal_location("location").alias("location")).where("location is not null")
    counts = rows.join(places, "search_id").groupBy("id", "location").agg(F.count("*").alias("rows"))
    return counts.groupBy("id").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "location")).alias("most")).select("id", "most.location")


def time_on_market_curve(rows: DataFrame) -> DataFrame:
    """Share of listings still on the market after so many days, per bedroom count and overall (null).

    A listing shown on the latest run date is unfinished: it counts among those
    at risk up to its age, but not among those that ended.
    """
    spans = listing_spans(rows).select(
        F.datediff("last", "first").alias("days"), "bedrooms", (F.col("last") < rows.agg(F.max("run_date")).scalar()).cast("long").alias("ended")
    )
    # The overall group and listings without a bedroom count would share the null key, so groups are arrays.
    groups = F.when(F.col("bedrooms").isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(F.array("bedrooms", F.lit(None).cast("bigint")))
    daily = spans.select(F.explode(groups).alias("bedrooms"), "days", "ended").groupBy("bedrooms", "days").agg(F.count("*").alias("n"), F.sum("ended").alias("ended"))
    by_days = Window.partitionBy("bedrooms").orderBy("days")
    at_risk = daily.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("bedrooms", "days", "at_risk", "ended", left.alias("share_left"))


def price_as_of_card(cards: DataFrame, rows: DataFrame) -> DataFrame:
    """Each card's price beside the last one known for its listing when the card was captured.

    Known are rows that had arrived before; of these the latest run date
    counts, then the latest arrival, then the least price.  Every hour of a
    listing starts with what was known before it, so hours are independent.
    """
    price, _ = C.price_from_text("price_text")
    cards = cards.select("search_id", "page_no", "card_pos", "id", "scraped_at", price.alias("card_price"))
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    best = F.max(F.struct("run_date", "ingested_at", (-F.col("price")).alias("price"))).alias("known")
    known = rows.where("price > 0 and id is not null and ingested_at is not null").groupBy("id", "ingested_at").agg(best)
    hours = known.groupBy("id", hour("ingested_at")).agg(F.max("known").alias("known"))
    asked = cards.where("id is not null").select("id", hour("scraped_at")).distinct()
    earlier = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.join(asked, ["id", "hour"], "full").withColumn("known", F.max("known").over(earlier)).where("known is not null")

    # At equal times the card comes first: a row has to have arrived before it.
    card = F.struct("search_id", "page_no", "card_pos", "scraped_at", "card_price").alias("card")
    events = cards.where("id is not null").select("id", hour("scraped_at"), F.col("scraped_at").alias("time"), F.lit(0).alias("kind"), card)
    arrived = known.select("id", hour("ingested_at"), F.col("ingested_at").alias("time"), F.lit(1).alias("kind"), "known")
    events = events.unionByName(arrived, allowMissingColumns=True).unionByName(hours.withColumn("kind", F.lit(-1)), allowMissingColumns=True)
    so_far = Window.partitionBy("id", "hour").orderBy(F.col("kind") >= 0, "time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("known", F.max("known").over(so_far)).where("card is not null").select("id", "card.*", "known")
    matched = matched.unionByName(cards.where("id is null"), allowMissingColumns=True)
    known_price = -F.col("known.price")
    return matched.select(
        "search_id", "page_no", "card_pos", "id", "scraped_at", "card_price", known_price.alias("known_price"), F.col("known.run_date").alias("known_run_date"),
        F.when(F.col("card_price") != 0, F.col("card_price") - known_price).alias("change"),
    )


def rival_listings(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """How many listings of the same location and bedroom count were on sale at the same time as each listing.

    Pairs are never formed: starts and ends are counted per day, and running
    totals at a listing's first and last day give its rivals and their mean
    number per day.
    """
    day = lambda date: F.unix_date(date).cast("bigint")
    spans = listing_spans(rows).where("bedrooms is not null").join(main_locations(rows, searches), "id")
    spans = spans.select("id", "location", "bedrooms", day("first").alias("first"), day("last").alias("last"))
    place = ["location", "bedrooms"]
    marks = F.inline(F.array(*[
        F.struct(at.alias("day"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
        for at, starts, ends in ((F.col("first"), 1, 0), (F.col("last"), 0, 1), (F.col("first") - 1, 0, 0))
    ]))
    days = spans.select(*place, marks).groupBy(*place, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    to_day = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda value: F.sum(value).over(to_day)
    started, ended, d = total("starts"), total("ends"), F.col("day")
    # Listings on sale, summed over all days up to this one.
    listing_days = (d + 1) * started - total(d * F.col("starts")) - d * ended + total(d * F.col("ends"))
    days = days.select(*place, "day", started.alias("started"), ended.alias("ended"), listing_days.alias("listing_days"))
    at = lambda name, moved: days.select(*place, (d + moved).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("started", "ended", "listing_days")])
    joined = spans.join(at("last", 0), [*place, "last"]).join(at("first", 1), [*place, "first"])
    length = F.col("last") - F.col("first") + 1
    return joined.select(
        "id", *place, (F.col("last_started") - F.col("first_ended") - 1).alias("rivals"),
        ((F.col("last_listing_days") - F.col("first_listing_days")) / length - 1).alias("mean_rivals"),
    )


def comparable_listings(rows: DataFrame, searches: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other listings of the same location and bedroom count at the nearest price, ties by id.

    Listings at one price share their candidates: the first ``k + 1`` ids of
    each of the ``k`` next prices on either side and of their own.  A location
    is thus put in order by its distinct prices, however many listings it has.
    """
    current = current_listings(rows).where("price > 0").select("id", "price", "bedrooms").join(main_locations(rows, searches), "id")
    place = ["location", "bedrooms"]
    first = current.withColumn("n", F.row_number().over(Window.partitionBy(*place, "price").orderBy("id"))).where(F.col("n") <= k + 1)
    levels = first.groupBy(*place, "price").agg(F.collect_list("id").alias("ids"))
    near = Window.partitionBy(*place).orderBy("price").rowsBetween(-k, k)
    levels = levels.withColumn("near", F.collect_list(F.struct("price", "ids")).over(near))
    option = lambda level: F.transform(level["ids"], lambda i: F.struct(F.abs(level["price"] - F.col("price")).alias("distance"), i.alias("id"), level["price"].alias("price")))
    levels = levels.select(*place, "price", F.slice(F.array_sort(F.flatten(F.transform("near", option))), 1, k + 1).alias("options"))
    others = F.slice(F.filter("options", lambda o: o["id"] != F.col("id")), 1, k)
    return current.join(levels, [*place, "price"]).select("id", "price", F.posexplode(others).alias("at", "other")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("comparable_id"), (F.col("other.price") - F.col("price")).alias("price_difference")
    )
