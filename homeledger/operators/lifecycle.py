"""How listings come, change price and go across run dates.

Most jobs first reduce the batches to one row per (listing, run date), a
map-side-combined aggregation, so that a featured listing shown on every
page of every search shrinks to one row per day before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions import cleaning as C
from homeledger.operators.models import MEDIAN_ACCURACY, normal_location
from homeledger.schema import LISTING_COLUMNS
from homeledger.session import day_start_micros, MICROS_PER_HOUR, utc_date

def daily_prices(rows: DataFrame) -> DataFrame:
    """One row per (id, run_date) with a non-null price: the least price that day."""
    return rows.filter(F.col("price").isNotNull()).groupBy("id", "run_date").agg(F.min("price").alias("price"))


def price_change_events(rows: DataFrame) -> DataFrame:
    """Every change of a listing's daily price from its previous run date."""
    daily = daily_prices(rows)
    w = Window.partitionBy("id").orderBy("run_date")
    steps = daily.select(
        "id",
        "run_date",
        F.lag("run_date").over(w).alias("previous_run_date"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    return steps.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price"))).select(
        "id",
        "run_date",
        "previous_run_date",
        "old_price",
        "new_price",
        (F.col("new_price") - F.col("old_price")).alias("change"),
    )


def _least_price_on(date_key: Column) -> Column:
    # Struct ordering: earliest date key first, then non-null prices before nulls, then least price.
    return F.min(F.struct(date_key.alias("k"), F.col("price").isNull().alias("missing"), F.col("price").alias("p")))


def listing_lifespans(rows: DataFrame) -> DataFrame:
    """Per listing: first and last run date, number of dates, prices and searches, first and last price."""
    shown = rows.select("id", "run_date", "search_id", "price").distinct()
    out = shown.groupBy("id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count_distinct("run_date").alias("run_dates"),
        F.count_distinct("price").alias("prices"),
        _least_price_on(F.unix_date("run_date")).alias("first"),
        _least_price_on(-F.unix_date("run_date")).alias("last"),
        F.count_distinct("search_id").alias("searches"),
    )
    return out.select(
        "id",
        "first_run_date",
        "last_run_date",
        "run_dates",
        "prices",
        F.col("first")["p"].alias("first_price"),
        F.col("last")["p"].alias("last_price"),
        "searches",
    )


def new_listings_per_day(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per run date: listings seen for the first time (absent from history) and all listings of the date."""
    per_day = rows.select("run_date", "id").distinct()
    first_seen = per_day.groupBy("id").agg(F.min("run_date").alias("run_date"))
    fresh = first_seen.join(history.select("id"), "id", "left_anti")
    new_counts = fresh.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_listings"))
    totals = per_day.groupBy("run_date").agg(F.count(F.lit(1)).alias("listings"))
    return totals.join(new_counts, "run_date", "left").select(
        "run_date", F.coalesce("new_listings", F.lit(0).cast("bigint")).alias("new_listings"), "listings"
    )


def withdrawn_listings(rows: DataFrame) -> DataFrame:
    """Listings whose last run date is before the latest one, with their last price and days missing."""
    latest = rows.agg(F.max("run_date")).scalar()
    daily = rows.groupBy("id", "run_date").agg(F.min("price").alias("price"))
    per_id = daily.groupBy("id").agg(
        F.max("run_date").alias("last_run_date"), _least_price_on(-F.unix_date("run_date")).alias("last")
    )
    return per_id.filter(F.col("last_run_date") < latest).select(
        "id",
        "last_run_date",
        F.col("last")["p"].alias("last_price"),
        F.date_diff(latest, F.col("last_run_date")).cast("int").alias("days_missing"),
    )


def snapshot_diff(rows: DataFrame, old_date, new_date) -> DataFrame:
    """Listings added, removed or repriced between two run dates' snapshots.

    One aggregation over the two dates' rows, with no join: a listing's
    presence and least price on each date are folded into one row per id.
    """
    old_date = old_date if isinstance(old_date, Column) else F.lit(old_date)
    new_date = new_date if isinstance(new_date, Column) else F.lit(new_date)
    two = rows.filter((F.col("run_date") == old_date) | (F.col("run_date") == new_date))
    per_id = two.groupBy("id").agg(
        F.max(F.col("run_date") == old_date).alias("on_old"),
        F.max(F.col("run_date") == new_date).alias("on_new"),
        F.min(F.when(F.col("run_date") == old_date, F.col("price"))).alias("old_price"),
        F.min(F.when(F.col("run_date") == new_date, F.col("price"))).alias("new_price"),
    )
    status = (
        F.when(F.col("on_old") & ~F.col("on_new"), F.lit("removed"))
        .when(~F.col("on_old") & F.col("on_new"), F.lit("added"))
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), F.lit("repriced"))
    )
    return per_id.select("id", status.alias("status"), "old_price", "new_price").filter(F.col("status").isNotNull())


def listing_price_periods(rows: DataFrame) -> DataFrame:
    """Price periods per listing: from which run date to which each asking price held."""
    daily = daily_prices(rows)
    w = Window.partitionBy("id").orderBy("run_date")
    marked = daily.withColumn(
        "starts", F.coalesce(F.lag("price").over(w) != F.col("price"), F.lit(True)).cast("int")
    ).withColumn("period", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = marked.groupBy("id", "period").agg(
        F.first("price").alias("price"), F.min("run_date").alias("valid_from"), F.max("run_date").alias("last_seen")
    )
    w2 = Window.partitionBy("id").orderBy("period")
    return periods.select(
        "id",
        "price",
        "valid_from",
        "last_seen",
        F.lead("valid_from").over(w2).alias("valid_to"),
        F.lead("valid_from").over(w2).isNull().alias("is_current"),
    )


def current_listings(rows: DataFrame) -> DataFrame:
    """One row per listing with its latest seen values.

    The latest row is the greatest run date, then latest ingest time, then
    least price, then greatest description.  Taking a maximum is associative
    and commutative, so applying batches one at a time in any order, or all
    at once, or twice, gives the same table; older batches never win over
    newer ones.  Whole rows are compared only within a listing's latest run date.
    """
    valid = rows.filter(
        F.col("price").isNotNull()
        & F.col("bedrooms").isNotNull()
        & F.col("bathrooms").isNotNull()
        & F.col("livingrooms").isNotNull()
    )
    payload = [c for c in LISTING_COLUMNS if c not in ("id", "price", "description", "finger_print")]
    best = F.max(
        F.struct(
            F.col("last_run_date"),
            F.col("ingested_at"),
            (-F.col("price")).alias("neg_price"),
            F.col("description"),
            *[F.col(c) for c in payload],
        )
    ).alias("best")
    latest = valid.withColumnRenamed("run_date", "last_run_date") if "run_date" in valid.columns else valid
    newest = latest.groupBy("id").agg(F.max("last_run_date").alias("last_run_date")).alias("newest")
    same = F.col("rows.id").eqNullSafe(F.col("newest.id")) & F.col("rows.last_run_date").eqNullSafe(
        F.col("newest.last_run_date")
    )
    out = latest.alias("rows").join(newest, same, "left_semi").groupBy("id").agg(best)
    return out.select(
        "id",
        *[F.col("best")[c].alias(c) for c in ("listing_title", "description", "listed_date", "address")],
        (-F.col("best")["neg_price"]).alias("price"),
        *[F.col("best")[c].alias(c) for c in ("bedrooms", "bathrooms", "livingrooms", "terms")],
        C.fingerprint(F.col("id"), -F.col("best")["neg_price"]).alias("finger_print"),
        F.col("best")["last_run_date"].alias("last_run_date"),
        F.col("best")["ingested_at"].alias("ingested_at"),
    )


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of listing rows into a current-state table keyed by id."""
    incoming = batch.withColumnRenamed("run_date", "last_run_date")
    cols = ["id", *[c for c in LISTING_COLUMNS if c not in ("id", "finger_print")], "last_run_date", "ingested_at"]
    merged = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return current_listings(merged)


def repeated_listings_per_run(rows: DataFrame) -> DataFrame:
    """Listings shown more than once on one run date, with row, search and exact-repeat counts."""
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    per = whole.groupBy("run_date", "id").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("search_id").alias("searches"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per.filter(F.col("rows") > 1).select(
        "run_date", "id", "rows", "searches", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")
    )


def late_arrivals_report(rows: DataFrame) -> DataFrame:
    """Per run date: rows, rows ingested on a later UTC day, and the greatest delay in hours."""
    start = day_start_micros(F.col("run_date"))
    delay = F.unix_micros("ingested_at") - start
    late = delay >= F.lit(86_400_000_000)
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(F.when(late, delay / F.lit(float(MICROS_PER_HOUR)))).alias("max_delay_hours"),
    )


def snapshot_partition_counts(rows: DataFrame) -> DataFrame:
    """Per run date: rows, distinct listings, distinct fingerprints, and rows that arrived late."""
    late = utc_date(F.col("ingested_at")) > F.col("run_date")
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("listings"),
        F.count_distinct(C.fingerprint()).alias("fingerprints"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def search_run_summary(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Per search and run date: rows, distinct listings, pages, price range, and the search's location."""
    per = rows.groupBy("search_id", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("listings"),
        F.max("page_no").alias("pages"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per.join(searches.select("search_id", "location"), "search_id", "left").select(
        "search_id", "run_date", "location", "rows", "listings", "pages", "min_price", "max_price"
    )


def featured_listing_skew(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most shown listings of each run date and their share of the date's rows.

    The rank filter lets Spark keep only the top ``k`` per date inside each
    task before the shuffle, so a date with many listings is never sorted whole.
    """
    counts = rows.groupBy("run_date", "id").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("run_date").orderBy(F.col("rows").desc(), F.col("id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("total"))
    return top.join(totals, "run_date").select(
        "run_date", F.col("rank").cast("int").alias("rank"), "id", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def term_counts(history: DataFrame) -> DataFrame:
    """Listings and rows per term badge; a row without terms counts under ''."""
    terms = C.parse_terms_literal("terms")
    with_terms = history.select(
        "id", F.explode(F.when(F.size(terms) > 0, F.array_distinct(terms)).otherwise(F.array(F.lit("")))).alias("term")
    )
    return with_terms.groupBy("term").agg(F.count_distinct("id").alias("listings"), F.count(F.lit(1)).alias("rows"))


def price_cut_report(rows: DataFrame) -> DataFrame:
    """Per run date: listings repriced since their previous date, how many went down or up, and the median cut.

    Cuts are measured in pounds and as a fraction of the earlier price.  The median
    fraction is a cut of the date whose rank is within 1 / ``MEDIAN_ACCURACY`` of the middle.  A price
    of 0 means that none was shown, so such sightings are passed over.
    """
    events = price_change_events(rows.filter("price > 0"))
    cut = F.when(F.col("change") < 0, -F.col("change"))
    cut_share = F.when((F.col("change") < 0) & (F.col("old_price") > 0), -F.col("change") / F.col("old_price"))
    return events.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("repriced"),
        F.count(cut).alias("reductions"),
        F.count(F.when(F.col("change") > 0, F.lit(1))).alias("increases"),
        F.percentile(cut, 0.5).alias("median_cut"),
        F.percentile_approx(cut_share, 0.5, MEDIAN_ACCURACY).alias("median_cut_share"),
    )


def days_on_market(rows: DataFrame) -> DataFrame:
    """For listings no longer shown on the latest run date: days from first to last sighting, per bedroom count.

    A listing's bedroom count is the greatest one of the last date that has any;
    listings that never have one are left out.
    """
    latest = rows.agg(F.max("run_date")).scalar()
    daily = rows.groupBy("id", "run_date").agg(F.max("bedrooms").alias("bedrooms"))
    per_id = daily.groupBy("id").agg(
        F.min("run_date").alias("first"),
        F.max("run_date").alias("last"),
        F.max(F.when(F.col("bedrooms").isNotNull(), F.struct("run_date", "bedrooms"))).alias("rooms"),
    )
    gone = per_id.filter((F.col("last") < latest) & F.col("rooms").isNotNull()).select(
        F.col("rooms")["bedrooms"].alias("bedrooms"), F.date_diff("last", "first").alias("days")
    )
    return gone.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("days").alias("mean_days"),
        F.percentile(F.col("days"), 0.5).alias("median_days"),
    )


def relisted_listings(rows: DataFrame, min_gap_days: int = 14) -> DataFrame:
    """Listings that vanished for at least ``min_gap_days`` between two sightings, with prices either side.

    A sighting without a price counts as one; its price is then null.
    """
    daily = rows.groupBy("id", "run_date").agg(F.min("price").alias("price"))
    w = Window.partitionBy("id").orderBy("run_date")
    steps = daily.select(
        "id",
        F.lag("run_date").over(w).alias("last_seen_before"),
        F.col("run_date").alias("seen_again"),
        F.lag("price").over(w).alias("price_before"),
        F.col("price").alias("price_after"),
    )
    gap = F.date_diff(F.col("seen_again"), F.col("last_seen_before"))
    return steps.filter(gap >= min_gap_days).select(
        "id", "last_seen_before", "seen_again", gap.cast("int").alias("gap_days"), "price_before", "price_after"
    )


def price_cut_report_by_location(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """``price_cut_report`` per run date and location; each listing counts under its own location."""
    events = price_change_events(rows.filter("price > 0")).join(locations, "id")
    cut = F.when(F.col("change") < 0, -F.col("change"))
    cut_share = F.when((F.col("change") < 0) & (F.col("old_price") > 0), -F.col("change") / F.col("old_price"))
    return events.groupBy("run_date", "location").agg(
        F.count(F.lit(1)).alias("repriced"),
        F.count(cut).alias("reductions"),
        F.count(F.when(F.col("change") > 0, F.lit(1))).alias("increases"),
        F.percentile(cut, 0.5).alias("median_cut"),
        F.percentile_approx(cut_share, 0.5, MEDIAN_ACCURACY).alias("median_cut_share"),
    )


def stale_listings(rows: DataFrame, locations: DataFrame, min_days: int = 28) -> DataFrame:
    """Listings shown on the latest run date whose current asking price has held for at least ``min_days``, with their location.

    Candidates for a price cut: the current price period started ``days_unchanged``
    days before the listing's last sighting.
    """
    latest = rows.agg(F.max("run_date")).scalar()
    periods = listing_price_periods(rows).filter(F.col("is_current") & (F.col("price") > 0) & (F.col("last_seen") == latest))
    days = F.date_diff(F.col("last_seen"), F.col("valid_from"))
    return (
        periods.filter(days >= min_days)
        .join(locations, "id", "left")
        .select("id", "location", "price", "valid_from", "last_seen", days.cast("int").alias("days_unchanged"))
    )


def price_cut_response(rows: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """For listings no longer shown on the latest run date: were they ever cut in price, and how long
    did they stay listed.  One row for listings with at least one cut and one for the rest.

    For cut listings, ``median_days_after_cut`` is the median of days from the first cut to the
    last sighting; ``median_days_listed`` is from first to last sighting for every listing.
    With ``locations`` (id, location) the rows are split by location as well.
    """
    latest = rows.agg(F.max("run_date")).scalar()
    spans = rows.groupBy("id").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    cuts = price_change_events(rows.filter("price > 0")).filter(F.col("change") < 0).groupBy("id").agg(F.min("run_date").alias("first_cut"))
    gone = spans.filter(F.col("last") < latest).join(cuts, "id", "left")
    keys = [F.col("first_cut").isNotNull().alias("was_cut")]
    if locations is not None:
        gone = gone.join(locations, "id")
        keys = [F.col("location"), *keys]
    return gone.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile(F.date_diff(F.col("last"), F.col("first")), 0.5).alias("median_days_listed"),
        F.percentile(F.date_diff(F.col("last"), F.col("first_cut")), 0.5).alias("median_days_after_cut"),
    )


def search_top_listing_share(rows: DataFrame) -> DataFrame:
    """Per search and run date: rows, the most shown listing (ties by id), its rows and share.

    Like ``featured_listing_skew``, the rank filter lets Spark keep one row per
    (search, date) in each task before the shuffle.
    """
    counts = rows.groupBy("search_id", "run_date", "id").agg(F.count(F.lit(1)).alias("top_rows"))
    w = Window.partitionBy("search_id", "run_date").orderBy(F.col("top_rows").desc(), F.col("id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == 1)
    totals = rows.groupBy("search_id", "run_date").agg(F.count(F.lit(1)).alias("rows"))
    return top.join(totals, ["search_id", "run_date"]).select(
        "search_id", "run_date", "rows", F.col("id").alias("top_id"), "top_rows",
        (F.col("top_rows") / F.col("rows")).alias("share"),
    )


def location_moves(showings: DataFrame) -> DataFrame:
    """Changes of a listing's most-shown location from one of its run dates to the next.

    Locations are normalized; null and empty ones are passed over.  A date on which
    several share the lead settles nothing and is skipped.
    """
    shown = showings.withColumn("location", normal_location("location")).filter("location <> ''")
    counts = shown.groupBy("id", "run_date", "location").agg(F.count(F.lit(1)).alias("n"))
    best = F.max("n").over(Window.partitionBy("id", "run_date"))
    leading = counts.withColumn("best", best).filter("n = best").groupBy("id", "run_date")
    settled = leading.agg(F.count(F.lit(1)).alias("leaders"), F.min("location").alias("location")).filter("leaders = 1")
    w = Window.partitionBy("id").orderBy("run_date")
    steps = settled.select(
        "id", "run_date", F.lag("run_date").over(w).alias("previous_run_date"),
        F.lag("location").over(w).alias("old_location"), F.col("location").alias("new_location"),
    )
    return steps.filter("old_location <> new_location")


def new_listing_share_by_location(rows: DataFrame, searches: DataFrame, history: DataFrame) -> DataFrame:
    """Per run date and location: listings shown, and those seen for the first time that day anywhere."""
    first = rows.groupBy("id").agg(F.min("run_date").alias("run_date")).join(history.select("id"), "id", "left_anti")
    places = searches.select("search_id", normal_location("location").alias("location"))
    shown = rows.select("search_id", "run_date", "id").join(places, "search_id").select("run_date", "location", "id").distinct()
    marked = shown.join(first.withColumn("is_new", F.lit(1)), ["id", "run_date"], "left")
    counted = marked.groupBy("run_date", "location").agg(F.count("is_new").alias("new_listings"), F.count(F.lit(1)).alias("listings"))
    return counted.withColumn("new_share", F.col("new_listings") / F.col("listings"))
