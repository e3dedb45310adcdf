"""Queries without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from homeledger.jobs import analytics, models


def test_term_counts(spark, odd):
    rows = spark.read.parquet(f"{odd}/listing_history.parquet").collect()
    listings, counts = defaultdict(set), Counter()
    for r in rows:
        terms = set(re.findall(r"'((?:[^'\\]|\\.)*)'|\"((?:[^\"\\]|\\.)*)\"", r.terms or "")) if r.terms else set()
        items = {a or b for a, b in terms} or {""}
        for t in items:
            listings[t].add(r.id)
            counts[t] += 1
    got = {r.term: (r.listings, r.rows) for r in analytics.term_counts(spark, odd).collect()}
    assert got == {t: (len({i for i in listings[t] if i is not None}), counts[t]) for t in counts}


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/listing_history.parquet").select("bedrooms", "price").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.bedrooms].append(r.price)
    for r in analytics.approx_price_quantiles(spark, sf001).collect():
        prices = sorted(groups[r.bedrooms])
        n = len(prices)
        assert r.rows == n
        for q, value in zip((0.25, 0.5, 0.75, 0.9), (r.p25, r.p50, r.p75, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/listing_batches.parquet").select("run_date", "id", "price").collect()
    ids, fps, n = defaultdict(set), defaultdict(set), Counter()
    for r in rows:
        n[r.run_date] += 1
        ids[r.run_date].add(r.id)
        if r.price is not None:
            fps[r.run_date].add((r.id, r.price))
    for r in analytics.approx_listings_per_day(spark, sf001).collect():
        assert r.rows == n[r.run_date]
        assert abs(r.listings - len(ids[r.run_date])) <= 0.05 * len(ids[r.run_date])
        assert abs(r.fingerprints - len(fps[r.run_date])) <= 0.05 * max(1, len(fps[r.run_date]))


def test_featured_skew_with_a_hot_listing(spark):
    # One made-up listing fills most rows of its date.
    rows = [("2026-03-02", "hot")] * 50 + [("2026-03-02", f"l{i:02d}") for i in range(20)] + [("2026-03-03", "b"), ("2026-03-03", "a")]
    df = spark.createDataFrame(rows, "run_date string, id string")
    from homeledger.operators.lifecycle import featured_listing_skew

    got = [(r.run_date, r.rank, r.id, r.rows) for r in featured_listing_skew(df, 3).orderBy("run_date", "rank").collect()]
    assert got == [("2026-03-02", 1, "hot", 50), ("2026-03-02", 2, "l00", 1), ("2026-03-02", 3, "l01", 1),
                   ("2026-03-03", 1, "a", 1), ("2026-03-03", 2, "b", 1)]


def test_price_model_beats_a_constant_on_held_out_listings(spark, sf001):
    scored = models.price_estimate_model(spark, sf001).filter("held_out AND price > 0")
    stats = scored.select(
        F.avg(F.abs(F.log("estimated_price") - F.log("price"))).alias("model"),
        F.percentile(F.log("price"), 0.5).alias("median_log"),
    ).first()
    baseline = scored.select(F.avg(F.abs(F.log("price") - F.lit(stats.median_log)))).first()[0]
    assert scored.count() > 50
    assert stats.model < 0.9 * baseline


def test_price_model_accuracy_row(spark, sf001):
    row = models.price_model_accuracy(spark, sf001).first()
    assert row.held_out_listings > 50
    assert row.mean_abs_log_error < row.constant_mean_abs_log_error
    assert 0 < row.median_abs_pct_error < 1


def test_asking_vs_estimate_matches_the_estimates(spark, sf0001):
    from homeledger.operators.models import MEDIAN_ACCURACY, asking_vs_estimate

    scored = models.price_estimate_model(spark, sf0001).cache()
    groups = defaultdict(list)
    for r in scored.collect():
        if r.price > 0 and r.estimated_price is not None:
            groups[(r.location, r.bedrooms)].append(r.price / r.estimated_price)
    got = {(r.location, r.bedrooms): r for r in asking_vs_estimate(scored).collect()}
    assert set(got) == set(groups)
    for key, ratios in groups.items():
        ratios.sort()
        n = len(ratios)
        row = got[key]
        # The median is one of the ratios; its rank may be off by one part in the stated accuracy.
        off = math.floor(n / MEDIAN_ACCURACY)
        middle = math.ceil(n / 2) - 1
        assert row.listings == n
        assert ratios[middle - off] - 1e-9 <= row.median_ratio <= ratios[middle + off] + 1e-9
        assert abs(row.share_above - sum(x > 1 for x in ratios) / n) < 1e-9


def test_lifecycle_on_made_up_rows(spark):
    rows = [
        ("a", "2026-03-02", 100), ("a", "2026-03-02", 90), ("a", "2026-03-03", 90), ("a", "2026-03-05", 80),
        ("a", "2026-03-06", None), ("b", "2026-03-02", None), ("b", "2026-03-03", 5), ("c", "2026-03-06", 1),
    ]
    df = spark.createDataFrame(rows, "id string, run_date string, price bigint").withColumn("run_date", F.col("run_date").cast("date")).withColumn("search_id", F.lit(1))
    from homeledger.operators import lifecycle as L

    periods = [(r.id, r.price, str(r.valid_from), str(r.last_seen), str(r.valid_to), r.is_current) for r in L.listing_price_periods(df).orderBy("id", "valid_from").collect()]
    assert periods == [
        ("a", 90, "2026-03-02", "2026-03-03", "2026-03-05", False),
        ("a", 80, "2026-03-05", "2026-03-05", "None", True),
        ("b", 5, "2026-03-03", "2026-03-03", "None", True),
        ("c", 1, "2026-03-06", "2026-03-06", "None", True),
    ]
    spans = {r.id: (str(r.first_run_date), str(r.last_run_date), r.run_dates, r.prices, r.first_price, r.last_price) for r in L.listing_lifespans(df).collect()}
    assert spans["a"] == ("2026-03-02", "2026-03-06", 4, 3, 90, None)
    assert spans["b"] == ("2026-03-02", "2026-03-03", 2, 1, None, 5)
    diff = {r.id: (r.status, r.old_price, r.new_price) for r in L.snapshot_diff(df, "2026-03-05", "2026-03-06").collect()}
    assert diff == {"a": ("repriced", 80, None), "c": ("added", None, 1)}
    gone = {r.id: (str(r.last_run_date), r.last_price, r.days_missing) for r in L.withdrawn_listings(df).collect()}
    assert gone == {"b": ("2026-03-03", 5, 3)}


def test_price_stats_in_first_seen_order(spark):
    from homeledger.operators.analytics import price_stats

    rows = [(0, 3, 10), (1, 1, 5), (2, 3, 20), (3, 2, 7), (4, 1, 0)]
    df = spark.createDataFrame(rows, "seq bigint, bedrooms bigint, price bigint")
    got = [(r.bedrooms, r.min, r.max, r.mean) for r in price_stats(df, order_by=["seq"]).collect()]
    assert got == [(3, 10, 20, 15.0), (1, 0, 5, 2.5), (2, 7, 7, 7.0)]
