"""Breaks in the price level, against every possible split and with planted breaks; all prices are made up for the test."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from homeledger.operators.market import price_break_dates, split_periods

MONDAY = date(2026, 3, 2)


def _cheapest(groups):
    """The least cost over all splits, fewest periods first."""
    whole = np.concatenate(groups)
    price = 4 * np.log(len(groups)) * whole.var()
    best = None
    for k in range(len(groups)):
        for cuts in combinations(range(1, len(groups)), k):
            edges = [0, *cuts, len(groups)]
            parts = [np.concatenate(groups[a:b]) for a, b in zip(edges, edges[1:])]
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price
            if best is None or cost < best[0] - 1e-9:
                best = cost, [(a, b - 1) for a, b in zip(edges, edges[1:])]
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_equals_the_best_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    level = np.repeat(rng.normal(0, 1, 3), (3, 2, 4))
    groups = [rng.normal(m, 0.3, rng.integers(1, 9)) for m in level]
    found = split_periods(*(np.array(x) for x in zip(*[(len(g), g.sum(), (g**2).sum()) for g in groups])))
    assert found == _cheapest(groups)


def test_planted_break_and_flat_series(spark):
    rows = []
    for week in range(12):
        for home in range(8):
            noise = 1 + 0.01 * ((home * 7 + week * 3) % 5 - 2)
            day = MONDAY + timedelta(days=7 * week + home % 7)
            rows.append((f"a{week}-{home}", day, int(200_000 * noise * (1.2 if week >= 7 else 1)), 2, 1))
            rows.append((f"b{week}-{home}", day, 300_000, 3, 2))
    # Known, unpriced, unplaced and repeated rows, and one seen again later at another price.
    rows += [("old", MONDAY, 9, 2, 1), ("free", MONDAY, 0, 2, 1), ("lost", MONDAY, 9, 2, 9), ("bare", MONDAY, 9, None, 1), rows[0]]
    rows.append(("a0-0", MONDAY + timedelta(days=60), 5, 2, 1))
    batch = spark.createDataFrame(rows, "id string, run_date date, price bigint, bedrooms bigint, search_id bigint")
    searches = spark.createDataFrame([(1, " Kent/Deal "), (2, "kent/dover")], "search_id bigint, location string")
    history = spark.createDataFrame([("old",), (None,)], "id string")
    got = price_break_dates(batch, searches, history).collect()
    by_place = {}
    for r in sorted(got, key=lambda r: r.first_week):
        by_place.setdefault(r.location, []).append(((r.first_week - MONDAY).days // 7, (r.last_week - MONDAY).days // 7, r.observations))
    deal = next(v for k, v in by_place.items() if k and "deal" in k)
    dover = next(v for k, v in by_place.items() if k and "dover" in k)
    assert deal == [(0, 6, 56), (7, 11, 40)]
    assert dover == [(0, 11, 96)]
    assert by_place[None] == [(0, 6, 112), (7, 11, 80)]
    assert next(r.price_index for r in got if r.location and "dover" in r.location) == pytest.approx(100)
    assert price_break_dates(batch.limit(0), searches, history).count() == 0
