"""A whole daily run over two made-up days of result pages."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from homeledger.jobs import storage
from homeledger.plans import runs
from homeledger.schema import LISTING_COLUMNS
from homeledger.sources import snapshots

PAGER = '<div data-testid="pagination"><div class="_14xj7k72"><a class="qimhss0 qimhss3 qimhss9 _194zg6t8" href="{href}">n</a></div></div>'


def card(id_, price, rooms="2 Bedrooms"):
    return (
        f'<div class="dkr2t82" id="{id_}"><p data-testid="listing-price">£{price:,}</p>'
        f'<h2 data-testid="listing-title">A home</h2><ul><li class="_1wickv1">{rooms}</li></ul>'
        '<ul><li class="jlg7241">Listed on 1st Mar 2026</li></ul></div>'
    )


def page(cards, has_next):
    return '<div data-testid="regular-listings">' + "".join(cards) + "</div>" + PAGER.format(href="?pn=2" if has_next else "")


def test_a_day_of_block_pages_and_a_rerun_without_rejects(spark, scratch_dir):
    day = dt.date(2026, 3, 2)
    schema = "search_id bigint, page_no bigint, url string, html string, fetched_at timestamp"
    # Made-up pages: the first fetch was blocked, the second one worked.
    blocked = (1, 1, "u?pn=1", "<p>blocked</p>", dt.datetime(2026, 3, 2, 9))
    good = (1, 1, "u?pn=1", page([card("listing_1", 100_000)], False), dt.datetime(2026, 3, 2, 10))
    paths = [os.path.join(scratch_dir, k) for k in ("history", "snapshots", "quarantine")]
    tables = [f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("serving", "staging")]
    tables += [os.path.join(scratch_dir, kind) for kind in ("serving", "staging")]
    first = runs.daily_run(spark.createDataFrame([blocked], schema), day, *paths, *tables)
    assert (first.snapshot.count(), first.inserted.count(), first.rejects.count()) == (0, 0, 1)
    second = runs.daily_run(spark.createDataFrame([blocked, good], schema), day, *paths, *tables)
    assert (second.snapshot.count(), second.inserted.count(), second.rejects.count()) == (1, 1, 0)


def test_reports_of_a_run(spark, sf0001):
    out = {r.table_name: r for r in storage.daily_run_reports(spark, sf0001).collect()}
    assert set(out) == {"snapshot", "history", "serving", "staging"}
    assert out["history"].columns == LISTING_COLUMNS and out["history"].col_count == 11
    assert out["serving"].row_count == 0 and out["serving"].preview_ids == []
    assert len(out["history"].preview_ids) == 5
    # The stored history holds texts that are too long for staging.
    assert (out["staging"].status, out["staging"].row_count) == ("failed", 0)
