"""Forecast ranges and worth of forecasts against SQL, transfers against a plain pass over sorted lists."""

import datetime as dt
import math

import pytest

from shelfcast.operators import intervals, transfers, value_added
from shelfcast.streaming import planning
from tests.conftest import assert_same_rows, data_root, duck_over


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_ranges_match_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(planning.forecast_interval_job(spark, root), duck_over(root), intervals.FORECAST_INTERVAL_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_value_added_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(planning.forecast_value_added_job(spark, root), duck_over(root), value_added.VALUE_ADDED_SQL, digits=5)


def test_ranges_use_only_labels_of_earlier_days(spark):
    # made-up forecasts and labels for the test
    day = dt.datetime(2024, 5, 10, 23, tzinfo=dt.timezone.utc)
    before, first, too_old = (day - dt.timedelta(days=n) for n in (1, 28, 29))
    forecasts = [(i, before, 20.0) for i in range(1, 6)] + [(6, day, 50.0), (6, day, 50.0), (7, day, float("nan"))]
    labels = [(1, before, 10.0), (2, first, 20.0), (3, before, 30.0), (4, too_old, 900.0), (5, day, 900.0), (6, day, 59.5)]
    matched = intervals.with_labels(spark.createDataFrame(forecasts, "record_id long, scored_at timestamp, yhat double"),
                                    spark.createDataFrame(labels, "record_id long, labelled_at timestamp, demand_forecast double"))
    found = {row.record_id: tuple(row)[1:] for row in intervals.forecast_intervals(matched).collect()}
    assert found[6] == pytest.approx((50.0, 3, 41.0, 59.0, False)) and set(found) == {1, 2, 3, 4, 5, 6}


def _transfers_by_hand(rows):
    """Senders and receivers of one product, largest first, matched one after the other."""
    needs = [(store, level - max(yhat, 0)) for store, level, yhat in rows if level is not None and yhat is not None]
    spare = sorted(((-math.floor(d), s) for s, d in needs if d >= 1))
    lacking = sorted(((-math.ceil(-d), s) for s, d in needs if d < 0))
    spare, lacking, moved = [[-n, s] for n, s in spare], [[-n, s] for n, s in lacking], set()
    while spare and lacking:
        units = min(spare[0][0], lacking[0][0])
        moved.add((spare[0][1], lacking[0][1], units))
        for side in (spare, lacking):
            side[0][0] -= units
            if not side[0][0]:
                side.pop(0)
    return moved


def test_transfers_of_stretches_that_overlap(spark):
    # made-up stock of stores A to D, then ties and rounding
    rows = [(1, 1, 30.0, 0.0), (2, 1, 10.0, -5.0), (3, 1, 0.0, 24.2), (4, 1, 5.0, 25.0), (5, 1, None, 9.0),
            (1, 2, 5.9, 0.0), (2, 2, 5.0, 0.0), (3, 2, 0.0, 5.0), (4, 2, 0.0, 5.0), (1, 3, 9.0, 1.0)]
    stock = spark.createDataFrame(rows, "store_id long, product_id long, inventory_level double, yhat double")
    found = {tuple(row) for row in transfers.stock_transfers(stock).collect()}
    assert found == {(1, 1, 3, 25), (1, 1, 4, 5), (1, 2, 4, 10), (2, 1, 3, 5), (2, 2, 4, 5)}
