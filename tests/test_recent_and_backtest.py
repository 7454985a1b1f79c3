"""Recent demand against SQL, and the monthly backtest against a separate fit for every month."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.operators import backtest
from shelfcast.operators.features import FeatureBuilder
from shelfcast.plans.cleaning_job import clean_table


def _separate_fit(clean, month):
    """R², RMSE and MAE of one month by NumPy on the transformed rows."""
    train, test = clean.where(F.col("month") < month), clean.where(F.col("month") == month)
    model = FeatureBuilder().fit(train)
    sets = [model.transform(rows).toPandas().to_numpy(float) for rows in (train, test)]
    x, y = sets[0][:, :-1], sets[0][:, -1]
    weights = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-7) @ (y - y.mean())
    error = sets[1][:, -1] - y.mean() - (sets[1][:, :-1] - x.mean(axis=0)) @ weights
    spread = ((sets[1][:, -1] - sets[1][:, -1].mean()) ** 2).sum()
    return len(x), len(error), 1 - (error ** 2).sum() / spread, np.sqrt((error ** 2).mean()), np.abs(error).mean()


def test_backtest_equals_a_separate_fit_per_month(spark, small_root):
    clean = clean_table(spark, small_root)
    found = {row.month: tuple(row)[1:] for row in backtest.monthly_backtest(clean).collect()}
    rows = clean.where("demand_forecast is not null and date_timestamp is not null").withColumn("month", backtest.month_number())
    months = sorted(row.month for row in rows.select("month").distinct().collect())
    assert len(found) == len(months) - 1
    for month in (months[4], months[17], months[-1]):
        assert found[f"{month // 12:04d}-{month % 12 + 1:02d}"] == pytest.approx(_separate_fit(rows, month), rel=1e-6)


def test_later_months_change_no_earlier_result(spark, small_root):
    clean = clean_table(spark, small_root)
    early = clean.where(F.col("date_timestamp") < 1717200000)
    both = [{row.month: tuple(row) for row in backtest.monthly_backtest(rows).collect()} for rows in (early, clean)]
    assert both[0] and all(both[1][month][1:] == pytest.approx(row[1:], rel=1e-9) for month, row in both[0].items())
