"""Analyses give the same rows from published tables as from raw ones, without reading the raw lines."""

import numpy as np
import pytest

from climaledger.operators.correlation import best_lag, lag_sweep
from climaledger.operators.lag_sweep import best_lag_per_measure
from climaledger.plans import analysis, publish
from tests.compare import assert_same, rows_of_spark


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    publish.publish_datasets(spark, sf001, root)
    return root


@pytest.mark.parametrize("job", [analysis.lag_analysis, analysis.measure_lag_sweep, analysis.driver_ranking,
                                 analysis.monthly_weather_vs_revenue, analysis.state_lag_analysis])
def test_stored_tables_give_the_same(spark, sf001, published, job):
    stored = job(spark, sf001, published)
    assert not any("weather_lines" in f for f in stored.inputFiles())
    assert_same(rows_of_spark(stored), rows_of_spark(job(spark, sf001)))


def test_numpy_sweep_equals_the_window_sweep(spark):
    """Made-up series with gaps, repeated rows, a constant measure and one without values."""
    rng = np.random.default_rng(5)
    rows = []
    for s in range(4):
        for t in range(12 * (s + 1)):
            y, a = rng.normal(size=2).round(3).tolist()
            row = (f"s{s}", t, None if t % 7 == 3 else y, None if t % 5 == 1 else a, 2.5, None, float(t))
            rows += [row] * (2 if t % 11 == 4 else 1)
    wide = spark.createDataFrame(rows, "series string, t int, y double, a double, flat double, none double, up double")
    measures, lags = ["a", "flat", "none", "up"], range(-6, 7)
    got = best_lag_per_measure(wide, ["series"], "t", "y", measures, lags)
    long = wide.unpivot(["series", "t", "y"], measures, "measure", "x")
    want = best_lag(lag_sweep(long, ["series", "measure"], ["t", "y"], "y", "x", lags), ["series", "measure"])
    assert_same(rows_of_spark(got), rows_of_spark(want.select(got.columns)))
