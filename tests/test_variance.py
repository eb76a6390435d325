"""Trend and season adjustment, and the explained share, on a series with a known answer."""

import datetime as dt
import math
import random

import pytest

from climaledger.plans.variance import adjust, explained_share


def _months(n):
    return [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_adjustment_removes_trend_and_season(spark):
    months = _months(72)
    rows = [("s", m, 5.0 + 0.3 * i + 4.0 * math.sin(2 * math.pi * (i % 12) / 12))
            for i, m in enumerate(months)]
    out = adjust(spark.createDataFrame(rows, "measure string, month date, value double"),
                 "measure", "value").collect()
    assert len(out) == 72 - 12                       # six months at each end lack a full window
    assert max(abs(r.value) for r in out) < 1e-9     # linear trend and fixed season: nothing left


def test_weather_explains_the_adjusted_revenue(spark):
    rnd = random.Random(11)
    months = _months(120)
    weather = [rnd.gauss(0, 1) for _ in months]
    other = [rnd.gauss(0, 1) for _ in months]
    rows = []
    for i, m in enumerate(months):
        season = 10 * math.cos(2 * math.pi * (i % 12) / 12)
        rows.append(("umsatz", m, 100 + 0.5 * i + season + 3 * weather[i] + 0.01 * rnd.gauss(0, 1)))
        rows.append(("tmk", m, 8 + season / 2 + weather[i]))
        rows.append(("upm", m, 70 + other[i]))
    series = spark.createDataFrame(rows, "measure string, month date, value double")
    result = {(r[0], r[1]): r for r in explained_share(adjust(series, "measure", "value"),
                                                        ["tmk", "upm"])}
    assert result[("single", "tmk")][3] == pytest.approx(1.0, abs=1e-3)
    assert result[("single", "upm")][3] < 0.1
    joint = result[("all", "tmk,upm")]
    assert joint[2] == 120 - 12 and joint[3] == pytest.approx(1.0, abs=1e-3)
