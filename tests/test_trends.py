import datetime as dt

import numpy as np
import pytest

from climaledger.plans import trends


def test_trend_is_one_slope_with_a_level_per_station(spark):
    """Against least squares with a column per station, on made-up Julys."""
    rng = np.random.default_rng(1)
    years = {1: range(1994, 2010), 2: range(2005, 2024), 3: [2001], 4: range(1999, 2004)}
    rows = [(s, dt.date(y, 7, 1), 10.0 * s + 0.05 * (y - 1994) + rng.normal()) for s in years for y in years[s]]
    rows += [(1, dt.date(2015, 7, 1), None), (3, dt.date(2001, 8, 1), 5.0), (3, dt.date(2002, 8, 1), None)]
    states = spark.createDataFrame([(1, "Hessen"), (2, "Hessen"), (3, "Bremen"), (4, None)],
                                   "stations_id long, bundesland string")
    monthly = spark.createDataFrame(rows, "stations_id long, month date, tmk double")
    got = {(r.region, r.monat): (r.trend, r.n) for r in trends.monthly_trends(monthly, states, ["tmk"]).collect()}

    def fitted(stations):
        own = [r for r in rows if r[0] in stations and r[1].month == 7 and r[2] is not None]
        x = np.array([[r[1].year - 2000, *(r[0] == s for s in stations)] for r in own], float)
        return pytest.approx(10 * np.linalg.lstsq(x, np.array([r[2] for r in own]), rcond=None)[0][0]), len(own)

    assert got == {("Hessen", 7): fitted([1, 2]), ("Bremen", 7): (None, 1), (None, 7): fitted([1, 2, 3, 4]),
                   ("Bremen", 8): (None, 1), (None, 8): (None, 1)}


def test_every_region_has_all_months_and_measures(spark, sf001):
    rows = trends.climate_trends(spark, sf001).collect()
    regions = {r.region for r in rows}
    assert None in regions and len(rows) == len(regions) * 12 * 13
    assert len({(r.region, r.monat, r.measure) for r in rows}) == len(rows)
    assert all(r.n >= 0 and (r.trend is None or r.n > 1) for r in rows)
