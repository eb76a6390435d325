"""Daily panel semantics on small hand-made observations."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from climaledger.operators.panel import densify_daily, lit_date
from climaledger.plans.panel import completeness, panel_from_observations
from climaledger.sources.tables import MEASURES

D = dt.date
SCHEMA = ("stations_id long, mess_datum date, " + ", ".join(f"{m} double" for m in MEASURES)
          + ", eor string, geogr_breite double, geogr_laenge double, stationshoehe double")


def _obs(spark, rows):
    full = []
    for sid, day, values, eor, geo in rows:
        full.append((sid, day, *[values.get(m) for m in MEASURES], eor, *geo))
    return spark.createDataFrame(full, SCHEMA)


def test_fixture_panel(spark):
    nogeo = (None, None, None)
    obs = _obs(spark, [
        (11, D(1993, 12, 31), {"tmk": 9.9}, "eor", nogeo),
        (11, D(1994, 1, 2), {"fm": 3.5, "tmk": 2.5}, None, (50.1, 8.7, 120.0)),
        (11, D(1994, 1, 4), {"fx": 8.0}, "eor", nogeo),
        (12, D(1990, 1, 1), {"tmk": 1.0}, "eor", nogeo),   # seen only before the range
    ])
    panel = panel_from_observations(obs, lit_date("1994-01-01"), lit_date("1994-01-04"),
                                    with_marker=True)
    rows = {(r.stations_id, r.mess_datum): r for r in panel.collect()}
    assert len(rows) == 8
    r = rows[(11, D(1994, 1, 1))]
    assert (r.tmk, r.geogr_breite, r.eor, r.observed) == (None, 50.1, "eor", False)
    r = rows[(11, D(1994, 1, 2))]
    assert (r.fm, r.tmk, r.eor, r.observed) == (3.5, 2.5, "eor", True)
    r = rows[(11, D(1994, 1, 3))]
    assert (r.fm, r.stationshoehe, r.eor) == (None, 120.0, "eor")
    assert rows[(11, D(1994, 1, 4))].fx == 8.0
    assert rows[(11, D(1994, 1, 4))].geogr_laenge == 8.7
    assert all(rows[(12, D(1994, 1, d))].tmk is None for d in range(1, 5))


def test_fill_takes_latest_earlier_then_earliest_later(spark):
    obs = _obs(spark, [
        (1, D(2000, 1, 2), {}, "a", (1.0, None, None)),
        (1, D(2000, 1, 4), {}, "b", (2.0, None, None)),
    ])
    panel = panel_from_observations(obs, lit_date("2000-01-01"), lit_date("2000-01-06"))
    got = [(r.mess_datum.day, r.eor, r.geogr_breite) for r in panel.orderBy("mess_datum").collect()]
    assert got == [(1, "a", 1.0), (2, "a", 1.0), (3, "a", 1.0), (4, "b", 2.0),
                   (5, "b", 2.0), (6, "b", 2.0)]


def test_repeated_station_day_fails(spark):
    obs = _obs(spark, [(1, D(1980, 1, 2), {}, "a", (None,) * 3),
                       (1, D(1980, 1, 2), {}, "b", (None,) * 3)])
    panel = panel_from_observations(obs, lit_date("2000-01-01"), lit_date("2000-01-03"))
    with pytest.raises(PySparkException, match="repeated station-day"):
        panel.collect()


def test_panel_does_not_depend_on_partitioning(spark):
    rows = [(s, D(2001, 1, 1) + dt.timedelta(days=d), {"tmk": float(s * d)}, "eor", (float(s),) * 3)
            for s in range(1, 6) for d in range(0, 40, 3)]
    base = _obs(spark, rows)
    a = panel_from_observations(base.coalesce(1), lit_date("2001-01-01"), lit_date("2001-02-15"))
    b = panel_from_observations(base.repartition(7), lit_date("2001-01-01"), lit_date("2001-02-15"))
    assert a.count() == 5 * 46
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generic_densify_on_other_columns(spark):
    df = spark.createDataFrame([("x", D(2020, 1, 1), 1.0), ("x", D(2020, 1, 3), None)],
                               "k string, d date, v double")
    out = densify_daily(df, "k", "d", lit_date("2020-01-01"), lit_date("2020-01-04"),
                        fill=["v"], values=["v"], observed="seen")
    got = [(r.d.day, r.v, r.seen) for r in out.orderBy("d").collect()]
    assert got == [(1, 1.0, True), (2, 1.0, False), (3, 1.0, True), (4, 1.0, False)]


def test_completeness_counts(spark):
    obs = _obs(spark, [(1, D(2000, 1, 2), {"tmk": 1.0}, "eor", (None,) * 3),
                       (1, D(2000, 1, 3), {"tmk": None, "fx": 2.0}, "eor", (None,) * 3)])
    panel = panel_from_observations(obs, lit_date("2000-01-01"), lit_date("2000-01-05"),
                                    with_marker=True)
    rows = {r.measure: r for r in completeness(panel).collect()}
    assert len(rows) == 16
    assert (rows["tmk"].days_with_value, rows["tmk"].days_observed) == (1, 2)
    assert rows["fx"].first_day == D(2000, 1, 3)
    assert rows["nm"].first_day is None and rows["nm"].days_with_value == 0
    assert panel.where(F.col("observed")).count() == 2
