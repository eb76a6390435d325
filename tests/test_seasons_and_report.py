"""Seasons, holidays and stored-table reports on small inputs worked out by hand."""

import datetime as dt

import pytest

from climaledger.plans import holidays, report, seasons


def test_decomposition_finds_a_known_trend_and_season(spark):
    season = [-6, -4, -2, 0, 2, 4, 6, 4, 2, 0, -2, -4]  # adds up to 0
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(48)]
    rows = [("01", "inns", m, 100.0 + i + season[i % 12]) for i, m in enumerate(months)]
    gap = [("02", "inns", m, None if i == 20 else v) for i, (_, _, m, v) in enumerate(rows)]
    rev = spark.createDataFrame(rows + rows[:3] + gap,
                                "auspraegung1_code string, auspraegung5_label string, zeit date, umsatz double")
    got = {(r.auspraegung1_code, r.datum): r for r in seasons.decompose(rev).collect()}
    assert len(got) == 96
    for i, m in enumerate(months):
        row = got["01", m]
        assert row.season == pytest.approx(season[i % 12])
        if 6 <= i < 42:
            assert row.trend == pytest.approx(100 + i) and row.remainder == pytest.approx(0, abs=1e-9)
        else:
            assert row.trend is None and row.remainder is None
        assert (got["02", m].trend is not None) == (6 <= i < 14 or 27 <= i < 42)


def test_holiday_share_is_unknown_in_years_without_holidays(spark):
    rows = [("Thüringen", "inns", dt.date(y, m, 1), v) for y, m, v in
            [(2001, 1, 1.0), (2001, 2, 9.0), (2002, 1, 3.0), (2002, 2, 7.0), (2003, 1, 50.0), (2001, 3, None)]]
    rev = spark.createDataFrame(rows, "auspraegung1_label string, auspraegung5_label string, zeit date, umsatz double")
    days = spark.createDataFrame([("Thueringen", dt.date(y, 2, d)) for y, n in [(2001, 14), (2002, 7)]
                                  for d in range(1, n + 1)], "bundesland string, datum date")
    shared = seasons.with_holiday_share(rev, days)
    assert {(r.zeit, r.share) for r in shared.collect()} == {
        (dt.date(2001, 1, 1), 0.0), (dt.date(2001, 2, 1), 0.5), (dt.date(2001, 3, 1), 0.0),
        (dt.date(2002, 1, 1), 0.0), (dt.date(2002, 2, 1), 0.25), (dt.date(2003, 1, 1), None)}
    row = seasons.holiday_correlations(shared).first()
    assert row.n == 4
    # Pairs (1, 0), (9, .5), (3, 0), (7, .25); apart from the month's mean (-1, 0), (1, .125), (1, 0), (-1, -.125).
    assert row.r == pytest.approx(2.5 / (40 * 0.171875) ** 0.5)
    assert row.r_season == pytest.approx(0.25 / (4 * 0.03125) ** 0.5)


def test_cube_weighs_station_days_alike_at_every_level(spark):
    days = [(1, dt.date(2001, 1, 1), 2.0), (1, dt.date(2001, 1, 2), 4.0), (2, dt.date(2002, 1, 1), 9.0),
            (3, dt.date(2002, 2, 1), None)]
    panel = spark.createDataFrame([(*d, None, 1.0, d[2], d[2]) for d in days],
                                  "stations_id long, mess_datum date, tmk double, rsk double, "
                                  "sdk double, txk double, tnk double")
    states = spark.createDataFrame([(1, "Hessen"), (2, None)], "stations_id long, bundesland string")
    got = {(r.level, r.bundesland, r.jahr, r.monat): r for r in report.cube(panel, states).collect()}
    total = got["total", None, None, None]
    assert (total.stations, total.tmk_days, total.tmk_mean, total.rsk_mean) == (3, 3, 5.0, None)
    assert (total.txk_max, total.tnk_min, total.sdk_mean) == (9.0, 2.0, 1.0)
    assert got["monat", None, None, 1].tmk_mean == 5.0 and got["monat", None, None, 2].tmk_mean is None
    assert got["bundesland", "Hessen", None, None].stations == 1
    assert got["bundesland", None, None, None].stations == 2
    assert len({k[0] for k in got}) == 8


def test_campsite_report_marks_one_answer_per_question(spark, sf001, tmp_path):
    rows = report.campsite_report(spark, sf001, str(tmp_path)).collect()
    by_question = {q: [r for r in rows if r.question == q] for q in ("temperature", "lag", "driver")}
    assert [len(v) for v in by_question.values()] == [1, 61, 21]
    for question, found in by_question.items():
        answer, = [r for r in found if r.answer]
        strengths = [abs(r.r) if question == "lag" else r.r for r in found if r.r is not None]
        assert (abs(answer.r) if question == "lag" else answer.r) == max(strengths)
    # Without a shift, the sweep repeats the plain correlation.
    assert next(r.r for r in rows if r.item == "0") == by_question["temperature"][0].r


def test_manifest_counts_stored_fetches(spark, sf001):
    pages = [r.url for r in spark.read.parquet(f"{sf001}/holiday_pages.parquet").select("url").collect()]
    rows = holidays.holiday_manifest(spark, sf001).collect()
    assert len(rows) == 60 and all(r.fetches == pages.count(r.url) for r in rows)
