"""Revenue typing rules and product-line quality control on hand-made rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from climaledger.plans import deliveries
from climaledger.plans.deliveries import (latest_per_station_day, merge_into_table,
                                          merge_latest, revisions, split_lines)
from climaledger.plans.observations import type_lines
from climaledger.plans.revenue import season_share, typed_revenue
from climaledger.sinks.monthly import stored_months

EXPORT = ("statistik_code string, statistik_label string, zeit_code string, zeit string, "
          "auspraegung1_code string, auspraegung1_label string, auspraegung4_code string, "
          "auspraegung4_label string, auspraegung5_code string, auspraegung5_label string, "
          "ums002_umsatz_2015_100 string")


def _export(spark, rows):
    return spark.createDataFrame(
        [("S", "Umsatz", "JAHR", z, "DG", "Deutschland", code, "m", "C", label, value)
         for z, code, label, value in rows], EXPORT)


def test_revenue_fixture_rows(spark):
    df = typed_revenue(_export(spark, [("1994", "MONAT10", "Campingplätze", "..."),
                                       ("1994", "MONAT02", "Campingplätze", "31,5"),
                                       ("1994", "MONAT01", "Ausschank von Getränken", "180,0")]))
    got = {(r.zeit, r.auspraegung4_code, r.auspraegung5_label, r.umsatz) for r in df.collect()}
    assert got == {(dt.date(1994, 1, 1), 1, "Ausschank von Getränken", 180.0),
                   (dt.date(1994, 2, 1), 2, "Campingplätze", 31.5),
                   (dt.date(1994, 10, 1), 10, "Campingplätze", None)}


@pytest.mark.parametrize("code,value", [("MONAT01", "x"), ("MONAT01", "1.234,5"),
                                        ("MONAT13", "1,0")])
def test_revenue_rejects_unreadable_values(spark, code, value):
    df = typed_revenue(_export(spark, [("1994", code, "Cafés", value)]))
    with pytest.raises(PySparkException):
        df.collect()


def test_season_shares(spark):
    rows = [("2020", f"MONAT{m:02d}", "Cafés", f"{m},0") for m in range(1, 13)]
    rows.append(("2020", "MONAT01", "Cafés", "1,0"))      # exported twice: counts twice
    shares = {r.season: (r.total, r.share) for r in season_share(typed_revenue(_export(spark, rows))).collect()}
    total = sum(range(1, 13)) + 1
    assert shares["winter"][0] == 1 + 1 + 2 + 12
    assert shares["summer"] == (6 + 7 + 8, pytest.approx((6 + 7 + 8) / total))


LINES = ("line_id long, folder string, file_name string, line_no int, delivered_at timestamp_ntz, "
         "stations_id long, mess_datum string, qn_3 string, fx string, fm string, qn_4 string, "
         "rsk string, rskf string, sdk string, shk_tag string, nm string, vpm string, pm string, "
         "tmk string, upm string, txk string, tnk string, tgk string, eor string")


def _lines(spark, rows):
    out = []
    for line_id, file_name, delivered, day, tmk, extra, eor in rows:
        values = ["10"] * 16
        values[11] = tmk
        for i, v in extra.items():
            values[i] = v
        out.append((line_id, "f", file_name, line_id, dt.datetime(2020, 1, delivered), 7, day,
                    *values, eor))
    return spark.createDataFrame(out, LINES)


def test_quarantine_reasons_and_split(spark):
    lines = _lines(spark, [
        (1, "a", 1, "20200101", " 1,5", {}, "eor"),
        (2, "a", 1, "2020013x", "1", {}, "eor"),
        (3, "a", 1, "20200102", "1", {}, None),
        (4, "a", 1, "20200103", "NaN", {}, "eor"),
        (5, "a", 1, "20200104", "−3.1", {}, "eor"),
        (6, "a", 1, "20200105", "  ", {0: "-999"}, "eor "),   # empty is missing, not bad
        (7, "a", 1, "20200106", "1", {1: "9.9.9"}, None),    # truncated wins over bad_number
    ])
    accepted, rejected = split_lines(lines)
    reasons = {r.line_id: r.reason for r in rejected.collect()}
    assert reasons == {2: "bad_date", 3: "truncated", 4: "bad_number", 5: "bad_number",
                       7: "truncated"}
    ok = {r.line_id: r for r in accepted.collect()}
    assert set(ok) == {1, 6}
    assert ok[1].tmk == 1.5 and ok[6].tmk is None and ok[6].qn_3 is None and ok[6].eor == "eor"


def test_accepted_lines_are_typed_like_all_others(spark):
    # Made-up faults: control characters within measures, one of them alone in its text.
    lines = _lines(spark, [
        (1, "a", 1, "20200101", " 1, 5", {0: "-999", 1: "+2", 2: "", 3: None}, "eor"),
        (2, "a", 1, "20200102", "5\x016", {}, "eor"),
        (3, "a", 1, "20200103", "5\x01", {}, "eor"),
        (4, "a", 1, "20200104", "1", {15: "\x01"}, "eor"),
        (5, "a", 1, "20200105", "1", {15: "1d"}, "eor"),
    ])
    accepted, rejected = split_lines(lines)
    assert {r.line_id: r.reason for r in rejected.collect()} == dict.fromkeys([2, 3, 4, 5], "bad_number")
    assert accepted.collect() == type_lines(lines.where("line_id = 1")).collect()


def test_upsert_is_order_free_and_idempotent(spark):
    typed = type_lines(_lines(spark, [
        (1, "a", 1, "20200101", "1", {}, "eor"),
        (2, "b", 2, "20200101", "2", {}, "eor"),
        (3, "a", 2, "20200101", "3", {}, "eor"),     # same time, smaller file name loses
        (4, "a", 1, "20200102", "4", {}, "eor"),
    ]))
    full = latest_per_station_day(typed)
    got = {r.mess_datum.day: r.tmk for r in full.collect()}
    assert got == {1: 2.0, 2: 4.0}
    first, second = typed.where("line_id <= 2"), typed.where("line_id > 2")
    merged = merge_latest(merge_latest(latest_per_station_day(second), first), first)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_revisions_count_versions(spark):
    typed = type_lines(_lines(spark, [
        (1, "a", 1, "20200101", "1", {}, "eor"),
        (2, "b", 2, "20200101", "1", {}, "eor"),     # identical copy
        (3, "c", 3, "20200101", "2", {}, "eor"),     # revised value
        (4, "a", 1, "20200102", "4", {}, "eor"),
        (5, "b", 2, "20200102", "4", {}, "eor"),     # copies only: not a revision
    ]))
    rows = revisions(typed).collect()
    assert len(rows) == 1
    assert (rows[0].lines, rows[0].versions) == (3, 2)
    assert rows[0].first_delivered.day == 1 and rows[0].last_delivered.day == 3


def test_merge_into_table_is_idempotent(spark, tmp_path):
    lines = _lines(spark, [
        (1, "a", 1, "20200101", "1", {}, "eor"),
        (2, "b", 2, "20200101", "2", {}, "eor"),
        (3, "a", 1, "20200102", "4", {}, "eor"),
    ])
    root = str(tmp_path / "tables")
    merge_into_table(lines.where("line_id = 2"), root)
    merge_into_table(lines.where("line_id <> 2"), root)
    again = merge_into_table(lines.where("line_id <> 2"), root)
    assert {(r.mess_datum.day, r.tmk) for r in again.collect()} == {(1, 2.0), (2, 4.0)}


def test_merge_replaces_only_months_that_change(spark, tmp_path):
    lines = _lines(spark, [
        (1, "a", 2, "20200115", "1", {}, "eor"),
        (2, "a", 2, "20200215", "2", {}, "eor"),
        (3, "b", 3, "20200215", "3", {}, "eor"),     # revises February
        (4, "b", 3, "20200315", "4", {}, "eor"),     # a new month
        (5, "a", 1, "20200115", "5", {}, "eor"),     # older than what January holds
    ])
    root = str(tmp_path / "tables")
    merge_into_table(lines.where("line_id <= 2"), root)
    first = stored_months(spark, root, "observations")
    merge_into_table(lines.where("line_id <= 2"), root)
    assert stored_months(spark, root, "observations") == first
    table = merge_into_table(lines.where("line_id > 2"), root)
    second = stored_months(spark, root, "observations")
    assert {m for m in second if second[m] != first.get(m)} == {"2020-02", "2020-03"}
    assert {(r.mess_datum.month, r.tmk) for r in table.collect()} == {(1, 1.0), (2, 3.0), (3, 4.0)}
    merge_into_table(lines.where("line_id > 9"), root)
    assert stored_months(spark, root, "observations") == second


def test_merge_shuffles_each_line_once(spark, tmp_path, monkeypatch):
    """Lines are dealt out once for merging and writing, also when the table holds their month."""
    lines = _lines(spark, [(1, "a", 1, "20200101", "1", {}, "eor"), (2, "b", 2, "20200101", "2", {}, "eor")])
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        if "_month" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    root = str(tmp_path / "tables")
    merge_into_table(lines.where("line_id = 1"), root)
    table = merge_into_table(lines.where("line_id = 2"), root)
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    assert [r.tmk for r in table.collect()] == [2.0]


def test_merge_deals_large_months_to_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "MONTH_PART_LINES", 1)
    lines = _lines(spark, [(i, "a", 1, f"202001{i:02}", str(i), {}, "eor") for i in range(1, 9)])
    root = str(tmp_path / "tables")
    merge_into_table(lines.where("line_id < 6"), root)
    table = merge_into_table(lines.where("line_id > 3"), root)
    assert {(r.mess_datum.day, r.tmk) for r in table.collect()} == {(i, float(i)) for i in range(1, 9)}
