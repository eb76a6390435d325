"""Physical-plan checks: pruning, pushdown, one shuffle of the line table, no Python UDFs."""

import contextlib
import io
import re

from climaledger.plans import analysis, panel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _line_scan_schema(plan: str) -> str:
    scans = [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "mess_datum" in m]
    assert scans
    return scans[0]


def test_daily_mean_reads_only_what_it_needs(spark, sf001):
    plan = _plan(panel.daily_mean_temperature(spark, sf001))
    schema = _line_scan_schema(plan)
    assert "tmk" in schema and "txk" not in schema and "eor" not in schema
    assert not any(node in plan for node in PYTHON_NODES)


def test_panel_shuffles_the_lines_once(spark, sf001):
    plan = _plan(panel.weather_panel(spark, sf001))
    station_shuffles = re.findall(r"Exchange\n[^\n]*\nArguments: hashpartitioning\(stations_id",
                                  plan)
    assert len(station_shuffles) == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scans(spark, sf001):
    plan = _plan(analysis.driver_ranking(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualNullSafe\(stations_id,5792\)\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(auspraegung1_code,DG\)", plan)


def test_lag_sweep_is_one_window_and_no_python(spark, sf001):
    plan = _plan(analysis.cross_correlation(spark, sf001))
    windows = re.findall(r"\) Window\n", plan)
    assert len(windows) == 2        # gap filling of the panel, and the sweep itself
    assert not any(node in plan for node in PYTHON_NODES)


def test_rankings_and_enrichment_use_broadcast_joins_only(spark, sf001):
    from climaledger.plans import stations
    for job in [analysis.driver_ranking, stations.enriched_weather]:
        plan = _plan(job(spark, sf001))
        assert "SortMergeJoin" not in plan
        assert len([m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
                    if "mess_datum" in m]) == 1          # the line table is scanned once
