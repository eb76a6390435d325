"""Correlation operators on the hand-derived fixture cases and against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from climaledger.operators.correlation import (best_lag, correlation_matrix, day_moments,
                                               lag_sweep, pooled_target_correlations,
                                               rank_within)
from climaledger.operators.ordering import with_position


def test_planted_lag_is_recovered_with_its_sign(spark):
    x = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    y = [12, 18, 12, 20, 28, 14, 22, 20, 16, 20, 26, None]
    rows = [("s", dt.date(2000, m + 1, 1), float(x[m]), None if y[m] is None else float(y[m]))
            for m in range(12)]
    df = spark.createDataFrame(rows, "series string, month date, x double, y double")
    sweep = lag_sweep(df, ["series"], ["month"], "y", "x", lags=range(-3, 4))
    assert sweep.count() == 7
    best = best_lag(sweep, ["series"]).collect()
    assert len(best) == 1
    assert (best[0].lag, round(best[0].r, 9), best[0].n) == (-1, 1.0, 11)


def test_undefined_r_never_wins_and_ties_go_to_smallest_lag(spark):
    sweep = spark.createDataFrame(
        [("s", -2, None, 1), ("s", -1, -0.5, 5), ("s", 0, 0.5, 5), ("s", 1, 0.4, 5),
         ("t", 0, None, 0)], "series string, lag int, r double, n long")
    best = {r.series: (r.lag, r.r) for r in best_lag(sweep, ["series"]).collect()}
    assert best == {"s": (-1, -0.5)}


def test_matrix_and_ranking_on_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0, 1.0, 7.0), (2.0, 4.0, 3.0, 5.0, 7.0),
                                (3.0, 6.0, 2.0, 3.0, 7.0), (4.0, 8.0, 1.0, None, 7.0)],
                               "y double, a double, b double, c double, k double")
    m = {(r.col_x, r.col_y): (r.r, r.n) for r in correlation_matrix(df, ["y", "a", "b", "c", "k"]).collect()}
    assert len(m) == 25
    assert m[("y", "a")][0] == pytest.approx(1.0) and m[("a", "y")] == m[("y", "a")]
    assert m[("y", "c")][0] == pytest.approx(0.5) and m[("y", "c")][1] == 3
    assert m[("y", "b")][0] == pytest.approx(-1.0)
    assert m[("y", "k")][0] is None and m[("k", "k")][0] is None
    assert m[("c", "c")] == (1.0, 3)
    target = spark.createDataFrame([(f, m[("y", f)][0]) for f in "abck"], "feature string, r double")
    ranked = [r.feature for r in rank_within(target, []).orderBy("position").collect()]
    assert ranked == ["a", "c", "b", "k"]


def test_pooled_day_moments_match_row_level_pearson(spark):
    rnd = random.Random(7)
    rows = []
    for d in range(60):
        day = dt.date(2000, 1, 1) + dt.timedelta(days=d)
        for s in range(rnd.randint(1, 6)):
            x = None if rnd.random() < 0.2 else rnd.gauss(10, 3) + d * 0.1
            rows.append((day, s, x))
    panel = spark.createDataFrame(rows, "d date, s long, x double")
    revenue = spark.createDataFrame(
        [("A", dt.date(2000, 1, 1) + dt.timedelta(days=d), None if d % 11 == 0 else float(d % 7) + d * 0.05,
          d % 12 + 1) for d in range(0, 60, 2)]
        + [("A", dt.date(2000, 1, 5), 3.0, 5)],            # a repeated day
        "series string, d date, y double, code int")
    stats = day_moments(panel, "d", ["x", "s"])
    got = {r.feature: (r.r, r.n) for r in pooled_target_correlations(
        stats, revenue, ["series"], "d", "y", day_features=["code"]).collect()}
    joined = panel.join(revenue, "d")
    for f in ["x", "s", "code"]:
        exp = joined.agg(F.corr("y", F.col(f).cast("double")),
                         F.count(F.when(F.col("y").isNotNull() & F.col(f).isNotNull(), 1))).first()
        assert got[f][0] == pytest.approx(exp[0], abs=1e-9)
        assert got[f][1] == exp[1]


def test_positions_are_a_permutation_in_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = with_position(df, [F.asc_nulls_last("k"), F.asc("v")], partitions=5).collect()
    assert sorted(r.position for r in out) == list(range(1, 501))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.position)]
    assert ordered == sorted(rows, key=lambda t: (t[0] is None, t[0] or "", t[1]))


def test_positions_after_a_shuffle(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), rnd.random()) for _ in range(2000)]
    df = (spark.createDataFrame(rows, "k int, v double").repartition(7)
          .groupBy("k", "v").count())                     # input straight out of a shuffle
    out = with_position(df, [F.asc("k"), F.asc("v")], partitions=6).collect()
    assert sorted(r.position for r in out) == list(range(1, len(out) + 1))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.position)]
    assert ordered == sorted(ordered)


def test_constant_on_pair_rows_gives_null_not_noise(spark):
    # 'a' is 0.1 wherever 'y' is present and varies elsewhere; its variance on the
    # complete pairs is exactly zero, so r must be null rather than rounding noise.
    rows = [(float(i), 0.1) for i in range(50)] + [(None, 0.1 * i) for i in range(50)]
    df = spark.createDataFrame(rows * 3, "y double, a double").repartition(4)
    m = {(r.col_x, r.col_y): r.r for r in correlation_matrix(df, ["y", "a"]).collect()}
    assert m[("y", "a")] is None and m[("a", "a")] == 1.0
    days = [(dt.date(2000, 1, 1) + dt.timedelta(days=d), s, 0.1) for d in range(20) for s in range(7)]
    panel = spark.createDataFrame(days, "d date, s long, x double")
    revenue = spark.createDataFrame([("A", dt.date(2000, 1, 1) + dt.timedelta(days=d), float(d))
                                     for d in range(20)], "series string, d date, y double")
    got = pooled_target_correlations(day_moments(panel, "d", ["x"]), revenue, ["series"],
                                     "d", "y").collect()
    assert [(r.feature, r.r, r.n) for r in got] == [("x", None, 140)]
