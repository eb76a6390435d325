"""Property checks: panel shape and fills, lag sweeps and matrices against brute force."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climaledger.operators.correlation import correlation_matrix, lag_sweep
from climaledger.operators.panel import densify_daily, lit_date

START = dt.date(2001, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

observations = st.lists(
    st.tuples(st.integers(1, 4), st.integers(-5, 25),
              st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)),
              st.one_of(st.none(), st.sampled_from(["a", "b"]))),
    min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1]))


@SETTINGS
@given(observations)
def test_panel_shape_and_fill(spark, obs):
    rows = [(k, START + dt.timedelta(days=d), v, e) for k, d, v, e in obs]
    df = spark.createDataFrame(rows, "k long, d date, v double, e string")
    end = START + dt.timedelta(days=19)
    out = densify_daily(df, "k", "d", lit_date(START), lit_date(end), fill=["e"],
                        values=["v", "e"], observed="seen").collect()
    keys = {k for k, *_ in rows}
    assert len(out) == len(keys) * 20
    assert len({(r.k, r.d) for r in out}) == len(out)
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append(r)
    source = {(k, d): (v, e) for k, d, v, e in rows}
    for k, series in by_key.items():
        series.sort(key=lambda r: r.d)
        in_range = [source.get((k, r.d), (None, None))[1] for r in series]
        for i, r in enumerate(series):
            seen = (k, r.d) in source
            assert r.seen == seen
            assert r.v == (source[(k, r.d)][0] if seen else None)   # measures never filled
            earlier = [e for e in in_range[:i + 1] if e is not None]
            later = [e for e in in_range[i:] if e is not None]
            assert r.e == (earlier[-1] if earlier else (later[0] if later else None))


series_values = st.lists(st.one_of(st.none(), st.integers(-20, 20).map(float)),
                         min_size=3, max_size=25)


def _pearson(pairs):
    pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return None, n
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    if sxx <= 1e-12 or syy <= 1e-12:
        return None, n
    return sum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(sxx * syy), n


@SETTINGS
@given(series_values, series_values)
def test_lag_sweep_matches_brute_force(spark, xs, ys):
    n = min(len(xs), len(ys))
    rows = [("s", START + dt.timedelta(days=i), xs[i], ys[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "s string, d date, x double, y double")
    got = {r.lag: (r.r, r.n) for r in lag_sweep(df, ["s"], ["d"], "y", "x", range(-3, 4)).collect()}
    for k in range(-3, 4):
        pairs = [(xs[t - k] if 0 <= t - k < n else None, ys[t]) for t in range(n)]
        r, cnt = _pearson(pairs)
        assert got[k][1] == cnt
        if r is None:
            assert got[k][0] is None
        else:
            assert abs(got[k][0] - r) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.integers(-9, 9).map(float))] * 3),
                min_size=1, max_size=30))
def test_matrix_symmetric_and_complete_pairs(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    m = {(r.col_x, r.col_y): (r.r, r.n) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    idx = {"a": 0, "b": 1, "c": 2}
    for (x, y), (r, cnt) in m.items():
        assert m[(y, x)] == (r, cnt)
        exp, exp_n = _pearson([(row[idx[x]], row[idx[y]]) for row in rows])
        assert cnt == exp_n
        if x == y:
            assert r == (1.0 if exp is not None else None)
        elif exp is None:
            assert r is None
        else:
            assert abs(r - exp) < 1e-9
