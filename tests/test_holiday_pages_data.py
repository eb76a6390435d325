"""Holiday-page jobs on stored pages against an independent brute-force reading."""

import datetime as dt
import html
import os
import re
from collections import Counter

import pytest

from climaledger.plans import holidays as hol

KINDS = ["ostern", "pfingsten", "sommer", "herbst", "weihnachten", "winter"]
STATES = ["Brandenburg", "Baden-Wuerttemberg", "Mecklenburg-Vorpommern", "Bayern",
          "Niedersachsen", "Nordrhein-Westfalen", "Rheinland-Pfalz", "Berlin", "Hamburg", "Hessen"]


def _slug(state):
    s = state.lower()
    for a, b in [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")]:
        s = s.replace(a, b)
    return s


def _tables(page):
    """Data rows of each table, found with regular expressions (no nesting in these pages)."""
    out = []
    for body in re.findall(r"<table\b.*?>(.*?)</table>", page, re.S | re.I):
        rows = []
        for tr in re.findall(r"<tr\b.*?>(.*?)</tr>", body, re.S | re.I):
            if re.search(r"<th\b", tr, re.I):
                continue
            cells = [html.unescape(re.sub(r"<[^>]*>", "", c)).strip()
                     for c in re.findall(r"<td\b.*?>(.*?)</td>", tr, re.S | re.I)]
            rows.append(cells)
        out.append(rows)
    return out


def _date(text):
    if not re.fullmatch(r"\d{1,2}\.\d{1,2}\.\d{4}", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%d.%m.%Y").date()
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def pages(spark, data_root, folder):
    path = os.path.join(data_root, folder, "holiday_pages.parquet")
    return spark.read.parquet(path).collect()


def _latest(pages):
    best = {}
    for p in pages:
        if p.url not in best or (p.fetched_at, p.page_id) > (best[p.url].fetched_at,
                                                             best[p.url].page_id):
            best[p.url] = p
    return best


def _manifest():
    return {f"https://ferienkalender.example/deutschland/ferien/{k}/{_slug(s)}/": (k, s)
            for k in KINDS for s in STATES}


def test_periods_match_brute_force(spark, data_root, folder, pages):
    latest = _latest(pages)
    expected_parts, expected_periods, expected_errors = Counter(), Counter(), set()
    for url, (kind, state) in _manifest().items():
        page = latest.get(url)
        if page is None:
            expected_errors.add((url, "missing_page"))
            continue
        tables = _tables(page.html)
        if not any(tables):
            expected_errors.add((url, "no_table"))
        for t, rows in enumerate(tables):
            for r, cells in enumerate(rows):
                if len(cells) < 2:
                    continue
                year, period = cells[0], cells[1]
                for i, part in enumerate(period.split(" + ")):
                    expected_parts[(state, kind.capitalize(), t, r, i, year, part)] += 1
                    if part == "-":
                        continue
                    bounds = part.split(" - ")
                    start = _date(bounds[0] + year)
                    end = _date(bounds[1] + year) if len(bounds) > 1 else None
                    if start or end:
                        expected_periods[(state, kind.capitalize(), start, end)] += 1
    data_dir = os.path.join(data_root, folder)
    parts = Counter((r.bundesland, r.ferienart, r.table_idx, r.row_idx, r.part_idx, r.jahr, r.termin)
                    for r in hol.explode_periods(spark, data_dir).collect())
    assert parts == expected_parts
    periods = Counter((r.bundesland, r.ferienart, r.startdatum, r.enddatum)
                      for r in hol.school_holidays(spark, data_dir).collect())
    assert periods == expected_periods
    errors = {(r.url, r.error) for r in hol.holiday_page_errors(spark, data_dir).collect()}
    assert errors == expected_errors


def test_all_tables_of_all_fetches(spark, data_root, folder, pages):
    expected = Counter()
    for p in pages:
        for t, rows in enumerate(_tables(p.html)):
            for r, cells in enumerate(rows):
                expected[(p.page_id, t, r, tuple(cells))] += 1
    data_dir = os.path.join(data_root, folder)
    got = Counter((r.page_id, r.table_idx, r.row_idx, tuple(r.cells))
                  for r in hol.extract_html_tables(spark, data_dir).collect())
    assert got == expected
    first = Counter((r.page_id, r.row_idx, tuple(r.cells))
                    for r in hol.extract_first_table(spark, data_dir).collect())
    assert first == Counter({(k[0], k[2], k[3]): v for k, v in expected.items() if k[1] == 0})


def _add_year(d):
    try:
        return d.replace(year=d.year + 1)
    except ValueError:            # 29 February: the month's last day, as month arithmetic gives
        return d.replace(year=d.year + 1, day=28)


def _corrected(pages):
    latest = _latest(pages)
    corrected = Counter()
    for url, (kind, state) in _manifest().items():
        page = latest.get(url)
        for rows in (_tables(page.html) if page is not None else []):
            for cells in rows:
                if len(cells) < 2:
                    continue
                for part in cells[1].split(" + "):
                    if part == "-":
                        continue
                    bounds = part.split(" - ")
                    start = _date(bounds[0] + cells[0])
                    end = _date(bounds[1] + cells[0]) if len(bounds) > 1 else None
                    if not (start or end):
                        continue
                    if start and end and end < start:
                        end = _add_year(end)
                    if len(bounds) == 1 and start:
                        end = start
                    corrected[(state, kind.capitalize(), start, end)] += 1
    return corrected


def _covered(corrected):
    days = {}
    for (state, kind, start, end), _ in corrected.items():
        if start and end and start <= end:
            d = start
            while d <= end:
                days.setdefault((state, d), set()).add(kind)
                d += dt.timedelta(days=1)
    return days


def test_corrected_periods_and_days(spark, data_root, folder, pages):
    corrected = _corrected(pages)
    data_dir = os.path.join(data_root, folder)
    got = Counter((r.bundesland, r.ferienart, r.startdatum, r.enddatum)
                  for r in hol.school_holidays_corrected(spark, data_dir).collect())
    assert got == corrected
    days = _covered(corrected)
    got_days = {(r.bundesland, r.datum): r.ferienarten
                for r in hol.school_holiday_days(spark, data_dir).collect()}
    assert got_days == {k: sorted(v) for k, v in days.items()}


def test_school_holiday_flag(spark, data_root, folder, pages):
    from climaledger.plans.stations import enriched_weather, school_holiday_flag
    data_dir = os.path.join(data_root, folder)
    covered = {(_slug(state), d) for state, d in _covered(_corrected(pages))}
    slugs = {_slug(s) for s in STATES}
    expected = Counter()
    for r in enriched_weather(spark, data_dir).select("stations_id", "mess_datum", "bundesland",
                                                      "feiertag").collect():
        slug = None if r.bundesland is None else _slug(r.bundesland)
        flag = None if slug not in slugs else (slug, r.mess_datum) in covered
        expected[(r.stations_id, r.mess_datum, r.bundesland, r.feiertag, flag)] += 1
    got = Counter(tuple(r) for r in school_holiday_flag(spark, data_dir).collect())
    assert got == expected
