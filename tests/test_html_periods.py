"""Holiday pages: table extraction, period splitting and date parsing."""

import datetime as dt

from pyspark.sql import functions as F

from climaledger.plans import holidays as hol
from climaledger.sources.html_tables import page_table_rows

D = dt.date

# Made-up calendar page for the test, in the layout of the stored pages.
PAGE = """<html><body>
<table><thead><tr><th>Jahr</th><th>Termin</th></tr></thead><tbody>
<tr><td>2020</td><td><a href="#">06.04. - 18.04.</a></td></tr>
<tr><td><b>2020</b></td><td>
   22.05. + 02.06. - 05.06.
</td></tr>
<tr><td>2020</td><td>3.2. - 8.2.</td></tr>
<tr><td>2020</td><td>23.12. - 05.01.</td></tr>
<tr><td>2020</td><td>30.02. - 03.03.</td></tr>
<tr><td>2020</td><td>12.10. - 24.10.*</td></tr>
<tr><td>2020</td><td>22.05.+02.06.</td></tr>
<tr><td>2020</td><td>-</td></tr>
<tr><td>2020/21</td><td>23.12. - 05.01.</td></tr>
<tr><td>2021</td><td>17.05.</td></tr>
</tbody></table>
<p>text</p>
<table><tr><th>Jahr</th><th>Termin</th></tr><tr><td>2019</td><td>01.08. &#45; 10.08. &amp;</td></tr></table>
</body></html>"""


def test_table_rows_skip_header_rows_and_number_tables():
    rows = page_table_rows(PAGE)
    assert [r[:2] for r in rows][:3] == [(0, 0), (0, 1), (0, 2)]
    assert rows[1][2] == ["2020", "22.05. + 02.06. - 05.06."]
    assert rows[-1] == (1, 0, ["2019", "01.08. - 10.08. &"])


def test_nested_tables_are_numbered_in_document_order():
    rows = page_table_rows("<table><tr><td>a <table><tr><td>b</td></tr></table> c</td>"
                           "<td>&lt;d&gt;</td></tr></table>")
    assert rows == [(1, 0, ["b"]), (0, 0, ["a b c", "<d>"])]


def test_unclosed_cells_and_rows_are_closed():
    rows = page_table_rows("<table><tr><td>a<td> b <tr><td>c</table>")
    assert rows == [(0, 0, ["a", "b"]), (0, 1, ["c"])]


def _pages(spark, items):
    return spark.createDataFrame(
        [(i + 1, url, dt.datetime(2024, 1, 1, 8, i), status, html)
         for i, (url, status, html) in enumerate(items)],
        "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")


def test_periods_follow_the_fixture_rules(spark):
    man = hol.manifest(spark, kinds=["ostern"], states=["Baden-Wuerttemberg"])
    url = "https://ferienkalender.example/deutschland/ferien/ostern/baden-wuerttemberg/"
    pages = _pages(spark, [(url, 200, PAGE)])
    got = [(r.startdatum, r.enddatum) for r in hol.periods(hol.period_parts(pages, man)).collect()]
    expected = sorted([
        (D(2020, 4, 6), D(2020, 4, 18)), (D(2020, 5, 22), None), (D(2020, 6, 2), D(2020, 6, 5)),
        (D(2020, 2, 3), D(2020, 2, 8)), (D(2020, 12, 23), D(2020, 1, 5)),
        (None, D(2020, 3, 3)), (D(2020, 10, 12), None), (D(2021, 5, 17), None),
        (D(2019, 8, 1), None)], key=str)  # '10.08. &2019' is not a date
    assert sorted(got, key=str) == expected
    corrected = hol.periods(hol.period_parts(pages, man), roll_year=True, close_single_day=True)
    got = {(r.startdatum, r.enddatum) for r in corrected.collect()}
    assert (D(2020, 12, 23), D(2021, 1, 5)) in got
    assert (D(2021, 5, 17), D(2021, 5, 17)) in got
    assert (D(2020, 5, 22), D(2020, 5, 22)) in got
    assert (D(2019, 8, 1), None) in got  # a range with an unreadable end is not a single day


def test_latest_fetch_errors_and_missing_pages(spark):
    man = hol.manifest(spark, kinds=["ostern", "sommer"], states=["Berlin", "Bayern"])
    base = "https://ferienkalender.example/deutschland/ferien/"
    pages = _pages(spark, [
        (base + "ostern/berlin/", 200, PAGE),
        (base + "ostern/berlin/", 503, "<html>busy</html>"),   # later fetch wins
        (base + "sommer/berlin/", 503, "<html>busy</html>"),
        (base + "sommer/berlin/", 200, PAGE),                    # later fetch wins
        (base + "ostern/bayern/", 200, "<html><p>no table</p></html>"),
        (base + "elsewhere/", 200, PAGE),
    ])
    errors = {(r.url.replace(base, ""), r.error) for r in hol.page_errors(pages, man).collect()}
    assert errors == {("ostern/berlin/", "no_table"), ("ostern/bayern/", "no_table"),
                      ("sommer/bayern/", "missing_page")}
    resolved = {r.url.replace(base, ""): (r.page_id, r.status)
                for r in hol.resolve(pages, man).collect()}
    assert resolved["ostern/berlin/"] == (2, "ok")
    assert resolved["sommer/berlin/"] == (4, "ok")
    assert resolved["sommer/bayern/"] == (None, "missing_page")
    assert len(resolved) == 4


def test_explode_keeps_unspaced_plus_whole(spark):
    man = hol.manifest(spark, kinds=["pfingsten"], states=["Hessen"])
    url = "https://ferienkalender.example/deutschland/ferien/pfingsten/hessen/"
    parts = hol.period_parts(_pages(spark, [(url, 200, PAGE)]), man)
    rows = {(r.row_idx, r.part_idx): r.termin for r in parts.collect()}
    assert rows[(1, 0)] == "22.05." and rows[(1, 1)] == "02.06. - 05.06."
    assert rows[(6, 0)] == "22.05.+02.06." and (6, 1) not in rows
    assert parts.select(F.first("ferienart")).first()[0] == "Pfingsten"


def test_covered_days_lists_sorted_kinds(spark):
    df = spark.createDataFrame(
        [("Hessen", "Sommer", D(2020, 7, 1), D(2020, 7, 3)),
         ("Hessen", "Herbst", D(2020, 7, 3), D(2020, 7, 4)),
         ("Hessen", "Winter", D(2020, 7, 9), D(2020, 7, 8)),   # ends before it starts
         ("Hessen", "Ostern", D(2020, 4, 1), None)],
        "bundesland string, ferienart string, startdatum date, enddatum date")
    days = {r.datum: r.ferienarten for r in hol.covered_days(df).collect()}
    assert days == {D(2020, 7, 1): ["Sommer"], D(2020, 7, 2): ["Sommer"],
                    D(2020, 7, 3): ["Herbst", "Sommer"], D(2020, 7, 4): ["Herbst"]}
