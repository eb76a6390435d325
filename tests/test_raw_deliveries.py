"""Datasets built from stored file bytes, against a plain reading of the same files."""

import csv
import datetime as dt
import io
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from climaledger.plans.panel import PANEL_COLUMNS, PANEL_END, PANEL_START
from climaledger.plans.raw_deliveries import (catalogue_from_raw, panel_from_raw, raw_revenue_series,
                                              raw_weather_panel)
from climaledger.sources.revenue_csv import csv_rows
from climaledger.sources.tables import MEASURES

GEO = {"geogr_breite": "geogr.breite", "geogr_laenge": "geogr.laenge", "stationshoehe": "stationshoehe"}


def number(text):
    text = (text or "").replace(" ", "")
    value = float(text.replace(",", ".")) if re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", text) else None
    return None if value == -999 else value


def rows_of(content, encoding):
    head, *lines = content.decode(encoding).replace("\r\n", "\n").split("\n")
    names = [h.strip().lower() for h in head.split(";")]
    return [dict(zip(names, line.split(";"))) for line in lines if line.strip(" ")]


def plain_panel(files):
    folders = {}
    for path, content in files:
        if m := re.fullmatch(r"raw/Wetterdaten/([^/]*)/([^/]*)", path):
            folders.setdefault(m[1], {})[m[2]] = content
    stations = {}
    for names in folders.values():
        product = min((n for n in names if n.startswith("produkt_klima_tag")), default=None)
        geography = min((n for n in names if n.startswith("Metadaten_Geographie_")), default=None)
        if product is None or geography is None:
            continue
        geo = {}
        for r in rows_of(names[geography], "iso-8859-1"):
            geo.setdefault(int(r["stations_id"]), {c: number(r.get(h)) for c, h in GEO.items()})
        for r in rows_of(names[product], "utf-8"):
            station, day = int(r["stations_id"]), dt.datetime.strptime(r["mess_datum"].strip(), "%Y%m%d").date()
            eor = r["eor"].replace(" ", "") if "eor" in r else None
            stations.setdefault(station, {})[day] = {
                **{m: number(r.get(m)) for m in MEASURES}, "eor": eor, **geo.get(station, dict.fromkeys(GEO))}
    days = [PANEL_START + dt.timedelta(i) for i in range((PANEL_END - PANEL_START).days + 1)]
    for station, seen in stations.items():
        columns = {c: [seen.get(d, {}).get(c) for d in days] for c in PANEL_COLUMNS[2:]}
        for c in ("eor", *GEO):
            last = None
            known = next((v for v in columns[c] if v is not None), None)
            for i, value in enumerate(columns[c]):
                last = value if value is not None else last
                columns[c][i] = last if last is not None else known
        yield from zip([station] * len(days), days, *columns.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_equals_plain_reading(spark, data_root, folder):
    table = pq.read_table(f"{data_root}/{folder}/raw_files.parquet").to_pydict()
    want = Counter(plain_panel(zip(table["path"], table["content"])))
    got = raw_weather_panel(spark, f"{data_root}/{folder}")
    assert got.columns == PANEL_COLUMNS
    assert Counter(map(tuple, got.toPandas().astype(object).where(lambda x: x.notna(), None)
                       .itertuples(index=False))) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_equals_plain_reading(spark, data_root, folder):
    table = pq.read_table(f"{data_root}/{folder}/raw_files.parquet").to_pydict()
    want = []
    for path, content in zip(table["path"], table["content"]):
        if re.fullmatch(r"raw/Umsatzdaten/[^/]*\.csv", path):
            head, *rows = csv.reader(io.StringIO(content.decode("iso-8859-1")), delimiter=";")
            for r in (dict(zip(map(str.strip, head), row)) for row in rows if row):
                month, value = int(r["4_Auspraegung_Code"][-2:]), r["UMS002__Umsatz__2015=100"]
                want.append((r["Statistik_Code"], r["Statistik_Label"], r["Zeit_Code"],
                             dt.date(int(r["Zeit"]), month, 1), r["1_Auspraegung_Code"], r["1_Auspraegung_Label"],
                             month, r["4_Auspraegung_Label"], r["5_Auspraegung_Code"], r["5_Auspraegung_Label"],
                             None if value == "..." else float(value.replace(",", "."))))
    want.sort(key=lambda r: (r[9].encode(), r[3], r[4].encode()))
    got = sorted(raw_revenue_series(spark, f"{data_root}/{folder}").collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    key = lambda r: (r[9], r[3], r[4])
    assert list(map(key, got)) == list(map(key, want)) and Counter(tuple(r)[:-1] for r in got) == Counter(want)


def test_quoted_fields(spark):
    # Made-up export: quotes inside a field, separators inside quotes, columns in another order, short lines.
    text = ' b ;"a"\r\n"x;y";"say ""ü"""\n\n1\n;2\n'
    files = spark.createDataFrame([(text.encode("iso-8859-1"),)], "content binary")
    rows = csv_rows(files, {"a": "first", "b": "second", "c": "third"}).collect()
    assert Counter(map(tuple, rows)) == Counter([('say "ü"', "x;y", None), (None, "1", None), ("2", "", None)])


# Made-up station files: one folder with two product files, a repeated station-day in the larger one only.
PRODUCT = b"STATIONS_ID; MESS_DATUM;TMK;eor\r\n 7;19940102; 1,5;eor\r\n\r\n 7;19940104;-999\r\n"
STATION_FILES = [
    ("raw/Wetterdaten/x/produkt_klima_tag_1", PRODUCT),
    ("raw/Wetterdaten/x/produkt_klima_tag_2", b"STATIONS_ID;MESS_DATUM\n7;19940101\n7;19940101\n"),
    ("raw/Wetterdaten/x/Metadaten_Geographie_1", b"Stations_id;Geogr.Breite;Stationshoehe\n7;50,5;-999\n7;1;1\n"),
    ("raw/Wetterdaten/x/alt/produkt_klima_tag_0", b"\xff not text"),
    ("raw/Wetterdaten/y/produkt_klima_tag_0", b"STATIONS_ID;MESS_DATUM\n8;19940101\n"),
]


def test_only_chosen_files_count(spark):
    files = spark.createDataFrame(STATION_FILES, "path string, content binary")
    rows = {r.mess_datum: r for r in panel_from_raw(files).where("mess_datum < '1994-01-05'").collect()}
    assert {r.stations_id for r in rows.values()} == {7} and len(rows) == 4
    assert [r.tmk for _, r in sorted(rows.items())] == [None, 1.5, None, None]
    assert all((r.eor, r.geogr_breite, r.stationshoehe) == ("eor", 50.5, None) for r in rows.values())
    assert panel_from_raw(files.where("path like '%/y/%'")).count() == 0


def test_repeated_station_days_are_rejected(spark):
    files = spark.createDataFrame([STATION_FILES[1], STATION_FILES[2]], "path string, content binary")
    with pytest.raises(PySparkException, match="repeated station-day"):
        panel_from_raw(files).collect()


def test_catalogue_reads_the_first_sheet(spark):
    """Made-up workbook: first sheet stored second, text in runs, inline text, ids as text, left-out rows."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared = ["Bundesland", " Stations_id ", "Stationsname", "7", "Th¸ringen"]
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="4"><c r="B4" t="s"><v>3</v></c><c r="C4" t="s"><v>5</v></c></row>'
             '<row r="5"><c r="A5" t="s"><v>4</v></c><c r="B5"><v>7</v></c>'
             '<c r="C5" t="inlineStr"><is><r><t>M¸hl</t></r><r><t>tal</t></r></is></c></row>'
             '<row r="6"><c r="B6"><v>99</v></c></row>')
    runs = "<si><r><t>Berg</t></r><r><t>zabern, Bad</t></r><rPh><t>hint</t></rPh></si>"
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="a" r:id="r2"/>'
                                      '<sheet name="b" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {main}>{items}{runs}</sst>")
    content = book.getvalue()
    files = spark.createDataFrame([*STATION_FILES, ("raw/Wetterdaten/a.xlsx", content),
                                   ("raw/Wetterdaten/x/b.xlsx", content)], "path string, content binary")
    assert sorted(map(tuple, catalogue_from_raw(files).collect())) == [
        ("raw/Wetterdaten/a.xlsx", 4, 7, "Bad Bergzabern", None),
        ("raw/Wetterdaten/a.xlsx", 5, 7, "Mühltal", "Thüringen")]
