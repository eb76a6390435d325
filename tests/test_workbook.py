"""Station catalogue from .xlsx workbooks written by the test with zipfile."""

import zipfile

from pyspark.sql import functions as F

from climaledger.plans.stations import repaired_sheet
from climaledger.sources.workbook import read_first_sheets, sheet_columns

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
      'package/2006/content-types"></Types>')
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(path, rows, inline):
    shared = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if inline:
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        shared.append(v)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v)
                                      for j, v in enumerate(row) if v is not None) + "</row>"
        for i, row in enumerate(rows))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", f'<workbook {NS} {R}><sheets><sheet name="Stationen" '
                                      f'sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" '
                                      f'r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId8" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId7" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData></sheetData></worksheet>")
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")


def test_catalogue_from_workbooks(spark, tmp_path):
    # Made-up station sheet rows with the export's broken 'ü' (U+00B8).
    rows = [["Stations_id", "Stationsname", "Bundesland"],
            [11, "W¸rzburg", "Bayern"], [12, "Hamburg-Fuhlsb¸ttel", "Hamburg"],
            [13, "Bergzabern, Bad", "Rheinland-Pfalz"], [14, "M¸hltal", "Baden-W¸rttemberg"],
            [99, "Nirgendwo", None]]
    _workbook(tmp_path / "a.xlsx", rows, inline=False)
    _workbook(tmp_path / "b.xlsx", [["Bundesland", "Stations_id", "Stationsname"],
                                    ["Hessen", 15, "Kassel"]], inline=True)
    cells = read_first_sheets(spark, str(tmp_path))
    sheet = sheet_columns(cells, {"Stations_id": "stations_id", "Stationsname": "stationsname",
                                  "Bundesland": "bundesland"})
    sheet = sheet.select(F.col("row_idx").cast("long").alias("sheet_row"),
                         F.col("stations_id").cast("double").cast("long").alias("stations_id"),
                         "stationsname", "bundesland")
    got = {r.stations_id: (r.stationsname, r.bundesland) for r in repaired_sheet(sheet).collect()}
    assert got == {11: ("Würzburg", "Bayern"), 12: ("Hamburg-Fuhlsbüttel", "Hamburg"),
                   13: ("Bad Bergzabern", "Rheinland-Pfalz"), 14: ("Mühltal", "Baden-Württemberg"),
                   99: ("Nirgendwo", None), 15: ("Kassel", "Hessen")}


def test_station_sheet_from_workbooks(spark, tmp_path):
    from climaledger.plans.landing_zone import station_sheet_from_workbooks
    # Made-up sheet rows; ids stored as numbers, one state missing.
    _workbook(tmp_path / "s.xlsx", [["Stations_id", "Stationsname", "Bundesland"],
                                    [101, "Ost", "Berlin"], [102.0, "West", None]], inline=True)
    rows = sorted((r.sheet_row, r.stations_id, r.stationsname, r.bundesland)
                  for r in station_sheet_from_workbooks(spark, str(tmp_path)).collect())
    assert rows == [(1, 101, "Ost", "Berlin"), (2, 102, "West", None)]
