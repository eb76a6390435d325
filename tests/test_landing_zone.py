"""Reading raw station folders and a revenue CSV gives what the stored tables give."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from climaledger.plans.landing_zone import (publish_from_files, station_observations_from_files,
                                            weather_panel_from_files)
from climaledger.plans.observations import station_observations, type_lines
from climaledger.sources import station_files
from climaledger.sources.revenue_csv import read_revenue_csv
from climaledger.sources.tables import MEASURES

HEADER = ["STATIONS_ID", "MESS_DATUM", *[m.upper() for m in MEASURES], "eor"]


def _write_tree(spark, data_dir, root):
    """Write the stored line tables back out as the files they describe."""
    lines = spark.read.parquet(os.path.join(data_dir, "weather_lines.parquet")).collect()
    geo = spark.read.parquet(os.path.join(data_dir, "geo_lines.parquet")).collect()
    files = spark.read.parquet(os.path.join(data_dir, "landing_files.parquet")).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault((r.folder, r.file_name), []).append(r)
    for (folder, name), rows in by_file.items():
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, name), "w", encoding="utf-8") as out:
            out.write(";".join(HEADER) + "\n")
            for r in sorted(rows, key=lambda r: r.line_no):
                values = [str(r.stations_id), r.mess_datum, *[getattr(r, m) for m in MEASURES],
                          r.eor]
                while values and values[-1] is None:     # truncated line
                    values.pop()
                out.write(";".join("" if v is None else v for v in values) + "\n")
    by_geo = {}
    for r in geo:
        by_geo.setdefault((r.folder, r.file_name), []).append(r)
    for (folder, name), rows in by_geo.items():
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, name), "w", encoding="iso-8859-1") as out:
            out.write("Stations_id;Stationshoehe;Geogr.Breite;Geogr.Laenge;von_datum;bis_datum;"
                      "Stationsname\n")
            for r in sorted(rows, key=lambda r: r.line_no):
                vals = [r.stations_id, r.stationshoehe, r.geogr_breite, r.geogr_laenge,
                        r.von_datum, r.bis_datum, r.stationsname]
                out.write(";".join("" if v is None else str(v) for v in vals) + "\n")
    for r in files:      # other listed files (empty folders' geography-only files, loose files)
        path = os.path.join(root, r.folder or "", r.file_name)
        if not os.path.exists(path):
            os.makedirs(os.path.dirname(path), exist_ok=True)
            open(path, "w").close()


def test_round_trip_through_files(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "klima")
    _write_tree(spark, data_dir, root)
    stored = type_lines(spark.read.parquet(os.path.join(data_dir, "weather_lines.parquet")),
                        keep=["folder", "file_name", "line_no", "stations_id"])
    read = type_lines(station_files.weather_lines(spark, root),
                      keep=["folder", "file_name", "line_no", "stations_id"])
    assert stored.exceptAll(read).count() == 0 and read.exceptAll(stored).count() == 0
    a = station_observations(spark, data_dir)
    b = station_observations_from_files(spark, root)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def _fixture_tree(root):
    os.makedirs(os.path.join(root, "klima_tag_00011"))
    os.makedirs(os.path.join(root, "klima_tag_00012"))
    os.makedirs(os.path.join(root, "klima_tag_00013"))
    # Made-up observations in the delivered layout: padded values, -999, junk.
    with open(os.path.join(root, "klima_tag_00011", "produkt_klima_tag_1.txt"), "w") as f:
        f.write("STATIONS_ID;MESS_DATUM;QN_3;  FX;  FM;QN_4; RSK;RSKF; SDK;SHK_TAG;  NM; VPM;  PM;"
                " TMK; UPM; TXK; TNK; TGK;eor\n"
                "   11;19931231;10; 9.0;3.0;10;0.0;0;1.0;0;7.0;6.0;990.0;   9.9;80;11.0; 7.0; 6.0;eor\n"
                "   11;19940102;10;-999;3.5;10;1.2;6;0.5;0;7.5;6.1;991.0;   2.5;85; 4.0; 1.0; 0.0;eor\n"
                "   11;19940104;10; 8.0;bad;10;0.0;0;2.0;0;5.0;5.9;995.0;-999.0;78; 3.0;-1.0;-2.0;eor\n")
    with open(os.path.join(root, "klima_tag_00011", "Metadaten_Geographie_00011.txt"), "wb") as f:
        f.write("Stations_id;Stationshoehe;Geogr.Breite;Geogr.Laenge;Stationsname\n"
                "   11; 120.0; 50.10; 8.70;Mühltal\n   11; 135.0; 50.20; 8.80;Mühltal\n"
                .encode("iso-8859-1"))
    # Header in another order; observations only (no geography file): skipped.
    with open(os.path.join(root, "klima_tag_00012", "produkt_klima_tag_2.txt"), "w") as f:
        f.write("MESS_DATUM;STATIONS_ID;TMK;eor\n19940101;12;1.0;eor\n")
    # Geography for another station id: station present, geography null.
    with open(os.path.join(root, "klima_tag_00013", "produkt_klima_tag_3.txt"), "w") as f:
        f.write("MESS_DATUM;STATIONS_ID;TMK;eor\n19940101;13;1,5;eor\n")
    with open(os.path.join(root, "klima_tag_00013", "Metadaten_Geographie_3.txt"), "w") as f:
        f.write("Stations_id;Stationshoehe;Geogr.Breite;Geogr.Laenge\n99;1;2;3\n")
    open(os.path.join(root, "README.txt"), "w").close()


def test_fixture_panel_from_files(spark, tmp_path):
    root = str(tmp_path / "zone")
    _fixture_tree(root)
    panel = weather_panel_from_files(spark, root, dt.date(1994, 1, 1), dt.date(1994, 1, 4))
    rows = {(r.stations_id, r.mess_datum.day): r for r in panel.collect()}
    assert sorted({k[0] for k in rows}) == [11, 13]
    assert len(rows) == 8
    assert (rows[(11, 2)].fm, rows[(11, 2)].tmk, rows[(11, 2)].fx) == (3.5, 2.5, None)
    assert (rows[(11, 4)].fx, rows[(11, 4)].fm, rows[(11, 4)].tmk) == (8.0, None, None)
    assert rows[(11, 1)].geogr_breite == 50.1 and rows[(11, 3)].stationshoehe == 120.0
    assert rows[(13, 1)].tmk == 1.5 and rows[(13, 1)].geogr_breite is None


def test_revenue_csv_and_publish(spark, tmp_path):
    csv = tmp_path / "umsatz.csv"
    # Made-up export rows in the statistics office's layout (Latin-1, ';', decimal comma).
    csv.write_bytes(("Zeit;4_Auspraegung_Code;5_Auspraegung_Label;UMS002__Umsatz__2015=100\n"
                     "1994;MONAT10;Campingplätze;...\n1994;MONAT02;Campingplätze;31,5\n"
                     "1994;MONAT01;Ausschank von Getränken;180,0\n").encode("iso-8859-1"))
    rev = read_revenue_csv(spark, str(csv), "UMS002__Umsatz__2015=100")
    got = {(r.Zeit, r["4_Auspraegung_Code"], r["5_Auspraegung_Label"], r.Umsatz) for r in rev.collect()}
    assert got == {(dt.date(1994, 1, 1), 1, "Ausschank von Getränken", 180.0),
                   (dt.date(1994, 2, 1), 2, "Campingplätze", 31.5),
                   (dt.date(1994, 10, 1), 10, "Campingplätze", None)}
    bad = tmp_path / "bad.csv"
    bad.write_text("Zeit;4_Auspraegung_Code;5_Auspraegung_Label;UMS002__Umsatz__2015=100\n"
                   "1994;MONAT01;Cafés;1.234,5\n", encoding="iso-8859-1")
    with pytest.raises(PySparkException):
        read_revenue_csv(spark, str(bad), "UMS002__Umsatz__2015=100").collect()
    root = str(tmp_path / "zone")
    _fixture_tree(root)
    counts = {(r.dataset, r.format): r.rows for r in
              publish_from_files(spark, root, str(csv), str(tmp_path / "out")).collect()}
    panel_rows = 2 * 10949
    assert counts == {("weather_panel", "parquet"): panel_rows, ("weather_panel", "csv"): panel_rows,
                      ("revenue_series", "parquet"): 3, ("revenue_series", "csv"): 3}


def test_empty_or_missing_zone_gives_empty_tables(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    for root in [str(empty), str(tmp_path / "missing")]:
        assert station_files.landing_files(spark, root).count() == 0
        panel = weather_panel_from_files(spark, root)
        assert panel.count() == 0
        assert "tmk" in panel.columns


def test_only_direct_station_folders_count(spark, tmp_path):
    """Files deeper down are left out; a station folder may be named like the zone."""
    zone = tmp_path / "zone"
    for place in ("zone", "s1", "s1/old"):
        (zone / place).mkdir(parents=True, exist_ok=True)
        (zone / place / "produkt_klima_tag_1.txt").write_text("STATIONS_ID;MESS_DATUM\n1;20200101\n")
    (zone / "loose.txt").write_text("x")
    found = station_files.landing_files(spark, str(zone)).collect()
    assert sorted((r.folder or "", r.file_name) for r in found) == [
        ("", "loose.txt"), ("s1", "produkt_klima_tag_1.txt"), ("zone", "produkt_klima_tag_1.txt")]
