-- Pearson r of every pair of numeric columns of the campsite driver table.
WITH main_files AS (
    SELECT folder,
           min(CASE WHEN starts_with(file_name, 'produkt_klima_tag') THEN file_name END) AS product_file,
           min(CASE WHEN starts_with(file_name, 'Metadaten_Geographie_') THEN file_name END) AS geo_file
    FROM landing_files
    WHERE folder IS NOT NULL
    GROUP BY folder
    HAVING product_file IS NOT NULL AND geo_file IS NOT NULL
),
geo_first AS (
    SELECT folder, file_name, stations_id, line_no,
           nullif(stationshoehe, -999) AS stationshoehe, geogr_breite, geogr_laenge,
           von_datum, bis_datum, stationsname
    FROM geo_lines
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, stations_id ORDER BY line_no) = 1
),
observations AS (
    SELECT w.stations_id, CAST(strptime(replace(w.mess_datum, ' ', ''), '%Y%m%d') AS DATE) AS mess_datum,
           CASE WHEN regexp_full_match(replace(w.qn_3, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.qn_3, ' ', ''), ',', '.') AS DOUBLE), -999) END AS qn_3,
           CASE WHEN regexp_full_match(replace(w.fx, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.fx, ' ', ''), ',', '.') AS DOUBLE), -999) END AS fx,
           CASE WHEN regexp_full_match(replace(w.fm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.fm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS fm,
           CASE WHEN regexp_full_match(replace(w.qn_4, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.qn_4, ' ', ''), ',', '.') AS DOUBLE), -999) END AS qn_4,
           CASE WHEN regexp_full_match(replace(w.rsk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.rsk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS rsk,
           CASE WHEN regexp_full_match(replace(w.rskf, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.rskf, ' ', ''), ',', '.') AS DOUBLE), -999) END AS rskf,
           CASE WHEN regexp_full_match(replace(w.sdk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.sdk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS sdk,
           CASE WHEN regexp_full_match(replace(w.shk_tag, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.shk_tag, ' ', ''), ',', '.') AS DOUBLE), -999) END AS shk_tag,
           CASE WHEN regexp_full_match(replace(w.nm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.nm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS nm,
           CASE WHEN regexp_full_match(replace(w.vpm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.vpm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS vpm,
           CASE WHEN regexp_full_match(replace(w.pm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.pm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS pm,
           CASE WHEN regexp_full_match(replace(w.tmk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.tmk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS tmk,
           CASE WHEN regexp_full_match(replace(w.upm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.upm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS upm,
           CASE WHEN regexp_full_match(replace(w.txk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.txk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS txk,
           CASE WHEN regexp_full_match(replace(w.tnk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.tnk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS tnk,
           CASE WHEN regexp_full_match(replace(w.tgk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(w.tgk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS tgk,
           replace(w.eor, ' ', '') AS eor,
           g.geogr_breite, g.geogr_laenge, g.stationshoehe, w.folder, w.line_no
    FROM weather_lines w
    JOIN main_files f ON w.folder = f.folder AND w.file_name = f.product_file
    LEFT JOIN geo_first g ON g.folder = f.folder AND g.file_name = f.geo_file
                         AND g.stations_id = w.stations_id
),
days AS (
    SELECT CAST(d AS DATE) AS mess_datum
    FROM generate_series(DATE '1994-01-01', DATE '2023-12-23', INTERVAL 1 DAY) AS t(d)
),
grid AS (
    SELECT s.stations_id, days.mess_datum
    FROM (SELECT DISTINCT stations_id FROM observations) s CROSS JOIN days
),
joined AS (
    SELECT grid.stations_id, grid.mess_datum, o.qn_3, o.fx, o.fm, o.qn_4, o.rsk, o.rskf, o.sdk, o.shk_tag, o.nm, o.vpm, o.pm, o.tmk, o.upm, o.txk, o.tnk, o.tgk,
           o.eor, o.geogr_breite, o.geogr_laenge, o.stationshoehe,
           o.stations_id IS NOT NULL AS observed
    FROM grid LEFT JOIN observations o
      ON o.stations_id = grid.stations_id AND o.mess_datum = grid.mess_datum
),
panel AS (
    SELECT stations_id, mess_datum, qn_3, fx, fm, qn_4, rsk, rskf, sdk, shk_tag, nm, vpm, pm, tmk, upm, txk, tnk, tgk,
           coalesce(last_value(eor IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(eor IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS eor,
           coalesce(last_value(geogr_breite IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(geogr_breite IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS geogr_breite,
           coalesce(last_value(geogr_laenge IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(geogr_laenge IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS geogr_laenge,
           coalesce(last_value(stationshoehe IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(stationshoehe IGNORE NULLS) OVER (PARTITION BY stations_id ORDER BY mess_datum ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS stationshoehe,
           observed
    FROM joined
),
revenue AS (
    SELECT statistik_code, statistik_label, zeit_code,
           make_date(CAST(zeit AS INTEGER), CAST(right(auspraegung4_code, 2) AS INTEGER), 1) AS zeit,
           auspraegung1_code, auspraegung1_label,
           CAST(right(auspraegung4_code, 2) AS INTEGER) AS auspraegung4_code,
           auspraegung4_label, auspraegung5_code, auspraegung5_label,
           CASE WHEN ums002_umsatz_2015_100 = '...' THEN NULL
                ELSE CAST(replace(ums002_umsatz_2015_100, ',', '.') AS DOUBLE) END AS umsatz
    FROM revenue_export
),
driver AS (
    SELECT p.*, r.umsatz, r.auspraegung4_code
    FROM panel p LEFT JOIN (SELECT * FROM revenue WHERE auspraegung5_label = 'Campingplätze'
                                                  AND auspraegung1_code = 'DG') r
      ON r.zeit = p.mess_datum
    WHERE p.stations_id IS DISTINCT FROM 5792
),
pairs AS (
    SELECT 'stations_id' AS col_x, 'stations_id' AS col_y, CASE WHEN 'stations_id' = 'stations_id' THEN CASE WHEN regr_count(stations_id, stations_id) >= 2 AND regr_sxx(stations_id, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, stations_id) >= 2 AND regr_sxx(stations_id, stations_id) > 0 AND regr_syy(stations_id, stations_id) > 0 THEN corr(stations_id, stations_id) END END AS r, regr_count(stations_id, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'qn_3' AS col_y, CASE WHEN 'stations_id' = 'qn_3' THEN CASE WHEN regr_count(qn_3, stations_id) >= 2 AND regr_sxx(qn_3, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, stations_id) >= 2 AND regr_sxx(qn_3, stations_id) > 0 AND regr_syy(qn_3, stations_id) > 0 THEN corr(qn_3, stations_id) END END AS r, regr_count(qn_3, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'fx' AS col_y, CASE WHEN 'stations_id' = 'fx' THEN CASE WHEN regr_count(fx, stations_id) >= 2 AND regr_sxx(fx, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, stations_id) >= 2 AND regr_sxx(fx, stations_id) > 0 AND regr_syy(fx, stations_id) > 0 THEN corr(fx, stations_id) END END AS r, regr_count(fx, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'fm' AS col_y, CASE WHEN 'stations_id' = 'fm' THEN CASE WHEN regr_count(fm, stations_id) >= 2 AND regr_sxx(fm, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, stations_id) >= 2 AND regr_sxx(fm, stations_id) > 0 AND regr_syy(fm, stations_id) > 0 THEN corr(fm, stations_id) END END AS r, regr_count(fm, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'qn_4' AS col_y, CASE WHEN 'stations_id' = 'qn_4' THEN CASE WHEN regr_count(qn_4, stations_id) >= 2 AND regr_sxx(qn_4, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, stations_id) >= 2 AND regr_sxx(qn_4, stations_id) > 0 AND regr_syy(qn_4, stations_id) > 0 THEN corr(qn_4, stations_id) END END AS r, regr_count(qn_4, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'rsk' AS col_y, CASE WHEN 'stations_id' = 'rsk' THEN CASE WHEN regr_count(rsk, stations_id) >= 2 AND regr_sxx(rsk, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, stations_id) >= 2 AND regr_sxx(rsk, stations_id) > 0 AND regr_syy(rsk, stations_id) > 0 THEN corr(rsk, stations_id) END END AS r, regr_count(rsk, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'rskf' AS col_y, CASE WHEN 'stations_id' = 'rskf' THEN CASE WHEN regr_count(rskf, stations_id) >= 2 AND regr_sxx(rskf, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, stations_id) >= 2 AND regr_sxx(rskf, stations_id) > 0 AND regr_syy(rskf, stations_id) > 0 THEN corr(rskf, stations_id) END END AS r, regr_count(rskf, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'sdk' AS col_y, CASE WHEN 'stations_id' = 'sdk' THEN CASE WHEN regr_count(sdk, stations_id) >= 2 AND regr_sxx(sdk, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, stations_id) >= 2 AND regr_sxx(sdk, stations_id) > 0 AND regr_syy(sdk, stations_id) > 0 THEN corr(sdk, stations_id) END END AS r, regr_count(sdk, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'stations_id' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, stations_id) >= 2 AND regr_sxx(shk_tag, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, stations_id) >= 2 AND regr_sxx(shk_tag, stations_id) > 0 AND regr_syy(shk_tag, stations_id) > 0 THEN corr(shk_tag, stations_id) END END AS r, regr_count(shk_tag, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'nm' AS col_y, CASE WHEN 'stations_id' = 'nm' THEN CASE WHEN regr_count(nm, stations_id) >= 2 AND regr_sxx(nm, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, stations_id) >= 2 AND regr_sxx(nm, stations_id) > 0 AND regr_syy(nm, stations_id) > 0 THEN corr(nm, stations_id) END END AS r, regr_count(nm, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'vpm' AS col_y, CASE WHEN 'stations_id' = 'vpm' THEN CASE WHEN regr_count(vpm, stations_id) >= 2 AND regr_sxx(vpm, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, stations_id) >= 2 AND regr_sxx(vpm, stations_id) > 0 AND regr_syy(vpm, stations_id) > 0 THEN corr(vpm, stations_id) END END AS r, regr_count(vpm, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'pm' AS col_y, CASE WHEN 'stations_id' = 'pm' THEN CASE WHEN regr_count(pm, stations_id) >= 2 AND regr_sxx(pm, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, stations_id) >= 2 AND regr_sxx(pm, stations_id) > 0 AND regr_syy(pm, stations_id) > 0 THEN corr(pm, stations_id) END END AS r, regr_count(pm, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'tmk' AS col_y, CASE WHEN 'stations_id' = 'tmk' THEN CASE WHEN regr_count(tmk, stations_id) >= 2 AND regr_sxx(tmk, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, stations_id) >= 2 AND regr_sxx(tmk, stations_id) > 0 AND regr_syy(tmk, stations_id) > 0 THEN corr(tmk, stations_id) END END AS r, regr_count(tmk, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'upm' AS col_y, CASE WHEN 'stations_id' = 'upm' THEN CASE WHEN regr_count(upm, stations_id) >= 2 AND regr_sxx(upm, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, stations_id) >= 2 AND regr_sxx(upm, stations_id) > 0 AND regr_syy(upm, stations_id) > 0 THEN corr(upm, stations_id) END END AS r, regr_count(upm, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'txk' AS col_y, CASE WHEN 'stations_id' = 'txk' THEN CASE WHEN regr_count(txk, stations_id) >= 2 AND regr_sxx(txk, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, stations_id) >= 2 AND regr_sxx(txk, stations_id) > 0 AND regr_syy(txk, stations_id) > 0 THEN corr(txk, stations_id) END END AS r, regr_count(txk, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'tnk' AS col_y, CASE WHEN 'stations_id' = 'tnk' THEN CASE WHEN regr_count(tnk, stations_id) >= 2 AND regr_sxx(tnk, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, stations_id) >= 2 AND regr_sxx(tnk, stations_id) > 0 AND regr_syy(tnk, stations_id) > 0 THEN corr(tnk, stations_id) END END AS r, regr_count(tnk, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'tgk' AS col_y, CASE WHEN 'stations_id' = 'tgk' THEN CASE WHEN regr_count(tgk, stations_id) >= 2 AND regr_sxx(tgk, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, stations_id) >= 2 AND regr_sxx(tgk, stations_id) > 0 AND regr_syy(tgk, stations_id) > 0 THEN corr(tgk, stations_id) END END AS r, regr_count(tgk, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'stations_id' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, stations_id) >= 2 AND regr_sxx(geogr_breite, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, stations_id) >= 2 AND regr_sxx(geogr_breite, stations_id) > 0 AND regr_syy(geogr_breite, stations_id) > 0 THEN corr(geogr_breite, stations_id) END END AS r, regr_count(geogr_breite, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'stations_id' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, stations_id) >= 2 AND regr_sxx(geogr_laenge, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, stations_id) >= 2 AND regr_sxx(geogr_laenge, stations_id) > 0 AND regr_syy(geogr_laenge, stations_id) > 0 THEN corr(geogr_laenge, stations_id) END END AS r, regr_count(geogr_laenge, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'stations_id' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, stations_id) >= 2 AND regr_sxx(stationshoehe, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, stations_id) >= 2 AND regr_sxx(stationshoehe, stations_id) > 0 AND regr_syy(stationshoehe, stations_id) > 0 THEN corr(stationshoehe, stations_id) END END AS r, regr_count(stationshoehe, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'stations_id' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, stations_id) >= 2 AND regr_sxx(auspraegung4_code, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, stations_id) >= 2 AND regr_sxx(auspraegung4_code, stations_id) > 0 AND regr_syy(auspraegung4_code, stations_id) > 0 THEN corr(auspraegung4_code, stations_id) END END AS r, regr_count(auspraegung4_code, stations_id) AS n FROM driver
    UNION ALL SELECT 'stations_id' AS col_x, 'umsatz' AS col_y, CASE WHEN 'stations_id' = 'umsatz' THEN CASE WHEN regr_count(umsatz, stations_id) >= 2 AND regr_sxx(umsatz, stations_id) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, stations_id) >= 2 AND regr_sxx(umsatz, stations_id) > 0 AND regr_syy(umsatz, stations_id) > 0 THEN corr(umsatz, stations_id) END END AS r, regr_count(umsatz, stations_id) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'stations_id' AS col_y, CASE WHEN 'qn_3' = 'stations_id' THEN CASE WHEN regr_count(stations_id, qn_3) >= 2 AND regr_sxx(stations_id, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, qn_3) >= 2 AND regr_sxx(stations_id, qn_3) > 0 AND regr_syy(stations_id, qn_3) > 0 THEN corr(stations_id, qn_3) END END AS r, regr_count(stations_id, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'qn_3' AS col_y, CASE WHEN 'qn_3' = 'qn_3' THEN CASE WHEN regr_count(qn_3, qn_3) >= 2 AND regr_sxx(qn_3, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, qn_3) >= 2 AND regr_sxx(qn_3, qn_3) > 0 AND regr_syy(qn_3, qn_3) > 0 THEN corr(qn_3, qn_3) END END AS r, regr_count(qn_3, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'fx' AS col_y, CASE WHEN 'qn_3' = 'fx' THEN CASE WHEN regr_count(fx, qn_3) >= 2 AND regr_sxx(fx, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, qn_3) >= 2 AND regr_sxx(fx, qn_3) > 0 AND regr_syy(fx, qn_3) > 0 THEN corr(fx, qn_3) END END AS r, regr_count(fx, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'fm' AS col_y, CASE WHEN 'qn_3' = 'fm' THEN CASE WHEN regr_count(fm, qn_3) >= 2 AND regr_sxx(fm, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, qn_3) >= 2 AND regr_sxx(fm, qn_3) > 0 AND regr_syy(fm, qn_3) > 0 THEN corr(fm, qn_3) END END AS r, regr_count(fm, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'qn_4' AS col_y, CASE WHEN 'qn_3' = 'qn_4' THEN CASE WHEN regr_count(qn_4, qn_3) >= 2 AND regr_sxx(qn_4, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, qn_3) >= 2 AND regr_sxx(qn_4, qn_3) > 0 AND regr_syy(qn_4, qn_3) > 0 THEN corr(qn_4, qn_3) END END AS r, regr_count(qn_4, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'rsk' AS col_y, CASE WHEN 'qn_3' = 'rsk' THEN CASE WHEN regr_count(rsk, qn_3) >= 2 AND regr_sxx(rsk, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, qn_3) >= 2 AND regr_sxx(rsk, qn_3) > 0 AND regr_syy(rsk, qn_3) > 0 THEN corr(rsk, qn_3) END END AS r, regr_count(rsk, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'rskf' AS col_y, CASE WHEN 'qn_3' = 'rskf' THEN CASE WHEN regr_count(rskf, qn_3) >= 2 AND regr_sxx(rskf, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, qn_3) >= 2 AND regr_sxx(rskf, qn_3) > 0 AND regr_syy(rskf, qn_3) > 0 THEN corr(rskf, qn_3) END END AS r, regr_count(rskf, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'sdk' AS col_y, CASE WHEN 'qn_3' = 'sdk' THEN CASE WHEN regr_count(sdk, qn_3) >= 2 AND regr_sxx(sdk, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, qn_3) >= 2 AND regr_sxx(sdk, qn_3) > 0 AND regr_syy(sdk, qn_3) > 0 THEN corr(sdk, qn_3) END END AS r, regr_count(sdk, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'qn_3' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, qn_3) >= 2 AND regr_sxx(shk_tag, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, qn_3) >= 2 AND regr_sxx(shk_tag, qn_3) > 0 AND regr_syy(shk_tag, qn_3) > 0 THEN corr(shk_tag, qn_3) END END AS r, regr_count(shk_tag, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'nm' AS col_y, CASE WHEN 'qn_3' = 'nm' THEN CASE WHEN regr_count(nm, qn_3) >= 2 AND regr_sxx(nm, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, qn_3) >= 2 AND regr_sxx(nm, qn_3) > 0 AND regr_syy(nm, qn_3) > 0 THEN corr(nm, qn_3) END END AS r, regr_count(nm, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'vpm' AS col_y, CASE WHEN 'qn_3' = 'vpm' THEN CASE WHEN regr_count(vpm, qn_3) >= 2 AND regr_sxx(vpm, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, qn_3) >= 2 AND regr_sxx(vpm, qn_3) > 0 AND regr_syy(vpm, qn_3) > 0 THEN corr(vpm, qn_3) END END AS r, regr_count(vpm, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'pm' AS col_y, CASE WHEN 'qn_3' = 'pm' THEN CASE WHEN regr_count(pm, qn_3) >= 2 AND regr_sxx(pm, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, qn_3) >= 2 AND regr_sxx(pm, qn_3) > 0 AND regr_syy(pm, qn_3) > 0 THEN corr(pm, qn_3) END END AS r, regr_count(pm, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'tmk' AS col_y, CASE WHEN 'qn_3' = 'tmk' THEN CASE WHEN regr_count(tmk, qn_3) >= 2 AND regr_sxx(tmk, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, qn_3) >= 2 AND regr_sxx(tmk, qn_3) > 0 AND regr_syy(tmk, qn_3) > 0 THEN corr(tmk, qn_3) END END AS r, regr_count(tmk, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'upm' AS col_y, CASE WHEN 'qn_3' = 'upm' THEN CASE WHEN regr_count(upm, qn_3) >= 2 AND regr_sxx(upm, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, qn_3) >= 2 AND regr_sxx(upm, qn_3) > 0 AND regr_syy(upm, qn_3) > 0 THEN corr(upm, qn_3) END END AS r, regr_count(upm, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'txk' AS col_y, CASE WHEN 'qn_3' = 'txk' THEN CASE WHEN regr_count(txk, qn_3) >= 2 AND regr_sxx(txk, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, qn_3) >= 2 AND regr_sxx(txk, qn_3) > 0 AND regr_syy(txk, qn_3) > 0 THEN corr(txk, qn_3) END END AS r, regr_count(txk, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'tnk' AS col_y, CASE WHEN 'qn_3' = 'tnk' THEN CASE WHEN regr_count(tnk, qn_3) >= 2 AND regr_sxx(tnk, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, qn_3) >= 2 AND regr_sxx(tnk, qn_3) > 0 AND regr_syy(tnk, qn_3) > 0 THEN corr(tnk, qn_3) END END AS r, regr_count(tnk, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'tgk' AS col_y, CASE WHEN 'qn_3' = 'tgk' THEN CASE WHEN regr_count(tgk, qn_3) >= 2 AND regr_sxx(tgk, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, qn_3) >= 2 AND regr_sxx(tgk, qn_3) > 0 AND regr_syy(tgk, qn_3) > 0 THEN corr(tgk, qn_3) END END AS r, regr_count(tgk, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'qn_3' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, qn_3) >= 2 AND regr_sxx(geogr_breite, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, qn_3) >= 2 AND regr_sxx(geogr_breite, qn_3) > 0 AND regr_syy(geogr_breite, qn_3) > 0 THEN corr(geogr_breite, qn_3) END END AS r, regr_count(geogr_breite, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'qn_3' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, qn_3) >= 2 AND regr_sxx(geogr_laenge, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, qn_3) >= 2 AND regr_sxx(geogr_laenge, qn_3) > 0 AND regr_syy(geogr_laenge, qn_3) > 0 THEN corr(geogr_laenge, qn_3) END END AS r, regr_count(geogr_laenge, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'qn_3' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, qn_3) >= 2 AND regr_sxx(stationshoehe, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, qn_3) >= 2 AND regr_sxx(stationshoehe, qn_3) > 0 AND regr_syy(stationshoehe, qn_3) > 0 THEN corr(stationshoehe, qn_3) END END AS r, regr_count(stationshoehe, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'qn_3' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, qn_3) >= 2 AND regr_sxx(auspraegung4_code, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, qn_3) >= 2 AND regr_sxx(auspraegung4_code, qn_3) > 0 AND regr_syy(auspraegung4_code, qn_3) > 0 THEN corr(auspraegung4_code, qn_3) END END AS r, regr_count(auspraegung4_code, qn_3) AS n FROM driver
    UNION ALL SELECT 'qn_3' AS col_x, 'umsatz' AS col_y, CASE WHEN 'qn_3' = 'umsatz' THEN CASE WHEN regr_count(umsatz, qn_3) >= 2 AND regr_sxx(umsatz, qn_3) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, qn_3) >= 2 AND regr_sxx(umsatz, qn_3) > 0 AND regr_syy(umsatz, qn_3) > 0 THEN corr(umsatz, qn_3) END END AS r, regr_count(umsatz, qn_3) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'stations_id' AS col_y, CASE WHEN 'fx' = 'stations_id' THEN CASE WHEN regr_count(stations_id, fx) >= 2 AND regr_sxx(stations_id, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, fx) >= 2 AND regr_sxx(stations_id, fx) > 0 AND regr_syy(stations_id, fx) > 0 THEN corr(stations_id, fx) END END AS r, regr_count(stations_id, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'qn_3' AS col_y, CASE WHEN 'fx' = 'qn_3' THEN CASE WHEN regr_count(qn_3, fx) >= 2 AND regr_sxx(qn_3, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, fx) >= 2 AND regr_sxx(qn_3, fx) > 0 AND regr_syy(qn_3, fx) > 0 THEN corr(qn_3, fx) END END AS r, regr_count(qn_3, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'fx' AS col_y, CASE WHEN 'fx' = 'fx' THEN CASE WHEN regr_count(fx, fx) >= 2 AND regr_sxx(fx, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, fx) >= 2 AND regr_sxx(fx, fx) > 0 AND regr_syy(fx, fx) > 0 THEN corr(fx, fx) END END AS r, regr_count(fx, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'fm' AS col_y, CASE WHEN 'fx' = 'fm' THEN CASE WHEN regr_count(fm, fx) >= 2 AND regr_sxx(fm, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, fx) >= 2 AND regr_sxx(fm, fx) > 0 AND regr_syy(fm, fx) > 0 THEN corr(fm, fx) END END AS r, regr_count(fm, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'qn_4' AS col_y, CASE WHEN 'fx' = 'qn_4' THEN CASE WHEN regr_count(qn_4, fx) >= 2 AND regr_sxx(qn_4, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, fx) >= 2 AND regr_sxx(qn_4, fx) > 0 AND regr_syy(qn_4, fx) > 0 THEN corr(qn_4, fx) END END AS r, regr_count(qn_4, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'rsk' AS col_y, CASE WHEN 'fx' = 'rsk' THEN CASE WHEN regr_count(rsk, fx) >= 2 AND regr_sxx(rsk, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, fx) >= 2 AND regr_sxx(rsk, fx) > 0 AND regr_syy(rsk, fx) > 0 THEN corr(rsk, fx) END END AS r, regr_count(rsk, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'rskf' AS col_y, CASE WHEN 'fx' = 'rskf' THEN CASE WHEN regr_count(rskf, fx) >= 2 AND regr_sxx(rskf, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, fx) >= 2 AND regr_sxx(rskf, fx) > 0 AND regr_syy(rskf, fx) > 0 THEN corr(rskf, fx) END END AS r, regr_count(rskf, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'sdk' AS col_y, CASE WHEN 'fx' = 'sdk' THEN CASE WHEN regr_count(sdk, fx) >= 2 AND regr_sxx(sdk, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, fx) >= 2 AND regr_sxx(sdk, fx) > 0 AND regr_syy(sdk, fx) > 0 THEN corr(sdk, fx) END END AS r, regr_count(sdk, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'fx' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, fx) >= 2 AND regr_sxx(shk_tag, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, fx) >= 2 AND regr_sxx(shk_tag, fx) > 0 AND regr_syy(shk_tag, fx) > 0 THEN corr(shk_tag, fx) END END AS r, regr_count(shk_tag, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'nm' AS col_y, CASE WHEN 'fx' = 'nm' THEN CASE WHEN regr_count(nm, fx) >= 2 AND regr_sxx(nm, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, fx) >= 2 AND regr_sxx(nm, fx) > 0 AND regr_syy(nm, fx) > 0 THEN corr(nm, fx) END END AS r, regr_count(nm, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'vpm' AS col_y, CASE WHEN 'fx' = 'vpm' THEN CASE WHEN regr_count(vpm, fx) >= 2 AND regr_sxx(vpm, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, fx) >= 2 AND regr_sxx(vpm, fx) > 0 AND regr_syy(vpm, fx) > 0 THEN corr(vpm, fx) END END AS r, regr_count(vpm, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'pm' AS col_y, CASE WHEN 'fx' = 'pm' THEN CASE WHEN regr_count(pm, fx) >= 2 AND regr_sxx(pm, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, fx) >= 2 AND regr_sxx(pm, fx) > 0 AND regr_syy(pm, fx) > 0 THEN corr(pm, fx) END END AS r, regr_count(pm, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'tmk' AS col_y, CASE WHEN 'fx' = 'tmk' THEN CASE WHEN regr_count(tmk, fx) >= 2 AND regr_sxx(tmk, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, fx) >= 2 AND regr_sxx(tmk, fx) > 0 AND regr_syy(tmk, fx) > 0 THEN corr(tmk, fx) END END AS r, regr_count(tmk, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'upm' AS col_y, CASE WHEN 'fx' = 'upm' THEN CASE WHEN regr_count(upm, fx) >= 2 AND regr_sxx(upm, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, fx) >= 2 AND regr_sxx(upm, fx) > 0 AND regr_syy(upm, fx) > 0 THEN corr(upm, fx) END END AS r, regr_count(upm, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'txk' AS col_y, CASE WHEN 'fx' = 'txk' THEN CASE WHEN regr_count(txk, fx) >= 2 AND regr_sxx(txk, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, fx) >= 2 AND regr_sxx(txk, fx) > 0 AND regr_syy(txk, fx) > 0 THEN corr(txk, fx) END END AS r, regr_count(txk, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'tnk' AS col_y, CASE WHEN 'fx' = 'tnk' THEN CASE WHEN regr_count(tnk, fx) >= 2 AND regr_sxx(tnk, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, fx) >= 2 AND regr_sxx(tnk, fx) > 0 AND regr_syy(tnk, fx) > 0 THEN corr(tnk, fx) END END AS r, regr_count(tnk, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'tgk' AS col_y, CASE WHEN 'fx' = 'tgk' THEN CASE WHEN regr_count(tgk, fx) >= 2 AND regr_sxx(tgk, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, fx) >= 2 AND regr_sxx(tgk, fx) > 0 AND regr_syy(tgk, fx) > 0 THEN corr(tgk, fx) END END AS r, regr_count(tgk, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'fx' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, fx) >= 2 AND regr_sxx(geogr_breite, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, fx) >= 2 AND regr_sxx(geogr_breite, fx) > 0 AND regr_syy(geogr_breite, fx) > 0 THEN corr(geogr_breite, fx) END END AS r, regr_count(geogr_breite, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'fx' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, fx) >= 2 AND regr_sxx(geogr_laenge, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, fx) >= 2 AND regr_sxx(geogr_laenge, fx) > 0 AND regr_syy(geogr_laenge, fx) > 0 THEN corr(geogr_laenge, fx) END END AS r, regr_count(geogr_laenge, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'fx' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, fx) >= 2 AND regr_sxx(stationshoehe, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, fx) >= 2 AND regr_sxx(stationshoehe, fx) > 0 AND regr_syy(stationshoehe, fx) > 0 THEN corr(stationshoehe, fx) END END AS r, regr_count(stationshoehe, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'fx' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, fx) >= 2 AND regr_sxx(auspraegung4_code, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, fx) >= 2 AND regr_sxx(auspraegung4_code, fx) > 0 AND regr_syy(auspraegung4_code, fx) > 0 THEN corr(auspraegung4_code, fx) END END AS r, regr_count(auspraegung4_code, fx) AS n FROM driver
    UNION ALL SELECT 'fx' AS col_x, 'umsatz' AS col_y, CASE WHEN 'fx' = 'umsatz' THEN CASE WHEN regr_count(umsatz, fx) >= 2 AND regr_sxx(umsatz, fx) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, fx) >= 2 AND regr_sxx(umsatz, fx) > 0 AND regr_syy(umsatz, fx) > 0 THEN corr(umsatz, fx) END END AS r, regr_count(umsatz, fx) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'stations_id' AS col_y, CASE WHEN 'fm' = 'stations_id' THEN CASE WHEN regr_count(stations_id, fm) >= 2 AND regr_sxx(stations_id, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, fm) >= 2 AND regr_sxx(stations_id, fm) > 0 AND regr_syy(stations_id, fm) > 0 THEN corr(stations_id, fm) END END AS r, regr_count(stations_id, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'qn_3' AS col_y, CASE WHEN 'fm' = 'qn_3' THEN CASE WHEN regr_count(qn_3, fm) >= 2 AND regr_sxx(qn_3, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, fm) >= 2 AND regr_sxx(qn_3, fm) > 0 AND regr_syy(qn_3, fm) > 0 THEN corr(qn_3, fm) END END AS r, regr_count(qn_3, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'fx' AS col_y, CASE WHEN 'fm' = 'fx' THEN CASE WHEN regr_count(fx, fm) >= 2 AND regr_sxx(fx, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, fm) >= 2 AND regr_sxx(fx, fm) > 0 AND regr_syy(fx, fm) > 0 THEN corr(fx, fm) END END AS r, regr_count(fx, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'fm' AS col_y, CASE WHEN 'fm' = 'fm' THEN CASE WHEN regr_count(fm, fm) >= 2 AND regr_sxx(fm, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, fm) >= 2 AND regr_sxx(fm, fm) > 0 AND regr_syy(fm, fm) > 0 THEN corr(fm, fm) END END AS r, regr_count(fm, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'qn_4' AS col_y, CASE WHEN 'fm' = 'qn_4' THEN CASE WHEN regr_count(qn_4, fm) >= 2 AND regr_sxx(qn_4, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, fm) >= 2 AND regr_sxx(qn_4, fm) > 0 AND regr_syy(qn_4, fm) > 0 THEN corr(qn_4, fm) END END AS r, regr_count(qn_4, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'rsk' AS col_y, CASE WHEN 'fm' = 'rsk' THEN CASE WHEN regr_count(rsk, fm) >= 2 AND regr_sxx(rsk, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, fm) >= 2 AND regr_sxx(rsk, fm) > 0 AND regr_syy(rsk, fm) > 0 THEN corr(rsk, fm) END END AS r, regr_count(rsk, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'rskf' AS col_y, CASE WHEN 'fm' = 'rskf' THEN CASE WHEN regr_count(rskf, fm) >= 2 AND regr_sxx(rskf, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, fm) >= 2 AND regr_sxx(rskf, fm) > 0 AND regr_syy(rskf, fm) > 0 THEN corr(rskf, fm) END END AS r, regr_count(rskf, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'sdk' AS col_y, CASE WHEN 'fm' = 'sdk' THEN CASE WHEN regr_count(sdk, fm) >= 2 AND regr_sxx(sdk, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, fm) >= 2 AND regr_sxx(sdk, fm) > 0 AND regr_syy(sdk, fm) > 0 THEN corr(sdk, fm) END END AS r, regr_count(sdk, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'fm' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, fm) >= 2 AND regr_sxx(shk_tag, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, fm) >= 2 AND regr_sxx(shk_tag, fm) > 0 AND regr_syy(shk_tag, fm) > 0 THEN corr(shk_tag, fm) END END AS r, regr_count(shk_tag, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'nm' AS col_y, CASE WHEN 'fm' = 'nm' THEN CASE WHEN regr_count(nm, fm) >= 2 AND regr_sxx(nm, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, fm) >= 2 AND regr_sxx(nm, fm) > 0 AND regr_syy(nm, fm) > 0 THEN corr(nm, fm) END END AS r, regr_count(nm, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'vpm' AS col_y, CASE WHEN 'fm' = 'vpm' THEN CASE WHEN regr_count(vpm, fm) >= 2 AND regr_sxx(vpm, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, fm) >= 2 AND regr_sxx(vpm, fm) > 0 AND regr_syy(vpm, fm) > 0 THEN corr(vpm, fm) END END AS r, regr_count(vpm, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'pm' AS col_y, CASE WHEN 'fm' = 'pm' THEN CASE WHEN regr_count(pm, fm) >= 2 AND regr_sxx(pm, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, fm) >= 2 AND regr_sxx(pm, fm) > 0 AND regr_syy(pm, fm) > 0 THEN corr(pm, fm) END END AS r, regr_count(pm, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'tmk' AS col_y, CASE WHEN 'fm' = 'tmk' THEN CASE WHEN regr_count(tmk, fm) >= 2 AND regr_sxx(tmk, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, fm) >= 2 AND regr_sxx(tmk, fm) > 0 AND regr_syy(tmk, fm) > 0 THEN corr(tmk, fm) END END AS r, regr_count(tmk, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'upm' AS col_y, CASE WHEN 'fm' = 'upm' THEN CASE WHEN regr_count(upm, fm) >= 2 AND regr_sxx(upm, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, fm) >= 2 AND regr_sxx(upm, fm) > 0 AND regr_syy(upm, fm) > 0 THEN corr(upm, fm) END END AS r, regr_count(upm, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'txk' AS col_y, CASE WHEN 'fm' = 'txk' THEN CASE WHEN regr_count(txk, fm) >= 2 AND regr_sxx(txk, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, fm) >= 2 AND regr_sxx(txk, fm) > 0 AND regr_syy(txk, fm) > 0 THEN corr(txk, fm) END END AS r, regr_count(txk, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'tnk' AS col_y, CASE WHEN 'fm' = 'tnk' THEN CASE WHEN regr_count(tnk, fm) >= 2 AND regr_sxx(tnk, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, fm) >= 2 AND regr_sxx(tnk, fm) > 0 AND regr_syy(tnk, fm) > 0 THEN corr(tnk, fm) END END AS r, regr_count(tnk, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'tgk' AS col_y, CASE WHEN 'fm' = 'tgk' THEN CASE WHEN regr_count(tgk, fm) >= 2 AND regr_sxx(tgk, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, fm) >= 2 AND regr_sxx(tgk, fm) > 0 AND regr_syy(tgk, fm) > 0 THEN corr(tgk, fm) END END AS r, regr_count(tgk, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'fm' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, fm) >= 2 AND regr_sxx(geogr_breite, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, fm) >= 2 AND regr_sxx(geogr_breite, fm) > 0 AND regr_syy(geogr_breite, fm) > 0 THEN corr(geogr_breite, fm) END END AS r, regr_count(geogr_breite, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'fm' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, fm) >= 2 AND regr_sxx(geogr_laenge, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, fm) >= 2 AND regr_sxx(geogr_laenge, fm) > 0 AND regr_syy(geogr_laenge, fm) > 0 THEN corr(geogr_laenge, fm) END END AS r, regr_count(geogr_laenge, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'fm' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, fm) >= 2 AND regr_sxx(stationshoehe, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, fm) >= 2 AND regr_sxx(stationshoehe, fm) > 0 AND regr_syy(stationshoehe, fm) > 0 THEN corr(stationshoehe, fm) END END AS r, regr_count(stationshoehe, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'fm' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, fm) >= 2 AND regr_sxx(auspraegung4_code, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, fm) >= 2 AND regr_sxx(auspraegung4_code, fm) > 0 AND regr_syy(auspraegung4_code, fm) > 0 THEN corr(auspraegung4_code, fm) END END AS r, regr_count(auspraegung4_code, fm) AS n FROM driver
    UNION ALL SELECT 'fm' AS col_x, 'umsatz' AS col_y, CASE WHEN 'fm' = 'umsatz' THEN CASE WHEN regr_count(umsatz, fm) >= 2 AND regr_sxx(umsatz, fm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, fm) >= 2 AND regr_sxx(umsatz, fm) > 0 AND regr_syy(umsatz, fm) > 0 THEN corr(umsatz, fm) END END AS r, regr_count(umsatz, fm) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'stations_id' AS col_y, CASE WHEN 'qn_4' = 'stations_id' THEN CASE WHEN regr_count(stations_id, qn_4) >= 2 AND regr_sxx(stations_id, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, qn_4) >= 2 AND regr_sxx(stations_id, qn_4) > 0 AND regr_syy(stations_id, qn_4) > 0 THEN corr(stations_id, qn_4) END END AS r, regr_count(stations_id, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'qn_3' AS col_y, CASE WHEN 'qn_4' = 'qn_3' THEN CASE WHEN regr_count(qn_3, qn_4) >= 2 AND regr_sxx(qn_3, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, qn_4) >= 2 AND regr_sxx(qn_3, qn_4) > 0 AND regr_syy(qn_3, qn_4) > 0 THEN corr(qn_3, qn_4) END END AS r, regr_count(qn_3, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'fx' AS col_y, CASE WHEN 'qn_4' = 'fx' THEN CASE WHEN regr_count(fx, qn_4) >= 2 AND regr_sxx(fx, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, qn_4) >= 2 AND regr_sxx(fx, qn_4) > 0 AND regr_syy(fx, qn_4) > 0 THEN corr(fx, qn_4) END END AS r, regr_count(fx, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'fm' AS col_y, CASE WHEN 'qn_4' = 'fm' THEN CASE WHEN regr_count(fm, qn_4) >= 2 AND regr_sxx(fm, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, qn_4) >= 2 AND regr_sxx(fm, qn_4) > 0 AND regr_syy(fm, qn_4) > 0 THEN corr(fm, qn_4) END END AS r, regr_count(fm, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'qn_4' AS col_y, CASE WHEN 'qn_4' = 'qn_4' THEN CASE WHEN regr_count(qn_4, qn_4) >= 2 AND regr_sxx(qn_4, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, qn_4) >= 2 AND regr_sxx(qn_4, qn_4) > 0 AND regr_syy(qn_4, qn_4) > 0 THEN corr(qn_4, qn_4) END END AS r, regr_count(qn_4, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'rsk' AS col_y, CASE WHEN 'qn_4' = 'rsk' THEN CASE WHEN regr_count(rsk, qn_4) >= 2 AND regr_sxx(rsk, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, qn_4) >= 2 AND regr_sxx(rsk, qn_4) > 0 AND regr_syy(rsk, qn_4) > 0 THEN corr(rsk, qn_4) END END AS r, regr_count(rsk, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'rskf' AS col_y, CASE WHEN 'qn_4' = 'rskf' THEN CASE WHEN regr_count(rskf, qn_4) >= 2 AND regr_sxx(rskf, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, qn_4) >= 2 AND regr_sxx(rskf, qn_4) > 0 AND regr_syy(rskf, qn_4) > 0 THEN corr(rskf, qn_4) END END AS r, regr_count(rskf, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'sdk' AS col_y, CASE WHEN 'qn_4' = 'sdk' THEN CASE WHEN regr_count(sdk, qn_4) >= 2 AND regr_sxx(sdk, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, qn_4) >= 2 AND regr_sxx(sdk, qn_4) > 0 AND regr_syy(sdk, qn_4) > 0 THEN corr(sdk, qn_4) END END AS r, regr_count(sdk, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'qn_4' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, qn_4) >= 2 AND regr_sxx(shk_tag, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, qn_4) >= 2 AND regr_sxx(shk_tag, qn_4) > 0 AND regr_syy(shk_tag, qn_4) > 0 THEN corr(shk_tag, qn_4) END END AS r, regr_count(shk_tag, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'nm' AS col_y, CASE WHEN 'qn_4' = 'nm' THEN CASE WHEN regr_count(nm, qn_4) >= 2 AND regr_sxx(nm, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, qn_4) >= 2 AND regr_sxx(nm, qn_4) > 0 AND regr_syy(nm, qn_4) > 0 THEN corr(nm, qn_4) END END AS r, regr_count(nm, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'vpm' AS col_y, CASE WHEN 'qn_4' = 'vpm' THEN CASE WHEN regr_count(vpm, qn_4) >= 2 AND regr_sxx(vpm, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, qn_4) >= 2 AND regr_sxx(vpm, qn_4) > 0 AND regr_syy(vpm, qn_4) > 0 THEN corr(vpm, qn_4) END END AS r, regr_count(vpm, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'pm' AS col_y, CASE WHEN 'qn_4' = 'pm' THEN CASE WHEN regr_count(pm, qn_4) >= 2 AND regr_sxx(pm, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, qn_4) >= 2 AND regr_sxx(pm, qn_4) > 0 AND regr_syy(pm, qn_4) > 0 THEN corr(pm, qn_4) END END AS r, regr_count(pm, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'tmk' AS col_y, CASE WHEN 'qn_4' = 'tmk' THEN CASE WHEN regr_count(tmk, qn_4) >= 2 AND regr_sxx(tmk, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, qn_4) >= 2 AND regr_sxx(tmk, qn_4) > 0 AND regr_syy(tmk, qn_4) > 0 THEN corr(tmk, qn_4) END END AS r, regr_count(tmk, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'upm' AS col_y, CASE WHEN 'qn_4' = 'upm' THEN CASE WHEN regr_count(upm, qn_4) >= 2 AND regr_sxx(upm, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, qn_4) >= 2 AND regr_sxx(upm, qn_4) > 0 AND regr_syy(upm, qn_4) > 0 THEN corr(upm, qn_4) END END AS r, regr_count(upm, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'txk' AS col_y, CASE WHEN 'qn_4' = 'txk' THEN CASE WHEN regr_count(txk, qn_4) >= 2 AND regr_sxx(txk, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, qn_4) >= 2 AND regr_sxx(txk, qn_4) > 0 AND regr_syy(txk, qn_4) > 0 THEN corr(txk, qn_4) END END AS r, regr_count(txk, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'tnk' AS col_y, CASE WHEN 'qn_4' = 'tnk' THEN CASE WHEN regr_count(tnk, qn_4) >= 2 AND regr_sxx(tnk, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, qn_4) >= 2 AND regr_sxx(tnk, qn_4) > 0 AND regr_syy(tnk, qn_4) > 0 THEN corr(tnk, qn_4) END END AS r, regr_count(tnk, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'tgk' AS col_y, CASE WHEN 'qn_4' = 'tgk' THEN CASE WHEN regr_count(tgk, qn_4) >= 2 AND regr_sxx(tgk, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, qn_4) >= 2 AND regr_sxx(tgk, qn_4) > 0 AND regr_syy(tgk, qn_4) > 0 THEN corr(tgk, qn_4) END END AS r, regr_count(tgk, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'qn_4' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, qn_4) >= 2 AND regr_sxx(geogr_breite, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, qn_4) >= 2 AND regr_sxx(geogr_breite, qn_4) > 0 AND regr_syy(geogr_breite, qn_4) > 0 THEN corr(geogr_breite, qn_4) END END AS r, regr_count(geogr_breite, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'qn_4' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, qn_4) >= 2 AND regr_sxx(geogr_laenge, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, qn_4) >= 2 AND regr_sxx(geogr_laenge, qn_4) > 0 AND regr_syy(geogr_laenge, qn_4) > 0 THEN corr(geogr_laenge, qn_4) END END AS r, regr_count(geogr_laenge, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'qn_4' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, qn_4) >= 2 AND regr_sxx(stationshoehe, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, qn_4) >= 2 AND regr_sxx(stationshoehe, qn_4) > 0 AND regr_syy(stationshoehe, qn_4) > 0 THEN corr(stationshoehe, qn_4) END END AS r, regr_count(stationshoehe, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'qn_4' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, qn_4) >= 2 AND regr_sxx(auspraegung4_code, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, qn_4) >= 2 AND regr_sxx(auspraegung4_code, qn_4) > 0 AND regr_syy(auspraegung4_code, qn_4) > 0 THEN corr(auspraegung4_code, qn_4) END END AS r, regr_count(auspraegung4_code, qn_4) AS n FROM driver
    UNION ALL SELECT 'qn_4' AS col_x, 'umsatz' AS col_y, CASE WHEN 'qn_4' = 'umsatz' THEN CASE WHEN regr_count(umsatz, qn_4) >= 2 AND regr_sxx(umsatz, qn_4) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, qn_4) >= 2 AND regr_sxx(umsatz, qn_4) > 0 AND regr_syy(umsatz, qn_4) > 0 THEN corr(umsatz, qn_4) END END AS r, regr_count(umsatz, qn_4) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'stations_id' AS col_y, CASE WHEN 'rsk' = 'stations_id' THEN CASE WHEN regr_count(stations_id, rsk) >= 2 AND regr_sxx(stations_id, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, rsk) >= 2 AND regr_sxx(stations_id, rsk) > 0 AND regr_syy(stations_id, rsk) > 0 THEN corr(stations_id, rsk) END END AS r, regr_count(stations_id, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'qn_3' AS col_y, CASE WHEN 'rsk' = 'qn_3' THEN CASE WHEN regr_count(qn_3, rsk) >= 2 AND regr_sxx(qn_3, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, rsk) >= 2 AND regr_sxx(qn_3, rsk) > 0 AND regr_syy(qn_3, rsk) > 0 THEN corr(qn_3, rsk) END END AS r, regr_count(qn_3, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'fx' AS col_y, CASE WHEN 'rsk' = 'fx' THEN CASE WHEN regr_count(fx, rsk) >= 2 AND regr_sxx(fx, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, rsk) >= 2 AND regr_sxx(fx, rsk) > 0 AND regr_syy(fx, rsk) > 0 THEN corr(fx, rsk) END END AS r, regr_count(fx, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'fm' AS col_y, CASE WHEN 'rsk' = 'fm' THEN CASE WHEN regr_count(fm, rsk) >= 2 AND regr_sxx(fm, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, rsk) >= 2 AND regr_sxx(fm, rsk) > 0 AND regr_syy(fm, rsk) > 0 THEN corr(fm, rsk) END END AS r, regr_count(fm, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'qn_4' AS col_y, CASE WHEN 'rsk' = 'qn_4' THEN CASE WHEN regr_count(qn_4, rsk) >= 2 AND regr_sxx(qn_4, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, rsk) >= 2 AND regr_sxx(qn_4, rsk) > 0 AND regr_syy(qn_4, rsk) > 0 THEN corr(qn_4, rsk) END END AS r, regr_count(qn_4, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'rsk' AS col_y, CASE WHEN 'rsk' = 'rsk' THEN CASE WHEN regr_count(rsk, rsk) >= 2 AND regr_sxx(rsk, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, rsk) >= 2 AND regr_sxx(rsk, rsk) > 0 AND regr_syy(rsk, rsk) > 0 THEN corr(rsk, rsk) END END AS r, regr_count(rsk, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'rskf' AS col_y, CASE WHEN 'rsk' = 'rskf' THEN CASE WHEN regr_count(rskf, rsk) >= 2 AND regr_sxx(rskf, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, rsk) >= 2 AND regr_sxx(rskf, rsk) > 0 AND regr_syy(rskf, rsk) > 0 THEN corr(rskf, rsk) END END AS r, regr_count(rskf, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'sdk' AS col_y, CASE WHEN 'rsk' = 'sdk' THEN CASE WHEN regr_count(sdk, rsk) >= 2 AND regr_sxx(sdk, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, rsk) >= 2 AND regr_sxx(sdk, rsk) > 0 AND regr_syy(sdk, rsk) > 0 THEN corr(sdk, rsk) END END AS r, regr_count(sdk, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'rsk' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, rsk) >= 2 AND regr_sxx(shk_tag, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, rsk) >= 2 AND regr_sxx(shk_tag, rsk) > 0 AND regr_syy(shk_tag, rsk) > 0 THEN corr(shk_tag, rsk) END END AS r, regr_count(shk_tag, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'nm' AS col_y, CASE WHEN 'rsk' = 'nm' THEN CASE WHEN regr_count(nm, rsk) >= 2 AND regr_sxx(nm, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, rsk) >= 2 AND regr_sxx(nm, rsk) > 0 AND regr_syy(nm, rsk) > 0 THEN corr(nm, rsk) END END AS r, regr_count(nm, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'vpm' AS col_y, CASE WHEN 'rsk' = 'vpm' THEN CASE WHEN regr_count(vpm, rsk) >= 2 AND regr_sxx(vpm, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, rsk) >= 2 AND regr_sxx(vpm, rsk) > 0 AND regr_syy(vpm, rsk) > 0 THEN corr(vpm, rsk) END END AS r, regr_count(vpm, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'pm' AS col_y, CASE WHEN 'rsk' = 'pm' THEN CASE WHEN regr_count(pm, rsk) >= 2 AND regr_sxx(pm, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, rsk) >= 2 AND regr_sxx(pm, rsk) > 0 AND regr_syy(pm, rsk) > 0 THEN corr(pm, rsk) END END AS r, regr_count(pm, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'tmk' AS col_y, CASE WHEN 'rsk' = 'tmk' THEN CASE WHEN regr_count(tmk, rsk) >= 2 AND regr_sxx(tmk, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, rsk) >= 2 AND regr_sxx(tmk, rsk) > 0 AND regr_syy(tmk, rsk) > 0 THEN corr(tmk, rsk) END END AS r, regr_count(tmk, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'upm' AS col_y, CASE WHEN 'rsk' = 'upm' THEN CASE WHEN regr_count(upm, rsk) >= 2 AND regr_sxx(upm, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, rsk) >= 2 AND regr_sxx(upm, rsk) > 0 AND regr_syy(upm, rsk) > 0 THEN corr(upm, rsk) END END AS r, regr_count(upm, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'txk' AS col_y, CASE WHEN 'rsk' = 'txk' THEN CASE WHEN regr_count(txk, rsk) >= 2 AND regr_sxx(txk, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, rsk) >= 2 AND regr_sxx(txk, rsk) > 0 AND regr_syy(txk, rsk) > 0 THEN corr(txk, rsk) END END AS r, regr_count(txk, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'tnk' AS col_y, CASE WHEN 'rsk' = 'tnk' THEN CASE WHEN regr_count(tnk, rsk) >= 2 AND regr_sxx(tnk, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, rsk) >= 2 AND regr_sxx(tnk, rsk) > 0 AND regr_syy(tnk, rsk) > 0 THEN corr(tnk, rsk) END END AS r, regr_count(tnk, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'tgk' AS col_y, CASE WHEN 'rsk' = 'tgk' THEN CASE WHEN regr_count(tgk, rsk) >= 2 AND regr_sxx(tgk, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, rsk) >= 2 AND regr_sxx(tgk, rsk) > 0 AND regr_syy(tgk, rsk) > 0 THEN corr(tgk, rsk) END END AS r, regr_count(tgk, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'rsk' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, rsk) >= 2 AND regr_sxx(geogr_breite, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, rsk) >= 2 AND regr_sxx(geogr_breite, rsk) > 0 AND regr_syy(geogr_breite, rsk) > 0 THEN corr(geogr_breite, rsk) END END AS r, regr_count(geogr_breite, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'rsk' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, rsk) >= 2 AND regr_sxx(geogr_laenge, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, rsk) >= 2 AND regr_sxx(geogr_laenge, rsk) > 0 AND regr_syy(geogr_laenge, rsk) > 0 THEN corr(geogr_laenge, rsk) END END AS r, regr_count(geogr_laenge, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'rsk' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, rsk) >= 2 AND regr_sxx(stationshoehe, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, rsk) >= 2 AND regr_sxx(stationshoehe, rsk) > 0 AND regr_syy(stationshoehe, rsk) > 0 THEN corr(stationshoehe, rsk) END END AS r, regr_count(stationshoehe, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'rsk' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, rsk) >= 2 AND regr_sxx(auspraegung4_code, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, rsk) >= 2 AND regr_sxx(auspraegung4_code, rsk) > 0 AND regr_syy(auspraegung4_code, rsk) > 0 THEN corr(auspraegung4_code, rsk) END END AS r, regr_count(auspraegung4_code, rsk) AS n FROM driver
    UNION ALL SELECT 'rsk' AS col_x, 'umsatz' AS col_y, CASE WHEN 'rsk' = 'umsatz' THEN CASE WHEN regr_count(umsatz, rsk) >= 2 AND regr_sxx(umsatz, rsk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, rsk) >= 2 AND regr_sxx(umsatz, rsk) > 0 AND regr_syy(umsatz, rsk) > 0 THEN corr(umsatz, rsk) END END AS r, regr_count(umsatz, rsk) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'stations_id' AS col_y, CASE WHEN 'rskf' = 'stations_id' THEN CASE WHEN regr_count(stations_id, rskf) >= 2 AND regr_sxx(stations_id, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, rskf) >= 2 AND regr_sxx(stations_id, rskf) > 0 AND regr_syy(stations_id, rskf) > 0 THEN corr(stations_id, rskf) END END AS r, regr_count(stations_id, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'qn_3' AS col_y, CASE WHEN 'rskf' = 'qn_3' THEN CASE WHEN regr_count(qn_3, rskf) >= 2 AND regr_sxx(qn_3, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, rskf) >= 2 AND regr_sxx(qn_3, rskf) > 0 AND regr_syy(qn_3, rskf) > 0 THEN corr(qn_3, rskf) END END AS r, regr_count(qn_3, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'fx' AS col_y, CASE WHEN 'rskf' = 'fx' THEN CASE WHEN regr_count(fx, rskf) >= 2 AND regr_sxx(fx, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, rskf) >= 2 AND regr_sxx(fx, rskf) > 0 AND regr_syy(fx, rskf) > 0 THEN corr(fx, rskf) END END AS r, regr_count(fx, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'fm' AS col_y, CASE WHEN 'rskf' = 'fm' THEN CASE WHEN regr_count(fm, rskf) >= 2 AND regr_sxx(fm, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, rskf) >= 2 AND regr_sxx(fm, rskf) > 0 AND regr_syy(fm, rskf) > 0 THEN corr(fm, rskf) END END AS r, regr_count(fm, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'qn_4' AS col_y, CASE WHEN 'rskf' = 'qn_4' THEN CASE WHEN regr_count(qn_4, rskf) >= 2 AND regr_sxx(qn_4, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, rskf) >= 2 AND regr_sxx(qn_4, rskf) > 0 AND regr_syy(qn_4, rskf) > 0 THEN corr(qn_4, rskf) END END AS r, regr_count(qn_4, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'rsk' AS col_y, CASE WHEN 'rskf' = 'rsk' THEN CASE WHEN regr_count(rsk, rskf) >= 2 AND regr_sxx(rsk, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, rskf) >= 2 AND regr_sxx(rsk, rskf) > 0 AND regr_syy(rsk, rskf) > 0 THEN corr(rsk, rskf) END END AS r, regr_count(rsk, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'rskf' AS col_y, CASE WHEN 'rskf' = 'rskf' THEN CASE WHEN regr_count(rskf, rskf) >= 2 AND regr_sxx(rskf, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, rskf) >= 2 AND regr_sxx(rskf, rskf) > 0 AND regr_syy(rskf, rskf) > 0 THEN corr(rskf, rskf) END END AS r, regr_count(rskf, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'sdk' AS col_y, CASE WHEN 'rskf' = 'sdk' THEN CASE WHEN regr_count(sdk, rskf) >= 2 AND regr_sxx(sdk, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, rskf) >= 2 AND regr_sxx(sdk, rskf) > 0 AND regr_syy(sdk, rskf) > 0 THEN corr(sdk, rskf) END END AS r, regr_count(sdk, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'rskf' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, rskf) >= 2 AND regr_sxx(shk_tag, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, rskf) >= 2 AND regr_sxx(shk_tag, rskf) > 0 AND regr_syy(shk_tag, rskf) > 0 THEN corr(shk_tag, rskf) END END AS r, regr_count(shk_tag, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'nm' AS col_y, CASE WHEN 'rskf' = 'nm' THEN CASE WHEN regr_count(nm, rskf) >= 2 AND regr_sxx(nm, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, rskf) >= 2 AND regr_sxx(nm, rskf) > 0 AND regr_syy(nm, rskf) > 0 THEN corr(nm, rskf) END END AS r, regr_count(nm, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'vpm' AS col_y, CASE WHEN 'rskf' = 'vpm' THEN CASE WHEN regr_count(vpm, rskf) >= 2 AND regr_sxx(vpm, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, rskf) >= 2 AND regr_sxx(vpm, rskf) > 0 AND regr_syy(vpm, rskf) > 0 THEN corr(vpm, rskf) END END AS r, regr_count(vpm, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'pm' AS col_y, CASE WHEN 'rskf' = 'pm' THEN CASE WHEN regr_count(pm, rskf) >= 2 AND regr_sxx(pm, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, rskf) >= 2 AND regr_sxx(pm, rskf) > 0 AND regr_syy(pm, rskf) > 0 THEN corr(pm, rskf) END END AS r, regr_count(pm, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'tmk' AS col_y, CASE WHEN 'rskf' = 'tmk' THEN CASE WHEN regr_count(tmk, rskf) >= 2 AND regr_sxx(tmk, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, rskf) >= 2 AND regr_sxx(tmk, rskf) > 0 AND regr_syy(tmk, rskf) > 0 THEN corr(tmk, rskf) END END AS r, regr_count(tmk, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'upm' AS col_y, CASE WHEN 'rskf' = 'upm' THEN CASE WHEN regr_count(upm, rskf) >= 2 AND regr_sxx(upm, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, rskf) >= 2 AND regr_sxx(upm, rskf) > 0 AND regr_syy(upm, rskf) > 0 THEN corr(upm, rskf) END END AS r, regr_count(upm, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'txk' AS col_y, CASE WHEN 'rskf' = 'txk' THEN CASE WHEN regr_count(txk, rskf) >= 2 AND regr_sxx(txk, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, rskf) >= 2 AND regr_sxx(txk, rskf) > 0 AND regr_syy(txk, rskf) > 0 THEN corr(txk, rskf) END END AS r, regr_count(txk, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'tnk' AS col_y, CASE WHEN 'rskf' = 'tnk' THEN CASE WHEN regr_count(tnk, rskf) >= 2 AND regr_sxx(tnk, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, rskf) >= 2 AND regr_sxx(tnk, rskf) > 0 AND regr_syy(tnk, rskf) > 0 THEN corr(tnk, rskf) END END AS r, regr_count(tnk, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'tgk' AS col_y, CASE WHEN 'rskf' = 'tgk' THEN CASE WHEN regr_count(tgk, rskf) >= 2 AND regr_sxx(tgk, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, rskf) >= 2 AND regr_sxx(tgk, rskf) > 0 AND regr_syy(tgk, rskf) > 0 THEN corr(tgk, rskf) END END AS r, regr_count(tgk, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'rskf' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, rskf) >= 2 AND regr_sxx(geogr_breite, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, rskf) >= 2 AND regr_sxx(geogr_breite, rskf) > 0 AND regr_syy(geogr_breite, rskf) > 0 THEN corr(geogr_breite, rskf) END END AS r, regr_count(geogr_breite, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'rskf' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, rskf) >= 2 AND regr_sxx(geogr_laenge, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, rskf) >= 2 AND regr_sxx(geogr_laenge, rskf) > 0 AND regr_syy(geogr_laenge, rskf) > 0 THEN corr(geogr_laenge, rskf) END END AS r, regr_count(geogr_laenge, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'rskf' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, rskf) >= 2 AND regr_sxx(stationshoehe, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, rskf) >= 2 AND regr_sxx(stationshoehe, rskf) > 0 AND regr_syy(stationshoehe, rskf) > 0 THEN corr(stationshoehe, rskf) END END AS r, regr_count(stationshoehe, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'rskf' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, rskf) >= 2 AND regr_sxx(auspraegung4_code, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, rskf) >= 2 AND regr_sxx(auspraegung4_code, rskf) > 0 AND regr_syy(auspraegung4_code, rskf) > 0 THEN corr(auspraegung4_code, rskf) END END AS r, regr_count(auspraegung4_code, rskf) AS n FROM driver
    UNION ALL SELECT 'rskf' AS col_x, 'umsatz' AS col_y, CASE WHEN 'rskf' = 'umsatz' THEN CASE WHEN regr_count(umsatz, rskf) >= 2 AND regr_sxx(umsatz, rskf) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, rskf) >= 2 AND regr_sxx(umsatz, rskf) > 0 AND regr_syy(umsatz, rskf) > 0 THEN corr(umsatz, rskf) END END AS r, regr_count(umsatz, rskf) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'stations_id' AS col_y, CASE WHEN 'sdk' = 'stations_id' THEN CASE WHEN regr_count(stations_id, sdk) >= 2 AND regr_sxx(stations_id, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, sdk) >= 2 AND regr_sxx(stations_id, sdk) > 0 AND regr_syy(stations_id, sdk) > 0 THEN corr(stations_id, sdk) END END AS r, regr_count(stations_id, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'qn_3' AS col_y, CASE WHEN 'sdk' = 'qn_3' THEN CASE WHEN regr_count(qn_3, sdk) >= 2 AND regr_sxx(qn_3, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, sdk) >= 2 AND regr_sxx(qn_3, sdk) > 0 AND regr_syy(qn_3, sdk) > 0 THEN corr(qn_3, sdk) END END AS r, regr_count(qn_3, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'fx' AS col_y, CASE WHEN 'sdk' = 'fx' THEN CASE WHEN regr_count(fx, sdk) >= 2 AND regr_sxx(fx, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, sdk) >= 2 AND regr_sxx(fx, sdk) > 0 AND regr_syy(fx, sdk) > 0 THEN corr(fx, sdk) END END AS r, regr_count(fx, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'fm' AS col_y, CASE WHEN 'sdk' = 'fm' THEN CASE WHEN regr_count(fm, sdk) >= 2 AND regr_sxx(fm, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, sdk) >= 2 AND regr_sxx(fm, sdk) > 0 AND regr_syy(fm, sdk) > 0 THEN corr(fm, sdk) END END AS r, regr_count(fm, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'qn_4' AS col_y, CASE WHEN 'sdk' = 'qn_4' THEN CASE WHEN regr_count(qn_4, sdk) >= 2 AND regr_sxx(qn_4, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, sdk) >= 2 AND regr_sxx(qn_4, sdk) > 0 AND regr_syy(qn_4, sdk) > 0 THEN corr(qn_4, sdk) END END AS r, regr_count(qn_4, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'rsk' AS col_y, CASE WHEN 'sdk' = 'rsk' THEN CASE WHEN regr_count(rsk, sdk) >= 2 AND regr_sxx(rsk, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, sdk) >= 2 AND regr_sxx(rsk, sdk) > 0 AND regr_syy(rsk, sdk) > 0 THEN corr(rsk, sdk) END END AS r, regr_count(rsk, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'rskf' AS col_y, CASE WHEN 'sdk' = 'rskf' THEN CASE WHEN regr_count(rskf, sdk) >= 2 AND regr_sxx(rskf, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, sdk) >= 2 AND regr_sxx(rskf, sdk) > 0 AND regr_syy(rskf, sdk) > 0 THEN corr(rskf, sdk) END END AS r, regr_count(rskf, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'sdk' AS col_y, CASE WHEN 'sdk' = 'sdk' THEN CASE WHEN regr_count(sdk, sdk) >= 2 AND regr_sxx(sdk, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, sdk) >= 2 AND regr_sxx(sdk, sdk) > 0 AND regr_syy(sdk, sdk) > 0 THEN corr(sdk, sdk) END END AS r, regr_count(sdk, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'sdk' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, sdk) >= 2 AND regr_sxx(shk_tag, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, sdk) >= 2 AND regr_sxx(shk_tag, sdk) > 0 AND regr_syy(shk_tag, sdk) > 0 THEN corr(shk_tag, sdk) END END AS r, regr_count(shk_tag, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'nm' AS col_y, CASE WHEN 'sdk' = 'nm' THEN CASE WHEN regr_count(nm, sdk) >= 2 AND regr_sxx(nm, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, sdk) >= 2 AND regr_sxx(nm, sdk) > 0 AND regr_syy(nm, sdk) > 0 THEN corr(nm, sdk) END END AS r, regr_count(nm, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'vpm' AS col_y, CASE WHEN 'sdk' = 'vpm' THEN CASE WHEN regr_count(vpm, sdk) >= 2 AND regr_sxx(vpm, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, sdk) >= 2 AND regr_sxx(vpm, sdk) > 0 AND regr_syy(vpm, sdk) > 0 THEN corr(vpm, sdk) END END AS r, regr_count(vpm, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'pm' AS col_y, CASE WHEN 'sdk' = 'pm' THEN CASE WHEN regr_count(pm, sdk) >= 2 AND regr_sxx(pm, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, sdk) >= 2 AND regr_sxx(pm, sdk) > 0 AND regr_syy(pm, sdk) > 0 THEN corr(pm, sdk) END END AS r, regr_count(pm, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'tmk' AS col_y, CASE WHEN 'sdk' = 'tmk' THEN CASE WHEN regr_count(tmk, sdk) >= 2 AND regr_sxx(tmk, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, sdk) >= 2 AND regr_sxx(tmk, sdk) > 0 AND regr_syy(tmk, sdk) > 0 THEN corr(tmk, sdk) END END AS r, regr_count(tmk, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'upm' AS col_y, CASE WHEN 'sdk' = 'upm' THEN CASE WHEN regr_count(upm, sdk) >= 2 AND regr_sxx(upm, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, sdk) >= 2 AND regr_sxx(upm, sdk) > 0 AND regr_syy(upm, sdk) > 0 THEN corr(upm, sdk) END END AS r, regr_count(upm, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'txk' AS col_y, CASE WHEN 'sdk' = 'txk' THEN CASE WHEN regr_count(txk, sdk) >= 2 AND regr_sxx(txk, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, sdk) >= 2 AND regr_sxx(txk, sdk) > 0 AND regr_syy(txk, sdk) > 0 THEN corr(txk, sdk) END END AS r, regr_count(txk, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'tnk' AS col_y, CASE WHEN 'sdk' = 'tnk' THEN CASE WHEN regr_count(tnk, sdk) >= 2 AND regr_sxx(tnk, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, sdk) >= 2 AND regr_sxx(tnk, sdk) > 0 AND regr_syy(tnk, sdk) > 0 THEN corr(tnk, sdk) END END AS r, regr_count(tnk, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'tgk' AS col_y, CASE WHEN 'sdk' = 'tgk' THEN CASE WHEN regr_count(tgk, sdk) >= 2 AND regr_sxx(tgk, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, sdk) >= 2 AND regr_sxx(tgk, sdk) > 0 AND regr_syy(tgk, sdk) > 0 THEN corr(tgk, sdk) END END AS r, regr_count(tgk, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'sdk' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, sdk) >= 2 AND regr_sxx(geogr_breite, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, sdk) >= 2 AND regr_sxx(geogr_breite, sdk) > 0 AND regr_syy(geogr_breite, sdk) > 0 THEN corr(geogr_breite, sdk) END END AS r, regr_count(geogr_breite, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'sdk' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, sdk) >= 2 AND regr_sxx(geogr_laenge, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, sdk) >= 2 AND regr_sxx(geogr_laenge, sdk) > 0 AND regr_syy(geogr_laenge, sdk) > 0 THEN corr(geogr_laenge, sdk) END END AS r, regr_count(geogr_laenge, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'sdk' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, sdk) >= 2 AND regr_sxx(stationshoehe, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, sdk) >= 2 AND regr_sxx(stationshoehe, sdk) > 0 AND regr_syy(stationshoehe, sdk) > 0 THEN corr(stationshoehe, sdk) END END AS r, regr_count(stationshoehe, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'sdk' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, sdk) >= 2 AND regr_sxx(auspraegung4_code, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, sdk) >= 2 AND regr_sxx(auspraegung4_code, sdk) > 0 AND regr_syy(auspraegung4_code, sdk) > 0 THEN corr(auspraegung4_code, sdk) END END AS r, regr_count(auspraegung4_code, sdk) AS n FROM driver
    UNION ALL SELECT 'sdk' AS col_x, 'umsatz' AS col_y, CASE WHEN 'sdk' = 'umsatz' THEN CASE WHEN regr_count(umsatz, sdk) >= 2 AND regr_sxx(umsatz, sdk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, sdk) >= 2 AND regr_sxx(umsatz, sdk) > 0 AND regr_syy(umsatz, sdk) > 0 THEN corr(umsatz, sdk) END END AS r, regr_count(umsatz, sdk) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'stations_id' AS col_y, CASE WHEN 'shk_tag' = 'stations_id' THEN CASE WHEN regr_count(stations_id, shk_tag) >= 2 AND regr_sxx(stations_id, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, shk_tag) >= 2 AND regr_sxx(stations_id, shk_tag) > 0 AND regr_syy(stations_id, shk_tag) > 0 THEN corr(stations_id, shk_tag) END END AS r, regr_count(stations_id, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'qn_3' AS col_y, CASE WHEN 'shk_tag' = 'qn_3' THEN CASE WHEN regr_count(qn_3, shk_tag) >= 2 AND regr_sxx(qn_3, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, shk_tag) >= 2 AND regr_sxx(qn_3, shk_tag) > 0 AND regr_syy(qn_3, shk_tag) > 0 THEN corr(qn_3, shk_tag) END END AS r, regr_count(qn_3, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'fx' AS col_y, CASE WHEN 'shk_tag' = 'fx' THEN CASE WHEN regr_count(fx, shk_tag) >= 2 AND regr_sxx(fx, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, shk_tag) >= 2 AND regr_sxx(fx, shk_tag) > 0 AND regr_syy(fx, shk_tag) > 0 THEN corr(fx, shk_tag) END END AS r, regr_count(fx, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'fm' AS col_y, CASE WHEN 'shk_tag' = 'fm' THEN CASE WHEN regr_count(fm, shk_tag) >= 2 AND regr_sxx(fm, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, shk_tag) >= 2 AND regr_sxx(fm, shk_tag) > 0 AND regr_syy(fm, shk_tag) > 0 THEN corr(fm, shk_tag) END END AS r, regr_count(fm, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'qn_4' AS col_y, CASE WHEN 'shk_tag' = 'qn_4' THEN CASE WHEN regr_count(qn_4, shk_tag) >= 2 AND regr_sxx(qn_4, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, shk_tag) >= 2 AND regr_sxx(qn_4, shk_tag) > 0 AND regr_syy(qn_4, shk_tag) > 0 THEN corr(qn_4, shk_tag) END END AS r, regr_count(qn_4, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'rsk' AS col_y, CASE WHEN 'shk_tag' = 'rsk' THEN CASE WHEN regr_count(rsk, shk_tag) >= 2 AND regr_sxx(rsk, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, shk_tag) >= 2 AND regr_sxx(rsk, shk_tag) > 0 AND regr_syy(rsk, shk_tag) > 0 THEN corr(rsk, shk_tag) END END AS r, regr_count(rsk, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'rskf' AS col_y, CASE WHEN 'shk_tag' = 'rskf' THEN CASE WHEN regr_count(rskf, shk_tag) >= 2 AND regr_sxx(rskf, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, shk_tag) >= 2 AND regr_sxx(rskf, shk_tag) > 0 AND regr_syy(rskf, shk_tag) > 0 THEN corr(rskf, shk_tag) END END AS r, regr_count(rskf, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'sdk' AS col_y, CASE WHEN 'shk_tag' = 'sdk' THEN CASE WHEN regr_count(sdk, shk_tag) >= 2 AND regr_sxx(sdk, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, shk_tag) >= 2 AND regr_sxx(sdk, shk_tag) > 0 AND regr_syy(sdk, shk_tag) > 0 THEN corr(sdk, shk_tag) END END AS r, regr_count(sdk, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'shk_tag' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, shk_tag) >= 2 AND regr_sxx(shk_tag, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, shk_tag) >= 2 AND regr_sxx(shk_tag, shk_tag) > 0 AND regr_syy(shk_tag, shk_tag) > 0 THEN corr(shk_tag, shk_tag) END END AS r, regr_count(shk_tag, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'nm' AS col_y, CASE WHEN 'shk_tag' = 'nm' THEN CASE WHEN regr_count(nm, shk_tag) >= 2 AND regr_sxx(nm, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, shk_tag) >= 2 AND regr_sxx(nm, shk_tag) > 0 AND regr_syy(nm, shk_tag) > 0 THEN corr(nm, shk_tag) END END AS r, regr_count(nm, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'vpm' AS col_y, CASE WHEN 'shk_tag' = 'vpm' THEN CASE WHEN regr_count(vpm, shk_tag) >= 2 AND regr_sxx(vpm, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, shk_tag) >= 2 AND regr_sxx(vpm, shk_tag) > 0 AND regr_syy(vpm, shk_tag) > 0 THEN corr(vpm, shk_tag) END END AS r, regr_count(vpm, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'pm' AS col_y, CASE WHEN 'shk_tag' = 'pm' THEN CASE WHEN regr_count(pm, shk_tag) >= 2 AND regr_sxx(pm, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, shk_tag) >= 2 AND regr_sxx(pm, shk_tag) > 0 AND regr_syy(pm, shk_tag) > 0 THEN corr(pm, shk_tag) END END AS r, regr_count(pm, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'tmk' AS col_y, CASE WHEN 'shk_tag' = 'tmk' THEN CASE WHEN regr_count(tmk, shk_tag) >= 2 AND regr_sxx(tmk, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, shk_tag) >= 2 AND regr_sxx(tmk, shk_tag) > 0 AND regr_syy(tmk, shk_tag) > 0 THEN corr(tmk, shk_tag) END END AS r, regr_count(tmk, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'upm' AS col_y, CASE WHEN 'shk_tag' = 'upm' THEN CASE WHEN regr_count(upm, shk_tag) >= 2 AND regr_sxx(upm, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, shk_tag) >= 2 AND regr_sxx(upm, shk_tag) > 0 AND regr_syy(upm, shk_tag) > 0 THEN corr(upm, shk_tag) END END AS r, regr_count(upm, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'txk' AS col_y, CASE WHEN 'shk_tag' = 'txk' THEN CASE WHEN regr_count(txk, shk_tag) >= 2 AND regr_sxx(txk, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, shk_tag) >= 2 AND regr_sxx(txk, shk_tag) > 0 AND regr_syy(txk, shk_tag) > 0 THEN corr(txk, shk_tag) END END AS r, regr_count(txk, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'tnk' AS col_y, CASE WHEN 'shk_tag' = 'tnk' THEN CASE WHEN regr_count(tnk, shk_tag) >= 2 AND regr_sxx(tnk, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, shk_tag) >= 2 AND regr_sxx(tnk, shk_tag) > 0 AND regr_syy(tnk, shk_tag) > 0 THEN corr(tnk, shk_tag) END END AS r, regr_count(tnk, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'tgk' AS col_y, CASE WHEN 'shk_tag' = 'tgk' THEN CASE WHEN regr_count(tgk, shk_tag) >= 2 AND regr_sxx(tgk, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, shk_tag) >= 2 AND regr_sxx(tgk, shk_tag) > 0 AND regr_syy(tgk, shk_tag) > 0 THEN corr(tgk, shk_tag) END END AS r, regr_count(tgk, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'shk_tag' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, shk_tag) >= 2 AND regr_sxx(geogr_breite, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, shk_tag) >= 2 AND regr_sxx(geogr_breite, shk_tag) > 0 AND regr_syy(geogr_breite, shk_tag) > 0 THEN corr(geogr_breite, shk_tag) END END AS r, regr_count(geogr_breite, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'shk_tag' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, shk_tag) >= 2 AND regr_sxx(geogr_laenge, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, shk_tag) >= 2 AND regr_sxx(geogr_laenge, shk_tag) > 0 AND regr_syy(geogr_laenge, shk_tag) > 0 THEN corr(geogr_laenge, shk_tag) END END AS r, regr_count(geogr_laenge, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'shk_tag' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, shk_tag) >= 2 AND regr_sxx(stationshoehe, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, shk_tag) >= 2 AND regr_sxx(stationshoehe, shk_tag) > 0 AND regr_syy(stationshoehe, shk_tag) > 0 THEN corr(stationshoehe, shk_tag) END END AS r, regr_count(stationshoehe, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'shk_tag' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, shk_tag) >= 2 AND regr_sxx(auspraegung4_code, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, shk_tag) >= 2 AND regr_sxx(auspraegung4_code, shk_tag) > 0 AND regr_syy(auspraegung4_code, shk_tag) > 0 THEN corr(auspraegung4_code, shk_tag) END END AS r, regr_count(auspraegung4_code, shk_tag) AS n FROM driver
    UNION ALL SELECT 'shk_tag' AS col_x, 'umsatz' AS col_y, CASE WHEN 'shk_tag' = 'umsatz' THEN CASE WHEN regr_count(umsatz, shk_tag) >= 2 AND regr_sxx(umsatz, shk_tag) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, shk_tag) >= 2 AND regr_sxx(umsatz, shk_tag) > 0 AND regr_syy(umsatz, shk_tag) > 0 THEN corr(umsatz, shk_tag) END END AS r, regr_count(umsatz, shk_tag) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'stations_id' AS col_y, CASE WHEN 'nm' = 'stations_id' THEN CASE WHEN regr_count(stations_id, nm) >= 2 AND regr_sxx(stations_id, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, nm) >= 2 AND regr_sxx(stations_id, nm) > 0 AND regr_syy(stations_id, nm) > 0 THEN corr(stations_id, nm) END END AS r, regr_count(stations_id, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'qn_3' AS col_y, CASE WHEN 'nm' = 'qn_3' THEN CASE WHEN regr_count(qn_3, nm) >= 2 AND regr_sxx(qn_3, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, nm) >= 2 AND regr_sxx(qn_3, nm) > 0 AND regr_syy(qn_3, nm) > 0 THEN corr(qn_3, nm) END END AS r, regr_count(qn_3, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'fx' AS col_y, CASE WHEN 'nm' = 'fx' THEN CASE WHEN regr_count(fx, nm) >= 2 AND regr_sxx(fx, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, nm) >= 2 AND regr_sxx(fx, nm) > 0 AND regr_syy(fx, nm) > 0 THEN corr(fx, nm) END END AS r, regr_count(fx, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'fm' AS col_y, CASE WHEN 'nm' = 'fm' THEN CASE WHEN regr_count(fm, nm) >= 2 AND regr_sxx(fm, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, nm) >= 2 AND regr_sxx(fm, nm) > 0 AND regr_syy(fm, nm) > 0 THEN corr(fm, nm) END END AS r, regr_count(fm, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'qn_4' AS col_y, CASE WHEN 'nm' = 'qn_4' THEN CASE WHEN regr_count(qn_4, nm) >= 2 AND regr_sxx(qn_4, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, nm) >= 2 AND regr_sxx(qn_4, nm) > 0 AND regr_syy(qn_4, nm) > 0 THEN corr(qn_4, nm) END END AS r, regr_count(qn_4, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'rsk' AS col_y, CASE WHEN 'nm' = 'rsk' THEN CASE WHEN regr_count(rsk, nm) >= 2 AND regr_sxx(rsk, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, nm) >= 2 AND regr_sxx(rsk, nm) > 0 AND regr_syy(rsk, nm) > 0 THEN corr(rsk, nm) END END AS r, regr_count(rsk, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'rskf' AS col_y, CASE WHEN 'nm' = 'rskf' THEN CASE WHEN regr_count(rskf, nm) >= 2 AND regr_sxx(rskf, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, nm) >= 2 AND regr_sxx(rskf, nm) > 0 AND regr_syy(rskf, nm) > 0 THEN corr(rskf, nm) END END AS r, regr_count(rskf, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'sdk' AS col_y, CASE WHEN 'nm' = 'sdk' THEN CASE WHEN regr_count(sdk, nm) >= 2 AND regr_sxx(sdk, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, nm) >= 2 AND regr_sxx(sdk, nm) > 0 AND regr_syy(sdk, nm) > 0 THEN corr(sdk, nm) END END AS r, regr_count(sdk, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'nm' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, nm) >= 2 AND regr_sxx(shk_tag, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, nm) >= 2 AND regr_sxx(shk_tag, nm) > 0 AND regr_syy(shk_tag, nm) > 0 THEN corr(shk_tag, nm) END END AS r, regr_count(shk_tag, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'nm' AS col_y, CASE WHEN 'nm' = 'nm' THEN CASE WHEN regr_count(nm, nm) >= 2 AND regr_sxx(nm, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, nm) >= 2 AND regr_sxx(nm, nm) > 0 AND regr_syy(nm, nm) > 0 THEN corr(nm, nm) END END AS r, regr_count(nm, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'vpm' AS col_y, CASE WHEN 'nm' = 'vpm' THEN CASE WHEN regr_count(vpm, nm) >= 2 AND regr_sxx(vpm, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, nm) >= 2 AND regr_sxx(vpm, nm) > 0 AND regr_syy(vpm, nm) > 0 THEN corr(vpm, nm) END END AS r, regr_count(vpm, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'pm' AS col_y, CASE WHEN 'nm' = 'pm' THEN CASE WHEN regr_count(pm, nm) >= 2 AND regr_sxx(pm, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, nm) >= 2 AND regr_sxx(pm, nm) > 0 AND regr_syy(pm, nm) > 0 THEN corr(pm, nm) END END AS r, regr_count(pm, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'tmk' AS col_y, CASE WHEN 'nm' = 'tmk' THEN CASE WHEN regr_count(tmk, nm) >= 2 AND regr_sxx(tmk, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, nm) >= 2 AND regr_sxx(tmk, nm) > 0 AND regr_syy(tmk, nm) > 0 THEN corr(tmk, nm) END END AS r, regr_count(tmk, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'upm' AS col_y, CASE WHEN 'nm' = 'upm' THEN CASE WHEN regr_count(upm, nm) >= 2 AND regr_sxx(upm, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, nm) >= 2 AND regr_sxx(upm, nm) > 0 AND regr_syy(upm, nm) > 0 THEN corr(upm, nm) END END AS r, regr_count(upm, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'txk' AS col_y, CASE WHEN 'nm' = 'txk' THEN CASE WHEN regr_count(txk, nm) >= 2 AND regr_sxx(txk, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, nm) >= 2 AND regr_sxx(txk, nm) > 0 AND regr_syy(txk, nm) > 0 THEN corr(txk, nm) END END AS r, regr_count(txk, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'tnk' AS col_y, CASE WHEN 'nm' = 'tnk' THEN CASE WHEN regr_count(tnk, nm) >= 2 AND regr_sxx(tnk, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, nm) >= 2 AND regr_sxx(tnk, nm) > 0 AND regr_syy(tnk, nm) > 0 THEN corr(tnk, nm) END END AS r, regr_count(tnk, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'tgk' AS col_y, CASE WHEN 'nm' = 'tgk' THEN CASE WHEN regr_count(tgk, nm) >= 2 AND regr_sxx(tgk, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, nm) >= 2 AND regr_sxx(tgk, nm) > 0 AND regr_syy(tgk, nm) > 0 THEN corr(tgk, nm) END END AS r, regr_count(tgk, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'nm' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, nm) >= 2 AND regr_sxx(geogr_breite, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, nm) >= 2 AND regr_sxx(geogr_breite, nm) > 0 AND regr_syy(geogr_breite, nm) > 0 THEN corr(geogr_breite, nm) END END AS r, regr_count(geogr_breite, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'nm' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, nm) >= 2 AND regr_sxx(geogr_laenge, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, nm) >= 2 AND regr_sxx(geogr_laenge, nm) > 0 AND regr_syy(geogr_laenge, nm) > 0 THEN corr(geogr_laenge, nm) END END AS r, regr_count(geogr_laenge, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'nm' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, nm) >= 2 AND regr_sxx(stationshoehe, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, nm) >= 2 AND regr_sxx(stationshoehe, nm) > 0 AND regr_syy(stationshoehe, nm) > 0 THEN corr(stationshoehe, nm) END END AS r, regr_count(stationshoehe, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'nm' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, nm) >= 2 AND regr_sxx(auspraegung4_code, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, nm) >= 2 AND regr_sxx(auspraegung4_code, nm) > 0 AND regr_syy(auspraegung4_code, nm) > 0 THEN corr(auspraegung4_code, nm) END END AS r, regr_count(auspraegung4_code, nm) AS n FROM driver
    UNION ALL SELECT 'nm' AS col_x, 'umsatz' AS col_y, CASE WHEN 'nm' = 'umsatz' THEN CASE WHEN regr_count(umsatz, nm) >= 2 AND regr_sxx(umsatz, nm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, nm) >= 2 AND regr_sxx(umsatz, nm) > 0 AND regr_syy(umsatz, nm) > 0 THEN corr(umsatz, nm) END END AS r, regr_count(umsatz, nm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'stations_id' AS col_y, CASE WHEN 'vpm' = 'stations_id' THEN CASE WHEN regr_count(stations_id, vpm) >= 2 AND regr_sxx(stations_id, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, vpm) >= 2 AND regr_sxx(stations_id, vpm) > 0 AND regr_syy(stations_id, vpm) > 0 THEN corr(stations_id, vpm) END END AS r, regr_count(stations_id, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'qn_3' AS col_y, CASE WHEN 'vpm' = 'qn_3' THEN CASE WHEN regr_count(qn_3, vpm) >= 2 AND regr_sxx(qn_3, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, vpm) >= 2 AND regr_sxx(qn_3, vpm) > 0 AND regr_syy(qn_3, vpm) > 0 THEN corr(qn_3, vpm) END END AS r, regr_count(qn_3, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'fx' AS col_y, CASE WHEN 'vpm' = 'fx' THEN CASE WHEN regr_count(fx, vpm) >= 2 AND regr_sxx(fx, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, vpm) >= 2 AND regr_sxx(fx, vpm) > 0 AND regr_syy(fx, vpm) > 0 THEN corr(fx, vpm) END END AS r, regr_count(fx, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'fm' AS col_y, CASE WHEN 'vpm' = 'fm' THEN CASE WHEN regr_count(fm, vpm) >= 2 AND regr_sxx(fm, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, vpm) >= 2 AND regr_sxx(fm, vpm) > 0 AND regr_syy(fm, vpm) > 0 THEN corr(fm, vpm) END END AS r, regr_count(fm, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'qn_4' AS col_y, CASE WHEN 'vpm' = 'qn_4' THEN CASE WHEN regr_count(qn_4, vpm) >= 2 AND regr_sxx(qn_4, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, vpm) >= 2 AND regr_sxx(qn_4, vpm) > 0 AND regr_syy(qn_4, vpm) > 0 THEN corr(qn_4, vpm) END END AS r, regr_count(qn_4, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'rsk' AS col_y, CASE WHEN 'vpm' = 'rsk' THEN CASE WHEN regr_count(rsk, vpm) >= 2 AND regr_sxx(rsk, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, vpm) >= 2 AND regr_sxx(rsk, vpm) > 0 AND regr_syy(rsk, vpm) > 0 THEN corr(rsk, vpm) END END AS r, regr_count(rsk, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'rskf' AS col_y, CASE WHEN 'vpm' = 'rskf' THEN CASE WHEN regr_count(rskf, vpm) >= 2 AND regr_sxx(rskf, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, vpm) >= 2 AND regr_sxx(rskf, vpm) > 0 AND regr_syy(rskf, vpm) > 0 THEN corr(rskf, vpm) END END AS r, regr_count(rskf, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'sdk' AS col_y, CASE WHEN 'vpm' = 'sdk' THEN CASE WHEN regr_count(sdk, vpm) >= 2 AND regr_sxx(sdk, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, vpm) >= 2 AND regr_sxx(sdk, vpm) > 0 AND regr_syy(sdk, vpm) > 0 THEN corr(sdk, vpm) END END AS r, regr_count(sdk, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'vpm' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, vpm) >= 2 AND regr_sxx(shk_tag, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, vpm) >= 2 AND regr_sxx(shk_tag, vpm) > 0 AND regr_syy(shk_tag, vpm) > 0 THEN corr(shk_tag, vpm) END END AS r, regr_count(shk_tag, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'nm' AS col_y, CASE WHEN 'vpm' = 'nm' THEN CASE WHEN regr_count(nm, vpm) >= 2 AND regr_sxx(nm, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, vpm) >= 2 AND regr_sxx(nm, vpm) > 0 AND regr_syy(nm, vpm) > 0 THEN corr(nm, vpm) END END AS r, regr_count(nm, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'vpm' AS col_y, CASE WHEN 'vpm' = 'vpm' THEN CASE WHEN regr_count(vpm, vpm) >= 2 AND regr_sxx(vpm, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, vpm) >= 2 AND regr_sxx(vpm, vpm) > 0 AND regr_syy(vpm, vpm) > 0 THEN corr(vpm, vpm) END END AS r, regr_count(vpm, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'pm' AS col_y, CASE WHEN 'vpm' = 'pm' THEN CASE WHEN regr_count(pm, vpm) >= 2 AND regr_sxx(pm, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, vpm) >= 2 AND regr_sxx(pm, vpm) > 0 AND regr_syy(pm, vpm) > 0 THEN corr(pm, vpm) END END AS r, regr_count(pm, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'tmk' AS col_y, CASE WHEN 'vpm' = 'tmk' THEN CASE WHEN regr_count(tmk, vpm) >= 2 AND regr_sxx(tmk, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, vpm) >= 2 AND regr_sxx(tmk, vpm) > 0 AND regr_syy(tmk, vpm) > 0 THEN corr(tmk, vpm) END END AS r, regr_count(tmk, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'upm' AS col_y, CASE WHEN 'vpm' = 'upm' THEN CASE WHEN regr_count(upm, vpm) >= 2 AND regr_sxx(upm, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, vpm) >= 2 AND regr_sxx(upm, vpm) > 0 AND regr_syy(upm, vpm) > 0 THEN corr(upm, vpm) END END AS r, regr_count(upm, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'txk' AS col_y, CASE WHEN 'vpm' = 'txk' THEN CASE WHEN regr_count(txk, vpm) >= 2 AND regr_sxx(txk, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, vpm) >= 2 AND regr_sxx(txk, vpm) > 0 AND regr_syy(txk, vpm) > 0 THEN corr(txk, vpm) END END AS r, regr_count(txk, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'tnk' AS col_y, CASE WHEN 'vpm' = 'tnk' THEN CASE WHEN regr_count(tnk, vpm) >= 2 AND regr_sxx(tnk, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, vpm) >= 2 AND regr_sxx(tnk, vpm) > 0 AND regr_syy(tnk, vpm) > 0 THEN corr(tnk, vpm) END END AS r, regr_count(tnk, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'tgk' AS col_y, CASE WHEN 'vpm' = 'tgk' THEN CASE WHEN regr_count(tgk, vpm) >= 2 AND regr_sxx(tgk, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, vpm) >= 2 AND regr_sxx(tgk, vpm) > 0 AND regr_syy(tgk, vpm) > 0 THEN corr(tgk, vpm) END END AS r, regr_count(tgk, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'vpm' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, vpm) >= 2 AND regr_sxx(geogr_breite, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, vpm) >= 2 AND regr_sxx(geogr_breite, vpm) > 0 AND regr_syy(geogr_breite, vpm) > 0 THEN corr(geogr_breite, vpm) END END AS r, regr_count(geogr_breite, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'vpm' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, vpm) >= 2 AND regr_sxx(geogr_laenge, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, vpm) >= 2 AND regr_sxx(geogr_laenge, vpm) > 0 AND regr_syy(geogr_laenge, vpm) > 0 THEN corr(geogr_laenge, vpm) END END AS r, regr_count(geogr_laenge, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'vpm' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, vpm) >= 2 AND regr_sxx(stationshoehe, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, vpm) >= 2 AND regr_sxx(stationshoehe, vpm) > 0 AND regr_syy(stationshoehe, vpm) > 0 THEN corr(stationshoehe, vpm) END END AS r, regr_count(stationshoehe, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'vpm' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, vpm) >= 2 AND regr_sxx(auspraegung4_code, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, vpm) >= 2 AND regr_sxx(auspraegung4_code, vpm) > 0 AND regr_syy(auspraegung4_code, vpm) > 0 THEN corr(auspraegung4_code, vpm) END END AS r, regr_count(auspraegung4_code, vpm) AS n FROM driver
    UNION ALL SELECT 'vpm' AS col_x, 'umsatz' AS col_y, CASE WHEN 'vpm' = 'umsatz' THEN CASE WHEN regr_count(umsatz, vpm) >= 2 AND regr_sxx(umsatz, vpm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, vpm) >= 2 AND regr_sxx(umsatz, vpm) > 0 AND regr_syy(umsatz, vpm) > 0 THEN corr(umsatz, vpm) END END AS r, regr_count(umsatz, vpm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'stations_id' AS col_y, CASE WHEN 'pm' = 'stations_id' THEN CASE WHEN regr_count(stations_id, pm) >= 2 AND regr_sxx(stations_id, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, pm) >= 2 AND regr_sxx(stations_id, pm) > 0 AND regr_syy(stations_id, pm) > 0 THEN corr(stations_id, pm) END END AS r, regr_count(stations_id, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'qn_3' AS col_y, CASE WHEN 'pm' = 'qn_3' THEN CASE WHEN regr_count(qn_3, pm) >= 2 AND regr_sxx(qn_3, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, pm) >= 2 AND regr_sxx(qn_3, pm) > 0 AND regr_syy(qn_3, pm) > 0 THEN corr(qn_3, pm) END END AS r, regr_count(qn_3, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'fx' AS col_y, CASE WHEN 'pm' = 'fx' THEN CASE WHEN regr_count(fx, pm) >= 2 AND regr_sxx(fx, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, pm) >= 2 AND regr_sxx(fx, pm) > 0 AND regr_syy(fx, pm) > 0 THEN corr(fx, pm) END END AS r, regr_count(fx, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'fm' AS col_y, CASE WHEN 'pm' = 'fm' THEN CASE WHEN regr_count(fm, pm) >= 2 AND regr_sxx(fm, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, pm) >= 2 AND regr_sxx(fm, pm) > 0 AND regr_syy(fm, pm) > 0 THEN corr(fm, pm) END END AS r, regr_count(fm, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'qn_4' AS col_y, CASE WHEN 'pm' = 'qn_4' THEN CASE WHEN regr_count(qn_4, pm) >= 2 AND regr_sxx(qn_4, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, pm) >= 2 AND regr_sxx(qn_4, pm) > 0 AND regr_syy(qn_4, pm) > 0 THEN corr(qn_4, pm) END END AS r, regr_count(qn_4, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'rsk' AS col_y, CASE WHEN 'pm' = 'rsk' THEN CASE WHEN regr_count(rsk, pm) >= 2 AND regr_sxx(rsk, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, pm) >= 2 AND regr_sxx(rsk, pm) > 0 AND regr_syy(rsk, pm) > 0 THEN corr(rsk, pm) END END AS r, regr_count(rsk, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'rskf' AS col_y, CASE WHEN 'pm' = 'rskf' THEN CASE WHEN regr_count(rskf, pm) >= 2 AND regr_sxx(rskf, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, pm) >= 2 AND regr_sxx(rskf, pm) > 0 AND regr_syy(rskf, pm) > 0 THEN corr(rskf, pm) END END AS r, regr_count(rskf, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'sdk' AS col_y, CASE WHEN 'pm' = 'sdk' THEN CASE WHEN regr_count(sdk, pm) >= 2 AND regr_sxx(sdk, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, pm) >= 2 AND regr_sxx(sdk, pm) > 0 AND regr_syy(sdk, pm) > 0 THEN corr(sdk, pm) END END AS r, regr_count(sdk, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'pm' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, pm) >= 2 AND regr_sxx(shk_tag, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, pm) >= 2 AND regr_sxx(shk_tag, pm) > 0 AND regr_syy(shk_tag, pm) > 0 THEN corr(shk_tag, pm) END END AS r, regr_count(shk_tag, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'nm' AS col_y, CASE WHEN 'pm' = 'nm' THEN CASE WHEN regr_count(nm, pm) >= 2 AND regr_sxx(nm, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, pm) >= 2 AND regr_sxx(nm, pm) > 0 AND regr_syy(nm, pm) > 0 THEN corr(nm, pm) END END AS r, regr_count(nm, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'vpm' AS col_y, CASE WHEN 'pm' = 'vpm' THEN CASE WHEN regr_count(vpm, pm) >= 2 AND regr_sxx(vpm, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, pm) >= 2 AND regr_sxx(vpm, pm) > 0 AND regr_syy(vpm, pm) > 0 THEN corr(vpm, pm) END END AS r, regr_count(vpm, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'pm' AS col_y, CASE WHEN 'pm' = 'pm' THEN CASE WHEN regr_count(pm, pm) >= 2 AND regr_sxx(pm, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, pm) >= 2 AND regr_sxx(pm, pm) > 0 AND regr_syy(pm, pm) > 0 THEN corr(pm, pm) END END AS r, regr_count(pm, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'tmk' AS col_y, CASE WHEN 'pm' = 'tmk' THEN CASE WHEN regr_count(tmk, pm) >= 2 AND regr_sxx(tmk, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, pm) >= 2 AND regr_sxx(tmk, pm) > 0 AND regr_syy(tmk, pm) > 0 THEN corr(tmk, pm) END END AS r, regr_count(tmk, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'upm' AS col_y, CASE WHEN 'pm' = 'upm' THEN CASE WHEN regr_count(upm, pm) >= 2 AND regr_sxx(upm, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, pm) >= 2 AND regr_sxx(upm, pm) > 0 AND regr_syy(upm, pm) > 0 THEN corr(upm, pm) END END AS r, regr_count(upm, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'txk' AS col_y, CASE WHEN 'pm' = 'txk' THEN CASE WHEN regr_count(txk, pm) >= 2 AND regr_sxx(txk, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, pm) >= 2 AND regr_sxx(txk, pm) > 0 AND regr_syy(txk, pm) > 0 THEN corr(txk, pm) END END AS r, regr_count(txk, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'tnk' AS col_y, CASE WHEN 'pm' = 'tnk' THEN CASE WHEN regr_count(tnk, pm) >= 2 AND regr_sxx(tnk, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, pm) >= 2 AND regr_sxx(tnk, pm) > 0 AND regr_syy(tnk, pm) > 0 THEN corr(tnk, pm) END END AS r, regr_count(tnk, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'tgk' AS col_y, CASE WHEN 'pm' = 'tgk' THEN CASE WHEN regr_count(tgk, pm) >= 2 AND regr_sxx(tgk, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, pm) >= 2 AND regr_sxx(tgk, pm) > 0 AND regr_syy(tgk, pm) > 0 THEN corr(tgk, pm) END END AS r, regr_count(tgk, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'pm' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, pm) >= 2 AND regr_sxx(geogr_breite, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, pm) >= 2 AND regr_sxx(geogr_breite, pm) > 0 AND regr_syy(geogr_breite, pm) > 0 THEN corr(geogr_breite, pm) END END AS r, regr_count(geogr_breite, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'pm' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, pm) >= 2 AND regr_sxx(geogr_laenge, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, pm) >= 2 AND regr_sxx(geogr_laenge, pm) > 0 AND regr_syy(geogr_laenge, pm) > 0 THEN corr(geogr_laenge, pm) END END AS r, regr_count(geogr_laenge, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'pm' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, pm) >= 2 AND regr_sxx(stationshoehe, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, pm) >= 2 AND regr_sxx(stationshoehe, pm) > 0 AND regr_syy(stationshoehe, pm) > 0 THEN corr(stationshoehe, pm) END END AS r, regr_count(stationshoehe, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'pm' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, pm) >= 2 AND regr_sxx(auspraegung4_code, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, pm) >= 2 AND regr_sxx(auspraegung4_code, pm) > 0 AND regr_syy(auspraegung4_code, pm) > 0 THEN corr(auspraegung4_code, pm) END END AS r, regr_count(auspraegung4_code, pm) AS n FROM driver
    UNION ALL SELECT 'pm' AS col_x, 'umsatz' AS col_y, CASE WHEN 'pm' = 'umsatz' THEN CASE WHEN regr_count(umsatz, pm) >= 2 AND regr_sxx(umsatz, pm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, pm) >= 2 AND regr_sxx(umsatz, pm) > 0 AND regr_syy(umsatz, pm) > 0 THEN corr(umsatz, pm) END END AS r, regr_count(umsatz, pm) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'stations_id' AS col_y, CASE WHEN 'tmk' = 'stations_id' THEN CASE WHEN regr_count(stations_id, tmk) >= 2 AND regr_sxx(stations_id, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, tmk) >= 2 AND regr_sxx(stations_id, tmk) > 0 AND regr_syy(stations_id, tmk) > 0 THEN corr(stations_id, tmk) END END AS r, regr_count(stations_id, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'qn_3' AS col_y, CASE WHEN 'tmk' = 'qn_3' THEN CASE WHEN regr_count(qn_3, tmk) >= 2 AND regr_sxx(qn_3, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, tmk) >= 2 AND regr_sxx(qn_3, tmk) > 0 AND regr_syy(qn_3, tmk) > 0 THEN corr(qn_3, tmk) END END AS r, regr_count(qn_3, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'fx' AS col_y, CASE WHEN 'tmk' = 'fx' THEN CASE WHEN regr_count(fx, tmk) >= 2 AND regr_sxx(fx, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, tmk) >= 2 AND regr_sxx(fx, tmk) > 0 AND regr_syy(fx, tmk) > 0 THEN corr(fx, tmk) END END AS r, regr_count(fx, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'fm' AS col_y, CASE WHEN 'tmk' = 'fm' THEN CASE WHEN regr_count(fm, tmk) >= 2 AND regr_sxx(fm, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, tmk) >= 2 AND regr_sxx(fm, tmk) > 0 AND regr_syy(fm, tmk) > 0 THEN corr(fm, tmk) END END AS r, regr_count(fm, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'qn_4' AS col_y, CASE WHEN 'tmk' = 'qn_4' THEN CASE WHEN regr_count(qn_4, tmk) >= 2 AND regr_sxx(qn_4, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, tmk) >= 2 AND regr_sxx(qn_4, tmk) > 0 AND regr_syy(qn_4, tmk) > 0 THEN corr(qn_4, tmk) END END AS r, regr_count(qn_4, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'rsk' AS col_y, CASE WHEN 'tmk' = 'rsk' THEN CASE WHEN regr_count(rsk, tmk) >= 2 AND regr_sxx(rsk, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, tmk) >= 2 AND regr_sxx(rsk, tmk) > 0 AND regr_syy(rsk, tmk) > 0 THEN corr(rsk, tmk) END END AS r, regr_count(rsk, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'rskf' AS col_y, CASE WHEN 'tmk' = 'rskf' THEN CASE WHEN regr_count(rskf, tmk) >= 2 AND regr_sxx(rskf, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, tmk) >= 2 AND regr_sxx(rskf, tmk) > 0 AND regr_syy(rskf, tmk) > 0 THEN corr(rskf, tmk) END END AS r, regr_count(rskf, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'sdk' AS col_y, CASE WHEN 'tmk' = 'sdk' THEN CASE WHEN regr_count(sdk, tmk) >= 2 AND regr_sxx(sdk, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, tmk) >= 2 AND regr_sxx(sdk, tmk) > 0 AND regr_syy(sdk, tmk) > 0 THEN corr(sdk, tmk) END END AS r, regr_count(sdk, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'tmk' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, tmk) >= 2 AND regr_sxx(shk_tag, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, tmk) >= 2 AND regr_sxx(shk_tag, tmk) > 0 AND regr_syy(shk_tag, tmk) > 0 THEN corr(shk_tag, tmk) END END AS r, regr_count(shk_tag, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'nm' AS col_y, CASE WHEN 'tmk' = 'nm' THEN CASE WHEN regr_count(nm, tmk) >= 2 AND regr_sxx(nm, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, tmk) >= 2 AND regr_sxx(nm, tmk) > 0 AND regr_syy(nm, tmk) > 0 THEN corr(nm, tmk) END END AS r, regr_count(nm, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'vpm' AS col_y, CASE WHEN 'tmk' = 'vpm' THEN CASE WHEN regr_count(vpm, tmk) >= 2 AND regr_sxx(vpm, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, tmk) >= 2 AND regr_sxx(vpm, tmk) > 0 AND regr_syy(vpm, tmk) > 0 THEN corr(vpm, tmk) END END AS r, regr_count(vpm, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'pm' AS col_y, CASE WHEN 'tmk' = 'pm' THEN CASE WHEN regr_count(pm, tmk) >= 2 AND regr_sxx(pm, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, tmk) >= 2 AND regr_sxx(pm, tmk) > 0 AND regr_syy(pm, tmk) > 0 THEN corr(pm, tmk) END END AS r, regr_count(pm, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'tmk' AS col_y, CASE WHEN 'tmk' = 'tmk' THEN CASE WHEN regr_count(tmk, tmk) >= 2 AND regr_sxx(tmk, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, tmk) >= 2 AND regr_sxx(tmk, tmk) > 0 AND regr_syy(tmk, tmk) > 0 THEN corr(tmk, tmk) END END AS r, regr_count(tmk, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'upm' AS col_y, CASE WHEN 'tmk' = 'upm' THEN CASE WHEN regr_count(upm, tmk) >= 2 AND regr_sxx(upm, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, tmk) >= 2 AND regr_sxx(upm, tmk) > 0 AND regr_syy(upm, tmk) > 0 THEN corr(upm, tmk) END END AS r, regr_count(upm, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'txk' AS col_y, CASE WHEN 'tmk' = 'txk' THEN CASE WHEN regr_count(txk, tmk) >= 2 AND regr_sxx(txk, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, tmk) >= 2 AND regr_sxx(txk, tmk) > 0 AND regr_syy(txk, tmk) > 0 THEN corr(txk, tmk) END END AS r, regr_count(txk, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'tnk' AS col_y, CASE WHEN 'tmk' = 'tnk' THEN CASE WHEN regr_count(tnk, tmk) >= 2 AND regr_sxx(tnk, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, tmk) >= 2 AND regr_sxx(tnk, tmk) > 0 AND regr_syy(tnk, tmk) > 0 THEN corr(tnk, tmk) END END AS r, regr_count(tnk, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'tgk' AS col_y, CASE WHEN 'tmk' = 'tgk' THEN CASE WHEN regr_count(tgk, tmk) >= 2 AND regr_sxx(tgk, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, tmk) >= 2 AND regr_sxx(tgk, tmk) > 0 AND regr_syy(tgk, tmk) > 0 THEN corr(tgk, tmk) END END AS r, regr_count(tgk, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'tmk' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, tmk) >= 2 AND regr_sxx(geogr_breite, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, tmk) >= 2 AND regr_sxx(geogr_breite, tmk) > 0 AND regr_syy(geogr_breite, tmk) > 0 THEN corr(geogr_breite, tmk) END END AS r, regr_count(geogr_breite, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'tmk' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, tmk) >= 2 AND regr_sxx(geogr_laenge, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, tmk) >= 2 AND regr_sxx(geogr_laenge, tmk) > 0 AND regr_syy(geogr_laenge, tmk) > 0 THEN corr(geogr_laenge, tmk) END END AS r, regr_count(geogr_laenge, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'tmk' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, tmk) >= 2 AND regr_sxx(stationshoehe, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, tmk) >= 2 AND regr_sxx(stationshoehe, tmk) > 0 AND regr_syy(stationshoehe, tmk) > 0 THEN corr(stationshoehe, tmk) END END AS r, regr_count(stationshoehe, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'tmk' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, tmk) >= 2 AND regr_sxx(auspraegung4_code, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, tmk) >= 2 AND regr_sxx(auspraegung4_code, tmk) > 0 AND regr_syy(auspraegung4_code, tmk) > 0 THEN corr(auspraegung4_code, tmk) END END AS r, regr_count(auspraegung4_code, tmk) AS n FROM driver
    UNION ALL SELECT 'tmk' AS col_x, 'umsatz' AS col_y, CASE WHEN 'tmk' = 'umsatz' THEN CASE WHEN regr_count(umsatz, tmk) >= 2 AND regr_sxx(umsatz, tmk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, tmk) >= 2 AND regr_sxx(umsatz, tmk) > 0 AND regr_syy(umsatz, tmk) > 0 THEN corr(umsatz, tmk) END END AS r, regr_count(umsatz, tmk) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'stations_id' AS col_y, CASE WHEN 'upm' = 'stations_id' THEN CASE WHEN regr_count(stations_id, upm) >= 2 AND regr_sxx(stations_id, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, upm) >= 2 AND regr_sxx(stations_id, upm) > 0 AND regr_syy(stations_id, upm) > 0 THEN corr(stations_id, upm) END END AS r, regr_count(stations_id, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'qn_3' AS col_y, CASE WHEN 'upm' = 'qn_3' THEN CASE WHEN regr_count(qn_3, upm) >= 2 AND regr_sxx(qn_3, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, upm) >= 2 AND regr_sxx(qn_3, upm) > 0 AND regr_syy(qn_3, upm) > 0 THEN corr(qn_3, upm) END END AS r, regr_count(qn_3, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'fx' AS col_y, CASE WHEN 'upm' = 'fx' THEN CASE WHEN regr_count(fx, upm) >= 2 AND regr_sxx(fx, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, upm) >= 2 AND regr_sxx(fx, upm) > 0 AND regr_syy(fx, upm) > 0 THEN corr(fx, upm) END END AS r, regr_count(fx, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'fm' AS col_y, CASE WHEN 'upm' = 'fm' THEN CASE WHEN regr_count(fm, upm) >= 2 AND regr_sxx(fm, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, upm) >= 2 AND regr_sxx(fm, upm) > 0 AND regr_syy(fm, upm) > 0 THEN corr(fm, upm) END END AS r, regr_count(fm, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'qn_4' AS col_y, CASE WHEN 'upm' = 'qn_4' THEN CASE WHEN regr_count(qn_4, upm) >= 2 AND regr_sxx(qn_4, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, upm) >= 2 AND regr_sxx(qn_4, upm) > 0 AND regr_syy(qn_4, upm) > 0 THEN corr(qn_4, upm) END END AS r, regr_count(qn_4, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'rsk' AS col_y, CASE WHEN 'upm' = 'rsk' THEN CASE WHEN regr_count(rsk, upm) >= 2 AND regr_sxx(rsk, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, upm) >= 2 AND regr_sxx(rsk, upm) > 0 AND regr_syy(rsk, upm) > 0 THEN corr(rsk, upm) END END AS r, regr_count(rsk, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'rskf' AS col_y, CASE WHEN 'upm' = 'rskf' THEN CASE WHEN regr_count(rskf, upm) >= 2 AND regr_sxx(rskf, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, upm) >= 2 AND regr_sxx(rskf, upm) > 0 AND regr_syy(rskf, upm) > 0 THEN corr(rskf, upm) END END AS r, regr_count(rskf, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'sdk' AS col_y, CASE WHEN 'upm' = 'sdk' THEN CASE WHEN regr_count(sdk, upm) >= 2 AND regr_sxx(sdk, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, upm) >= 2 AND regr_sxx(sdk, upm) > 0 AND regr_syy(sdk, upm) > 0 THEN corr(sdk, upm) END END AS r, regr_count(sdk, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'upm' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, upm) >= 2 AND regr_sxx(shk_tag, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, upm) >= 2 AND regr_sxx(shk_tag, upm) > 0 AND regr_syy(shk_tag, upm) > 0 THEN corr(shk_tag, upm) END END AS r, regr_count(shk_tag, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'nm' AS col_y, CASE WHEN 'upm' = 'nm' THEN CASE WHEN regr_count(nm, upm) >= 2 AND regr_sxx(nm, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, upm) >= 2 AND regr_sxx(nm, upm) > 0 AND regr_syy(nm, upm) > 0 THEN corr(nm, upm) END END AS r, regr_count(nm, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'vpm' AS col_y, CASE WHEN 'upm' = 'vpm' THEN CASE WHEN regr_count(vpm, upm) >= 2 AND regr_sxx(vpm, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, upm) >= 2 AND regr_sxx(vpm, upm) > 0 AND regr_syy(vpm, upm) > 0 THEN corr(vpm, upm) END END AS r, regr_count(vpm, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'pm' AS col_y, CASE WHEN 'upm' = 'pm' THEN CASE WHEN regr_count(pm, upm) >= 2 AND regr_sxx(pm, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, upm) >= 2 AND regr_sxx(pm, upm) > 0 AND regr_syy(pm, upm) > 0 THEN corr(pm, upm) END END AS r, regr_count(pm, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'tmk' AS col_y, CASE WHEN 'upm' = 'tmk' THEN CASE WHEN regr_count(tmk, upm) >= 2 AND regr_sxx(tmk, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, upm) >= 2 AND regr_sxx(tmk, upm) > 0 AND regr_syy(tmk, upm) > 0 THEN corr(tmk, upm) END END AS r, regr_count(tmk, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'upm' AS col_y, CASE WHEN 'upm' = 'upm' THEN CASE WHEN regr_count(upm, upm) >= 2 AND regr_sxx(upm, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, upm) >= 2 AND regr_sxx(upm, upm) > 0 AND regr_syy(upm, upm) > 0 THEN corr(upm, upm) END END AS r, regr_count(upm, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'txk' AS col_y, CASE WHEN 'upm' = 'txk' THEN CASE WHEN regr_count(txk, upm) >= 2 AND regr_sxx(txk, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, upm) >= 2 AND regr_sxx(txk, upm) > 0 AND regr_syy(txk, upm) > 0 THEN corr(txk, upm) END END AS r, regr_count(txk, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'tnk' AS col_y, CASE WHEN 'upm' = 'tnk' THEN CASE WHEN regr_count(tnk, upm) >= 2 AND regr_sxx(tnk, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, upm) >= 2 AND regr_sxx(tnk, upm) > 0 AND regr_syy(tnk, upm) > 0 THEN corr(tnk, upm) END END AS r, regr_count(tnk, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'tgk' AS col_y, CASE WHEN 'upm' = 'tgk' THEN CASE WHEN regr_count(tgk, upm) >= 2 AND regr_sxx(tgk, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, upm) >= 2 AND regr_sxx(tgk, upm) > 0 AND regr_syy(tgk, upm) > 0 THEN corr(tgk, upm) END END AS r, regr_count(tgk, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'upm' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, upm) >= 2 AND regr_sxx(geogr_breite, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, upm) >= 2 AND regr_sxx(geogr_breite, upm) > 0 AND regr_syy(geogr_breite, upm) > 0 THEN corr(geogr_breite, upm) END END AS r, regr_count(geogr_breite, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'upm' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, upm) >= 2 AND regr_sxx(geogr_laenge, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, upm) >= 2 AND regr_sxx(geogr_laenge, upm) > 0 AND regr_syy(geogr_laenge, upm) > 0 THEN corr(geogr_laenge, upm) END END AS r, regr_count(geogr_laenge, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'upm' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, upm) >= 2 AND regr_sxx(stationshoehe, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, upm) >= 2 AND regr_sxx(stationshoehe, upm) > 0 AND regr_syy(stationshoehe, upm) > 0 THEN corr(stationshoehe, upm) END END AS r, regr_count(stationshoehe, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'upm' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, upm) >= 2 AND regr_sxx(auspraegung4_code, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, upm) >= 2 AND regr_sxx(auspraegung4_code, upm) > 0 AND regr_syy(auspraegung4_code, upm) > 0 THEN corr(auspraegung4_code, upm) END END AS r, regr_count(auspraegung4_code, upm) AS n FROM driver
    UNION ALL SELECT 'upm' AS col_x, 'umsatz' AS col_y, CASE WHEN 'upm' = 'umsatz' THEN CASE WHEN regr_count(umsatz, upm) >= 2 AND regr_sxx(umsatz, upm) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, upm) >= 2 AND regr_sxx(umsatz, upm) > 0 AND regr_syy(umsatz, upm) > 0 THEN corr(umsatz, upm) END END AS r, regr_count(umsatz, upm) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'stations_id' AS col_y, CASE WHEN 'txk' = 'stations_id' THEN CASE WHEN regr_count(stations_id, txk) >= 2 AND regr_sxx(stations_id, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, txk) >= 2 AND regr_sxx(stations_id, txk) > 0 AND regr_syy(stations_id, txk) > 0 THEN corr(stations_id, txk) END END AS r, regr_count(stations_id, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'qn_3' AS col_y, CASE WHEN 'txk' = 'qn_3' THEN CASE WHEN regr_count(qn_3, txk) >= 2 AND regr_sxx(qn_3, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, txk) >= 2 AND regr_sxx(qn_3, txk) > 0 AND regr_syy(qn_3, txk) > 0 THEN corr(qn_3, txk) END END AS r, regr_count(qn_3, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'fx' AS col_y, CASE WHEN 'txk' = 'fx' THEN CASE WHEN regr_count(fx, txk) >= 2 AND regr_sxx(fx, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, txk) >= 2 AND regr_sxx(fx, txk) > 0 AND regr_syy(fx, txk) > 0 THEN corr(fx, txk) END END AS r, regr_count(fx, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'fm' AS col_y, CASE WHEN 'txk' = 'fm' THEN CASE WHEN regr_count(fm, txk) >= 2 AND regr_sxx(fm, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, txk) >= 2 AND regr_sxx(fm, txk) > 0 AND regr_syy(fm, txk) > 0 THEN corr(fm, txk) END END AS r, regr_count(fm, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'qn_4' AS col_y, CASE WHEN 'txk' = 'qn_4' THEN CASE WHEN regr_count(qn_4, txk) >= 2 AND regr_sxx(qn_4, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, txk) >= 2 AND regr_sxx(qn_4, txk) > 0 AND regr_syy(qn_4, txk) > 0 THEN corr(qn_4, txk) END END AS r, regr_count(qn_4, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'rsk' AS col_y, CASE WHEN 'txk' = 'rsk' THEN CASE WHEN regr_count(rsk, txk) >= 2 AND regr_sxx(rsk, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, txk) >= 2 AND regr_sxx(rsk, txk) > 0 AND regr_syy(rsk, txk) > 0 THEN corr(rsk, txk) END END AS r, regr_count(rsk, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'rskf' AS col_y, CASE WHEN 'txk' = 'rskf' THEN CASE WHEN regr_count(rskf, txk) >= 2 AND regr_sxx(rskf, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, txk) >= 2 AND regr_sxx(rskf, txk) > 0 AND regr_syy(rskf, txk) > 0 THEN corr(rskf, txk) END END AS r, regr_count(rskf, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'sdk' AS col_y, CASE WHEN 'txk' = 'sdk' THEN CASE WHEN regr_count(sdk, txk) >= 2 AND regr_sxx(sdk, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, txk) >= 2 AND regr_sxx(sdk, txk) > 0 AND regr_syy(sdk, txk) > 0 THEN corr(sdk, txk) END END AS r, regr_count(sdk, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'txk' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, txk) >= 2 AND regr_sxx(shk_tag, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, txk) >= 2 AND regr_sxx(shk_tag, txk) > 0 AND regr_syy(shk_tag, txk) > 0 THEN corr(shk_tag, txk) END END AS r, regr_count(shk_tag, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'nm' AS col_y, CASE WHEN 'txk' = 'nm' THEN CASE WHEN regr_count(nm, txk) >= 2 AND regr_sxx(nm, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, txk) >= 2 AND regr_sxx(nm, txk) > 0 AND regr_syy(nm, txk) > 0 THEN corr(nm, txk) END END AS r, regr_count(nm, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'vpm' AS col_y, CASE WHEN 'txk' = 'vpm' THEN CASE WHEN regr_count(vpm, txk) >= 2 AND regr_sxx(vpm, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, txk) >= 2 AND regr_sxx(vpm, txk) > 0 AND regr_syy(vpm, txk) > 0 THEN corr(vpm, txk) END END AS r, regr_count(vpm, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'pm' AS col_y, CASE WHEN 'txk' = 'pm' THEN CASE WHEN regr_count(pm, txk) >= 2 AND regr_sxx(pm, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, txk) >= 2 AND regr_sxx(pm, txk) > 0 AND regr_syy(pm, txk) > 0 THEN corr(pm, txk) END END AS r, regr_count(pm, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'tmk' AS col_y, CASE WHEN 'txk' = 'tmk' THEN CASE WHEN regr_count(tmk, txk) >= 2 AND regr_sxx(tmk, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, txk) >= 2 AND regr_sxx(tmk, txk) > 0 AND regr_syy(tmk, txk) > 0 THEN corr(tmk, txk) END END AS r, regr_count(tmk, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'upm' AS col_y, CASE WHEN 'txk' = 'upm' THEN CASE WHEN regr_count(upm, txk) >= 2 AND regr_sxx(upm, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, txk) >= 2 AND regr_sxx(upm, txk) > 0 AND regr_syy(upm, txk) > 0 THEN corr(upm, txk) END END AS r, regr_count(upm, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'txk' AS col_y, CASE WHEN 'txk' = 'txk' THEN CASE WHEN regr_count(txk, txk) >= 2 AND regr_sxx(txk, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, txk) >= 2 AND regr_sxx(txk, txk) > 0 AND regr_syy(txk, txk) > 0 THEN corr(txk, txk) END END AS r, regr_count(txk, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'tnk' AS col_y, CASE WHEN 'txk' = 'tnk' THEN CASE WHEN regr_count(tnk, txk) >= 2 AND regr_sxx(tnk, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, txk) >= 2 AND regr_sxx(tnk, txk) > 0 AND regr_syy(tnk, txk) > 0 THEN corr(tnk, txk) END END AS r, regr_count(tnk, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'tgk' AS col_y, CASE WHEN 'txk' = 'tgk' THEN CASE WHEN regr_count(tgk, txk) >= 2 AND regr_sxx(tgk, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, txk) >= 2 AND regr_sxx(tgk, txk) > 0 AND regr_syy(tgk, txk) > 0 THEN corr(tgk, txk) END END AS r, regr_count(tgk, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'txk' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, txk) >= 2 AND regr_sxx(geogr_breite, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, txk) >= 2 AND regr_sxx(geogr_breite, txk) > 0 AND regr_syy(geogr_breite, txk) > 0 THEN corr(geogr_breite, txk) END END AS r, regr_count(geogr_breite, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'txk' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, txk) >= 2 AND regr_sxx(geogr_laenge, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, txk) >= 2 AND regr_sxx(geogr_laenge, txk) > 0 AND regr_syy(geogr_laenge, txk) > 0 THEN corr(geogr_laenge, txk) END END AS r, regr_count(geogr_laenge, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'txk' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, txk) >= 2 AND regr_sxx(stationshoehe, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, txk) >= 2 AND regr_sxx(stationshoehe, txk) > 0 AND regr_syy(stationshoehe, txk) > 0 THEN corr(stationshoehe, txk) END END AS r, regr_count(stationshoehe, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'txk' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, txk) >= 2 AND regr_sxx(auspraegung4_code, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, txk) >= 2 AND regr_sxx(auspraegung4_code, txk) > 0 AND regr_syy(auspraegung4_code, txk) > 0 THEN corr(auspraegung4_code, txk) END END AS r, regr_count(auspraegung4_code, txk) AS n FROM driver
    UNION ALL SELECT 'txk' AS col_x, 'umsatz' AS col_y, CASE WHEN 'txk' = 'umsatz' THEN CASE WHEN regr_count(umsatz, txk) >= 2 AND regr_sxx(umsatz, txk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, txk) >= 2 AND regr_sxx(umsatz, txk) > 0 AND regr_syy(umsatz, txk) > 0 THEN corr(umsatz, txk) END END AS r, regr_count(umsatz, txk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'stations_id' AS col_y, CASE WHEN 'tnk' = 'stations_id' THEN CASE WHEN regr_count(stations_id, tnk) >= 2 AND regr_sxx(stations_id, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, tnk) >= 2 AND regr_sxx(stations_id, tnk) > 0 AND regr_syy(stations_id, tnk) > 0 THEN corr(stations_id, tnk) END END AS r, regr_count(stations_id, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'qn_3' AS col_y, CASE WHEN 'tnk' = 'qn_3' THEN CASE WHEN regr_count(qn_3, tnk) >= 2 AND regr_sxx(qn_3, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, tnk) >= 2 AND regr_sxx(qn_3, tnk) > 0 AND regr_syy(qn_3, tnk) > 0 THEN corr(qn_3, tnk) END END AS r, regr_count(qn_3, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'fx' AS col_y, CASE WHEN 'tnk' = 'fx' THEN CASE WHEN regr_count(fx, tnk) >= 2 AND regr_sxx(fx, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, tnk) >= 2 AND regr_sxx(fx, tnk) > 0 AND regr_syy(fx, tnk) > 0 THEN corr(fx, tnk) END END AS r, regr_count(fx, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'fm' AS col_y, CASE WHEN 'tnk' = 'fm' THEN CASE WHEN regr_count(fm, tnk) >= 2 AND regr_sxx(fm, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, tnk) >= 2 AND regr_sxx(fm, tnk) > 0 AND regr_syy(fm, tnk) > 0 THEN corr(fm, tnk) END END AS r, regr_count(fm, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'qn_4' AS col_y, CASE WHEN 'tnk' = 'qn_4' THEN CASE WHEN regr_count(qn_4, tnk) >= 2 AND regr_sxx(qn_4, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, tnk) >= 2 AND regr_sxx(qn_4, tnk) > 0 AND regr_syy(qn_4, tnk) > 0 THEN corr(qn_4, tnk) END END AS r, regr_count(qn_4, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'rsk' AS col_y, CASE WHEN 'tnk' = 'rsk' THEN CASE WHEN regr_count(rsk, tnk) >= 2 AND regr_sxx(rsk, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, tnk) >= 2 AND regr_sxx(rsk, tnk) > 0 AND regr_syy(rsk, tnk) > 0 THEN corr(rsk, tnk) END END AS r, regr_count(rsk, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'rskf' AS col_y, CASE WHEN 'tnk' = 'rskf' THEN CASE WHEN regr_count(rskf, tnk) >= 2 AND regr_sxx(rskf, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, tnk) >= 2 AND regr_sxx(rskf, tnk) > 0 AND regr_syy(rskf, tnk) > 0 THEN corr(rskf, tnk) END END AS r, regr_count(rskf, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'sdk' AS col_y, CASE WHEN 'tnk' = 'sdk' THEN CASE WHEN regr_count(sdk, tnk) >= 2 AND regr_sxx(sdk, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, tnk) >= 2 AND regr_sxx(sdk, tnk) > 0 AND regr_syy(sdk, tnk) > 0 THEN corr(sdk, tnk) END END AS r, regr_count(sdk, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'tnk' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, tnk) >= 2 AND regr_sxx(shk_tag, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, tnk) >= 2 AND regr_sxx(shk_tag, tnk) > 0 AND regr_syy(shk_tag, tnk) > 0 THEN corr(shk_tag, tnk) END END AS r, regr_count(shk_tag, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'nm' AS col_y, CASE WHEN 'tnk' = 'nm' THEN CASE WHEN regr_count(nm, tnk) >= 2 AND regr_sxx(nm, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, tnk) >= 2 AND regr_sxx(nm, tnk) > 0 AND regr_syy(nm, tnk) > 0 THEN corr(nm, tnk) END END AS r, regr_count(nm, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'vpm' AS col_y, CASE WHEN 'tnk' = 'vpm' THEN CASE WHEN regr_count(vpm, tnk) >= 2 AND regr_sxx(vpm, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, tnk) >= 2 AND regr_sxx(vpm, tnk) > 0 AND regr_syy(vpm, tnk) > 0 THEN corr(vpm, tnk) END END AS r, regr_count(vpm, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'pm' AS col_y, CASE WHEN 'tnk' = 'pm' THEN CASE WHEN regr_count(pm, tnk) >= 2 AND regr_sxx(pm, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, tnk) >= 2 AND regr_sxx(pm, tnk) > 0 AND regr_syy(pm, tnk) > 0 THEN corr(pm, tnk) END END AS r, regr_count(pm, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'tmk' AS col_y, CASE WHEN 'tnk' = 'tmk' THEN CASE WHEN regr_count(tmk, tnk) >= 2 AND regr_sxx(tmk, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, tnk) >= 2 AND regr_sxx(tmk, tnk) > 0 AND regr_syy(tmk, tnk) > 0 THEN corr(tmk, tnk) END END AS r, regr_count(tmk, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'upm' AS col_y, CASE WHEN 'tnk' = 'upm' THEN CASE WHEN regr_count(upm, tnk) >= 2 AND regr_sxx(upm, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, tnk) >= 2 AND regr_sxx(upm, tnk) > 0 AND regr_syy(upm, tnk) > 0 THEN corr(upm, tnk) END END AS r, regr_count(upm, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'txk' AS col_y, CASE WHEN 'tnk' = 'txk' THEN CASE WHEN regr_count(txk, tnk) >= 2 AND regr_sxx(txk, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, tnk) >= 2 AND regr_sxx(txk, tnk) > 0 AND regr_syy(txk, tnk) > 0 THEN corr(txk, tnk) END END AS r, regr_count(txk, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'tnk' AS col_y, CASE WHEN 'tnk' = 'tnk' THEN CASE WHEN regr_count(tnk, tnk) >= 2 AND regr_sxx(tnk, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, tnk) >= 2 AND regr_sxx(tnk, tnk) > 0 AND regr_syy(tnk, tnk) > 0 THEN corr(tnk, tnk) END END AS r, regr_count(tnk, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'tgk' AS col_y, CASE WHEN 'tnk' = 'tgk' THEN CASE WHEN regr_count(tgk, tnk) >= 2 AND regr_sxx(tgk, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, tnk) >= 2 AND regr_sxx(tgk, tnk) > 0 AND regr_syy(tgk, tnk) > 0 THEN corr(tgk, tnk) END END AS r, regr_count(tgk, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'tnk' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, tnk) >= 2 AND regr_sxx(geogr_breite, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, tnk) >= 2 AND regr_sxx(geogr_breite, tnk) > 0 AND regr_syy(geogr_breite, tnk) > 0 THEN corr(geogr_breite, tnk) END END AS r, regr_count(geogr_breite, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'tnk' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, tnk) >= 2 AND regr_sxx(geogr_laenge, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, tnk) >= 2 AND regr_sxx(geogr_laenge, tnk) > 0 AND regr_syy(geogr_laenge, tnk) > 0 THEN corr(geogr_laenge, tnk) END END AS r, regr_count(geogr_laenge, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'tnk' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, tnk) >= 2 AND regr_sxx(stationshoehe, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, tnk) >= 2 AND regr_sxx(stationshoehe, tnk) > 0 AND regr_syy(stationshoehe, tnk) > 0 THEN corr(stationshoehe, tnk) END END AS r, regr_count(stationshoehe, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'tnk' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, tnk) >= 2 AND regr_sxx(auspraegung4_code, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, tnk) >= 2 AND regr_sxx(auspraegung4_code, tnk) > 0 AND regr_syy(auspraegung4_code, tnk) > 0 THEN corr(auspraegung4_code, tnk) END END AS r, regr_count(auspraegung4_code, tnk) AS n FROM driver
    UNION ALL SELECT 'tnk' AS col_x, 'umsatz' AS col_y, CASE WHEN 'tnk' = 'umsatz' THEN CASE WHEN regr_count(umsatz, tnk) >= 2 AND regr_sxx(umsatz, tnk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, tnk) >= 2 AND regr_sxx(umsatz, tnk) > 0 AND regr_syy(umsatz, tnk) > 0 THEN corr(umsatz, tnk) END END AS r, regr_count(umsatz, tnk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'stations_id' AS col_y, CASE WHEN 'tgk' = 'stations_id' THEN CASE WHEN regr_count(stations_id, tgk) >= 2 AND regr_sxx(stations_id, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, tgk) >= 2 AND regr_sxx(stations_id, tgk) > 0 AND regr_syy(stations_id, tgk) > 0 THEN corr(stations_id, tgk) END END AS r, regr_count(stations_id, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'qn_3' AS col_y, CASE WHEN 'tgk' = 'qn_3' THEN CASE WHEN regr_count(qn_3, tgk) >= 2 AND regr_sxx(qn_3, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, tgk) >= 2 AND regr_sxx(qn_3, tgk) > 0 AND regr_syy(qn_3, tgk) > 0 THEN corr(qn_3, tgk) END END AS r, regr_count(qn_3, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'fx' AS col_y, CASE WHEN 'tgk' = 'fx' THEN CASE WHEN regr_count(fx, tgk) >= 2 AND regr_sxx(fx, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, tgk) >= 2 AND regr_sxx(fx, tgk) > 0 AND regr_syy(fx, tgk) > 0 THEN corr(fx, tgk) END END AS r, regr_count(fx, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'fm' AS col_y, CASE WHEN 'tgk' = 'fm' THEN CASE WHEN regr_count(fm, tgk) >= 2 AND regr_sxx(fm, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, tgk) >= 2 AND regr_sxx(fm, tgk) > 0 AND regr_syy(fm, tgk) > 0 THEN corr(fm, tgk) END END AS r, regr_count(fm, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'qn_4' AS col_y, CASE WHEN 'tgk' = 'qn_4' THEN CASE WHEN regr_count(qn_4, tgk) >= 2 AND regr_sxx(qn_4, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, tgk) >= 2 AND regr_sxx(qn_4, tgk) > 0 AND regr_syy(qn_4, tgk) > 0 THEN corr(qn_4, tgk) END END AS r, regr_count(qn_4, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'rsk' AS col_y, CASE WHEN 'tgk' = 'rsk' THEN CASE WHEN regr_count(rsk, tgk) >= 2 AND regr_sxx(rsk, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, tgk) >= 2 AND regr_sxx(rsk, tgk) > 0 AND regr_syy(rsk, tgk) > 0 THEN corr(rsk, tgk) END END AS r, regr_count(rsk, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'rskf' AS col_y, CASE WHEN 'tgk' = 'rskf' THEN CASE WHEN regr_count(rskf, tgk) >= 2 AND regr_sxx(rskf, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, tgk) >= 2 AND regr_sxx(rskf, tgk) > 0 AND regr_syy(rskf, tgk) > 0 THEN corr(rskf, tgk) END END AS r, regr_count(rskf, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'sdk' AS col_y, CASE WHEN 'tgk' = 'sdk' THEN CASE WHEN regr_count(sdk, tgk) >= 2 AND regr_sxx(sdk, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, tgk) >= 2 AND regr_sxx(sdk, tgk) > 0 AND regr_syy(sdk, tgk) > 0 THEN corr(sdk, tgk) END END AS r, regr_count(sdk, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'tgk' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, tgk) >= 2 AND regr_sxx(shk_tag, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, tgk) >= 2 AND regr_sxx(shk_tag, tgk) > 0 AND regr_syy(shk_tag, tgk) > 0 THEN corr(shk_tag, tgk) END END AS r, regr_count(shk_tag, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'nm' AS col_y, CASE WHEN 'tgk' = 'nm' THEN CASE WHEN regr_count(nm, tgk) >= 2 AND regr_sxx(nm, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, tgk) >= 2 AND regr_sxx(nm, tgk) > 0 AND regr_syy(nm, tgk) > 0 THEN corr(nm, tgk) END END AS r, regr_count(nm, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'vpm' AS col_y, CASE WHEN 'tgk' = 'vpm' THEN CASE WHEN regr_count(vpm, tgk) >= 2 AND regr_sxx(vpm, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, tgk) >= 2 AND regr_sxx(vpm, tgk) > 0 AND regr_syy(vpm, tgk) > 0 THEN corr(vpm, tgk) END END AS r, regr_count(vpm, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'pm' AS col_y, CASE WHEN 'tgk' = 'pm' THEN CASE WHEN regr_count(pm, tgk) >= 2 AND regr_sxx(pm, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, tgk) >= 2 AND regr_sxx(pm, tgk) > 0 AND regr_syy(pm, tgk) > 0 THEN corr(pm, tgk) END END AS r, regr_count(pm, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'tmk' AS col_y, CASE WHEN 'tgk' = 'tmk' THEN CASE WHEN regr_count(tmk, tgk) >= 2 AND regr_sxx(tmk, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, tgk) >= 2 AND regr_sxx(tmk, tgk) > 0 AND regr_syy(tmk, tgk) > 0 THEN corr(tmk, tgk) END END AS r, regr_count(tmk, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'upm' AS col_y, CASE WHEN 'tgk' = 'upm' THEN CASE WHEN regr_count(upm, tgk) >= 2 AND regr_sxx(upm, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, tgk) >= 2 AND regr_sxx(upm, tgk) > 0 AND regr_syy(upm, tgk) > 0 THEN corr(upm, tgk) END END AS r, regr_count(upm, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'txk' AS col_y, CASE WHEN 'tgk' = 'txk' THEN CASE WHEN regr_count(txk, tgk) >= 2 AND regr_sxx(txk, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, tgk) >= 2 AND regr_sxx(txk, tgk) > 0 AND regr_syy(txk, tgk) > 0 THEN corr(txk, tgk) END END AS r, regr_count(txk, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'tnk' AS col_y, CASE WHEN 'tgk' = 'tnk' THEN CASE WHEN regr_count(tnk, tgk) >= 2 AND regr_sxx(tnk, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, tgk) >= 2 AND regr_sxx(tnk, tgk) > 0 AND regr_syy(tnk, tgk) > 0 THEN corr(tnk, tgk) END END AS r, regr_count(tnk, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'tgk' AS col_y, CASE WHEN 'tgk' = 'tgk' THEN CASE WHEN regr_count(tgk, tgk) >= 2 AND regr_sxx(tgk, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, tgk) >= 2 AND regr_sxx(tgk, tgk) > 0 AND regr_syy(tgk, tgk) > 0 THEN corr(tgk, tgk) END END AS r, regr_count(tgk, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'tgk' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, tgk) >= 2 AND regr_sxx(geogr_breite, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, tgk) >= 2 AND regr_sxx(geogr_breite, tgk) > 0 AND regr_syy(geogr_breite, tgk) > 0 THEN corr(geogr_breite, tgk) END END AS r, regr_count(geogr_breite, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'tgk' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, tgk) >= 2 AND regr_sxx(geogr_laenge, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, tgk) >= 2 AND regr_sxx(geogr_laenge, tgk) > 0 AND regr_syy(geogr_laenge, tgk) > 0 THEN corr(geogr_laenge, tgk) END END AS r, regr_count(geogr_laenge, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'tgk' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, tgk) >= 2 AND regr_sxx(stationshoehe, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, tgk) >= 2 AND regr_sxx(stationshoehe, tgk) > 0 AND regr_syy(stationshoehe, tgk) > 0 THEN corr(stationshoehe, tgk) END END AS r, regr_count(stationshoehe, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'tgk' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, tgk) >= 2 AND regr_sxx(auspraegung4_code, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, tgk) >= 2 AND regr_sxx(auspraegung4_code, tgk) > 0 AND regr_syy(auspraegung4_code, tgk) > 0 THEN corr(auspraegung4_code, tgk) END END AS r, regr_count(auspraegung4_code, tgk) AS n FROM driver
    UNION ALL SELECT 'tgk' AS col_x, 'umsatz' AS col_y, CASE WHEN 'tgk' = 'umsatz' THEN CASE WHEN regr_count(umsatz, tgk) >= 2 AND regr_sxx(umsatz, tgk) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, tgk) >= 2 AND regr_sxx(umsatz, tgk) > 0 AND regr_syy(umsatz, tgk) > 0 THEN corr(umsatz, tgk) END END AS r, regr_count(umsatz, tgk) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'stations_id' AS col_y, CASE WHEN 'geogr_breite' = 'stations_id' THEN CASE WHEN regr_count(stations_id, geogr_breite) >= 2 AND regr_sxx(stations_id, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, geogr_breite) >= 2 AND regr_sxx(stations_id, geogr_breite) > 0 AND regr_syy(stations_id, geogr_breite) > 0 THEN corr(stations_id, geogr_breite) END END AS r, regr_count(stations_id, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'qn_3' AS col_y, CASE WHEN 'geogr_breite' = 'qn_3' THEN CASE WHEN regr_count(qn_3, geogr_breite) >= 2 AND regr_sxx(qn_3, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, geogr_breite) >= 2 AND regr_sxx(qn_3, geogr_breite) > 0 AND regr_syy(qn_3, geogr_breite) > 0 THEN corr(qn_3, geogr_breite) END END AS r, regr_count(qn_3, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'fx' AS col_y, CASE WHEN 'geogr_breite' = 'fx' THEN CASE WHEN regr_count(fx, geogr_breite) >= 2 AND regr_sxx(fx, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, geogr_breite) >= 2 AND regr_sxx(fx, geogr_breite) > 0 AND regr_syy(fx, geogr_breite) > 0 THEN corr(fx, geogr_breite) END END AS r, regr_count(fx, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'fm' AS col_y, CASE WHEN 'geogr_breite' = 'fm' THEN CASE WHEN regr_count(fm, geogr_breite) >= 2 AND regr_sxx(fm, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, geogr_breite) >= 2 AND regr_sxx(fm, geogr_breite) > 0 AND regr_syy(fm, geogr_breite) > 0 THEN corr(fm, geogr_breite) END END AS r, regr_count(fm, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'qn_4' AS col_y, CASE WHEN 'geogr_breite' = 'qn_4' THEN CASE WHEN regr_count(qn_4, geogr_breite) >= 2 AND regr_sxx(qn_4, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, geogr_breite) >= 2 AND regr_sxx(qn_4, geogr_breite) > 0 AND regr_syy(qn_4, geogr_breite) > 0 THEN corr(qn_4, geogr_breite) END END AS r, regr_count(qn_4, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'rsk' AS col_y, CASE WHEN 'geogr_breite' = 'rsk' THEN CASE WHEN regr_count(rsk, geogr_breite) >= 2 AND regr_sxx(rsk, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, geogr_breite) >= 2 AND regr_sxx(rsk, geogr_breite) > 0 AND regr_syy(rsk, geogr_breite) > 0 THEN corr(rsk, geogr_breite) END END AS r, regr_count(rsk, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'rskf' AS col_y, CASE WHEN 'geogr_breite' = 'rskf' THEN CASE WHEN regr_count(rskf, geogr_breite) >= 2 AND regr_sxx(rskf, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, geogr_breite) >= 2 AND regr_sxx(rskf, geogr_breite) > 0 AND regr_syy(rskf, geogr_breite) > 0 THEN corr(rskf, geogr_breite) END END AS r, regr_count(rskf, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'sdk' AS col_y, CASE WHEN 'geogr_breite' = 'sdk' THEN CASE WHEN regr_count(sdk, geogr_breite) >= 2 AND regr_sxx(sdk, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, geogr_breite) >= 2 AND regr_sxx(sdk, geogr_breite) > 0 AND regr_syy(sdk, geogr_breite) > 0 THEN corr(sdk, geogr_breite) END END AS r, regr_count(sdk, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'geogr_breite' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, geogr_breite) >= 2 AND regr_sxx(shk_tag, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, geogr_breite) >= 2 AND regr_sxx(shk_tag, geogr_breite) > 0 AND regr_syy(shk_tag, geogr_breite) > 0 THEN corr(shk_tag, geogr_breite) END END AS r, regr_count(shk_tag, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'nm' AS col_y, CASE WHEN 'geogr_breite' = 'nm' THEN CASE WHEN regr_count(nm, geogr_breite) >= 2 AND regr_sxx(nm, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, geogr_breite) >= 2 AND regr_sxx(nm, geogr_breite) > 0 AND regr_syy(nm, geogr_breite) > 0 THEN corr(nm, geogr_breite) END END AS r, regr_count(nm, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'vpm' AS col_y, CASE WHEN 'geogr_breite' = 'vpm' THEN CASE WHEN regr_count(vpm, geogr_breite) >= 2 AND regr_sxx(vpm, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, geogr_breite) >= 2 AND regr_sxx(vpm, geogr_breite) > 0 AND regr_syy(vpm, geogr_breite) > 0 THEN corr(vpm, geogr_breite) END END AS r, regr_count(vpm, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'pm' AS col_y, CASE WHEN 'geogr_breite' = 'pm' THEN CASE WHEN regr_count(pm, geogr_breite) >= 2 AND regr_sxx(pm, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, geogr_breite) >= 2 AND regr_sxx(pm, geogr_breite) > 0 AND regr_syy(pm, geogr_breite) > 0 THEN corr(pm, geogr_breite) END END AS r, regr_count(pm, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'tmk' AS col_y, CASE WHEN 'geogr_breite' = 'tmk' THEN CASE WHEN regr_count(tmk, geogr_breite) >= 2 AND regr_sxx(tmk, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, geogr_breite) >= 2 AND regr_sxx(tmk, geogr_breite) > 0 AND regr_syy(tmk, geogr_breite) > 0 THEN corr(tmk, geogr_breite) END END AS r, regr_count(tmk, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'upm' AS col_y, CASE WHEN 'geogr_breite' = 'upm' THEN CASE WHEN regr_count(upm, geogr_breite) >= 2 AND regr_sxx(upm, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, geogr_breite) >= 2 AND regr_sxx(upm, geogr_breite) > 0 AND regr_syy(upm, geogr_breite) > 0 THEN corr(upm, geogr_breite) END END AS r, regr_count(upm, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'txk' AS col_y, CASE WHEN 'geogr_breite' = 'txk' THEN CASE WHEN regr_count(txk, geogr_breite) >= 2 AND regr_sxx(txk, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, geogr_breite) >= 2 AND regr_sxx(txk, geogr_breite) > 0 AND regr_syy(txk, geogr_breite) > 0 THEN corr(txk, geogr_breite) END END AS r, regr_count(txk, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'tnk' AS col_y, CASE WHEN 'geogr_breite' = 'tnk' THEN CASE WHEN regr_count(tnk, geogr_breite) >= 2 AND regr_sxx(tnk, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, geogr_breite) >= 2 AND regr_sxx(tnk, geogr_breite) > 0 AND regr_syy(tnk, geogr_breite) > 0 THEN corr(tnk, geogr_breite) END END AS r, regr_count(tnk, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'tgk' AS col_y, CASE WHEN 'geogr_breite' = 'tgk' THEN CASE WHEN regr_count(tgk, geogr_breite) >= 2 AND regr_sxx(tgk, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, geogr_breite) >= 2 AND regr_sxx(tgk, geogr_breite) > 0 AND regr_syy(tgk, geogr_breite) > 0 THEN corr(tgk, geogr_breite) END END AS r, regr_count(tgk, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'geogr_breite' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, geogr_breite) >= 2 AND regr_sxx(geogr_breite, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, geogr_breite) >= 2 AND regr_sxx(geogr_breite, geogr_breite) > 0 AND regr_syy(geogr_breite, geogr_breite) > 0 THEN corr(geogr_breite, geogr_breite) END END AS r, regr_count(geogr_breite, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'geogr_breite' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, geogr_breite) >= 2 AND regr_sxx(geogr_laenge, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, geogr_breite) >= 2 AND regr_sxx(geogr_laenge, geogr_breite) > 0 AND regr_syy(geogr_laenge, geogr_breite) > 0 THEN corr(geogr_laenge, geogr_breite) END END AS r, regr_count(geogr_laenge, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'geogr_breite' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, geogr_breite) >= 2 AND regr_sxx(stationshoehe, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, geogr_breite) >= 2 AND regr_sxx(stationshoehe, geogr_breite) > 0 AND regr_syy(stationshoehe, geogr_breite) > 0 THEN corr(stationshoehe, geogr_breite) END END AS r, regr_count(stationshoehe, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'geogr_breite' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, geogr_breite) >= 2 AND regr_sxx(auspraegung4_code, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, geogr_breite) >= 2 AND regr_sxx(auspraegung4_code, geogr_breite) > 0 AND regr_syy(auspraegung4_code, geogr_breite) > 0 THEN corr(auspraegung4_code, geogr_breite) END END AS r, regr_count(auspraegung4_code, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_breite' AS col_x, 'umsatz' AS col_y, CASE WHEN 'geogr_breite' = 'umsatz' THEN CASE WHEN regr_count(umsatz, geogr_breite) >= 2 AND regr_sxx(umsatz, geogr_breite) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, geogr_breite) >= 2 AND regr_sxx(umsatz, geogr_breite) > 0 AND regr_syy(umsatz, geogr_breite) > 0 THEN corr(umsatz, geogr_breite) END END AS r, regr_count(umsatz, geogr_breite) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'stations_id' AS col_y, CASE WHEN 'geogr_laenge' = 'stations_id' THEN CASE WHEN regr_count(stations_id, geogr_laenge) >= 2 AND regr_sxx(stations_id, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, geogr_laenge) >= 2 AND regr_sxx(stations_id, geogr_laenge) > 0 AND regr_syy(stations_id, geogr_laenge) > 0 THEN corr(stations_id, geogr_laenge) END END AS r, regr_count(stations_id, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'qn_3' AS col_y, CASE WHEN 'geogr_laenge' = 'qn_3' THEN CASE WHEN regr_count(qn_3, geogr_laenge) >= 2 AND regr_sxx(qn_3, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, geogr_laenge) >= 2 AND regr_sxx(qn_3, geogr_laenge) > 0 AND regr_syy(qn_3, geogr_laenge) > 0 THEN corr(qn_3, geogr_laenge) END END AS r, regr_count(qn_3, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'fx' AS col_y, CASE WHEN 'geogr_laenge' = 'fx' THEN CASE WHEN regr_count(fx, geogr_laenge) >= 2 AND regr_sxx(fx, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, geogr_laenge) >= 2 AND regr_sxx(fx, geogr_laenge) > 0 AND regr_syy(fx, geogr_laenge) > 0 THEN corr(fx, geogr_laenge) END END AS r, regr_count(fx, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'fm' AS col_y, CASE WHEN 'geogr_laenge' = 'fm' THEN CASE WHEN regr_count(fm, geogr_laenge) >= 2 AND regr_sxx(fm, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, geogr_laenge) >= 2 AND regr_sxx(fm, geogr_laenge) > 0 AND regr_syy(fm, geogr_laenge) > 0 THEN corr(fm, geogr_laenge) END END AS r, regr_count(fm, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'qn_4' AS col_y, CASE WHEN 'geogr_laenge' = 'qn_4' THEN CASE WHEN regr_count(qn_4, geogr_laenge) >= 2 AND regr_sxx(qn_4, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, geogr_laenge) >= 2 AND regr_sxx(qn_4, geogr_laenge) > 0 AND regr_syy(qn_4, geogr_laenge) > 0 THEN corr(qn_4, geogr_laenge) END END AS r, regr_count(qn_4, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'rsk' AS col_y, CASE WHEN 'geogr_laenge' = 'rsk' THEN CASE WHEN regr_count(rsk, geogr_laenge) >= 2 AND regr_sxx(rsk, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, geogr_laenge) >= 2 AND regr_sxx(rsk, geogr_laenge) > 0 AND regr_syy(rsk, geogr_laenge) > 0 THEN corr(rsk, geogr_laenge) END END AS r, regr_count(rsk, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'rskf' AS col_y, CASE WHEN 'geogr_laenge' = 'rskf' THEN CASE WHEN regr_count(rskf, geogr_laenge) >= 2 AND regr_sxx(rskf, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, geogr_laenge) >= 2 AND regr_sxx(rskf, geogr_laenge) > 0 AND regr_syy(rskf, geogr_laenge) > 0 THEN corr(rskf, geogr_laenge) END END AS r, regr_count(rskf, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'sdk' AS col_y, CASE WHEN 'geogr_laenge' = 'sdk' THEN CASE WHEN regr_count(sdk, geogr_laenge) >= 2 AND regr_sxx(sdk, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, geogr_laenge) >= 2 AND regr_sxx(sdk, geogr_laenge) > 0 AND regr_syy(sdk, geogr_laenge) > 0 THEN corr(sdk, geogr_laenge) END END AS r, regr_count(sdk, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'geogr_laenge' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, geogr_laenge) >= 2 AND regr_sxx(shk_tag, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, geogr_laenge) >= 2 AND regr_sxx(shk_tag, geogr_laenge) > 0 AND regr_syy(shk_tag, geogr_laenge) > 0 THEN corr(shk_tag, geogr_laenge) END END AS r, regr_count(shk_tag, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'nm' AS col_y, CASE WHEN 'geogr_laenge' = 'nm' THEN CASE WHEN regr_count(nm, geogr_laenge) >= 2 AND regr_sxx(nm, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, geogr_laenge) >= 2 AND regr_sxx(nm, geogr_laenge) > 0 AND regr_syy(nm, geogr_laenge) > 0 THEN corr(nm, geogr_laenge) END END AS r, regr_count(nm, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'vpm' AS col_y, CASE WHEN 'geogr_laenge' = 'vpm' THEN CASE WHEN regr_count(vpm, geogr_laenge) >= 2 AND regr_sxx(vpm, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, geogr_laenge) >= 2 AND regr_sxx(vpm, geogr_laenge) > 0 AND regr_syy(vpm, geogr_laenge) > 0 THEN corr(vpm, geogr_laenge) END END AS r, regr_count(vpm, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'pm' AS col_y, CASE WHEN 'geogr_laenge' = 'pm' THEN CASE WHEN regr_count(pm, geogr_laenge) >= 2 AND regr_sxx(pm, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, geogr_laenge) >= 2 AND regr_sxx(pm, geogr_laenge) > 0 AND regr_syy(pm, geogr_laenge) > 0 THEN corr(pm, geogr_laenge) END END AS r, regr_count(pm, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'tmk' AS col_y, CASE WHEN 'geogr_laenge' = 'tmk' THEN CASE WHEN regr_count(tmk, geogr_laenge) >= 2 AND regr_sxx(tmk, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, geogr_laenge) >= 2 AND regr_sxx(tmk, geogr_laenge) > 0 AND regr_syy(tmk, geogr_laenge) > 0 THEN corr(tmk, geogr_laenge) END END AS r, regr_count(tmk, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'upm' AS col_y, CASE WHEN 'geogr_laenge' = 'upm' THEN CASE WHEN regr_count(upm, geogr_laenge) >= 2 AND regr_sxx(upm, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, geogr_laenge) >= 2 AND regr_sxx(upm, geogr_laenge) > 0 AND regr_syy(upm, geogr_laenge) > 0 THEN corr(upm, geogr_laenge) END END AS r, regr_count(upm, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'txk' AS col_y, CASE WHEN 'geogr_laenge' = 'txk' THEN CASE WHEN regr_count(txk, geogr_laenge) >= 2 AND regr_sxx(txk, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, geogr_laenge) >= 2 AND regr_sxx(txk, geogr_laenge) > 0 AND regr_syy(txk, geogr_laenge) > 0 THEN corr(txk, geogr_laenge) END END AS r, regr_count(txk, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'tnk' AS col_y, CASE WHEN 'geogr_laenge' = 'tnk' THEN CASE WHEN regr_count(tnk, geogr_laenge) >= 2 AND regr_sxx(tnk, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, geogr_laenge) >= 2 AND regr_sxx(tnk, geogr_laenge) > 0 AND regr_syy(tnk, geogr_laenge) > 0 THEN corr(tnk, geogr_laenge) END END AS r, regr_count(tnk, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'tgk' AS col_y, CASE WHEN 'geogr_laenge' = 'tgk' THEN CASE WHEN regr_count(tgk, geogr_laenge) >= 2 AND regr_sxx(tgk, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, geogr_laenge) >= 2 AND regr_sxx(tgk, geogr_laenge) > 0 AND regr_syy(tgk, geogr_laenge) > 0 THEN corr(tgk, geogr_laenge) END END AS r, regr_count(tgk, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'geogr_laenge' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, geogr_laenge) >= 2 AND regr_sxx(geogr_breite, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, geogr_laenge) >= 2 AND regr_sxx(geogr_breite, geogr_laenge) > 0 AND regr_syy(geogr_breite, geogr_laenge) > 0 THEN corr(geogr_breite, geogr_laenge) END END AS r, regr_count(geogr_breite, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'geogr_laenge' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, geogr_laenge) >= 2 AND regr_sxx(geogr_laenge, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, geogr_laenge) >= 2 AND regr_sxx(geogr_laenge, geogr_laenge) > 0 AND regr_syy(geogr_laenge, geogr_laenge) > 0 THEN corr(geogr_laenge, geogr_laenge) END END AS r, regr_count(geogr_laenge, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'geogr_laenge' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, geogr_laenge) >= 2 AND regr_sxx(stationshoehe, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, geogr_laenge) >= 2 AND regr_sxx(stationshoehe, geogr_laenge) > 0 AND regr_syy(stationshoehe, geogr_laenge) > 0 THEN corr(stationshoehe, geogr_laenge) END END AS r, regr_count(stationshoehe, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'geogr_laenge' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, geogr_laenge) >= 2 AND regr_sxx(auspraegung4_code, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, geogr_laenge) >= 2 AND regr_sxx(auspraegung4_code, geogr_laenge) > 0 AND regr_syy(auspraegung4_code, geogr_laenge) > 0 THEN corr(auspraegung4_code, geogr_laenge) END END AS r, regr_count(auspraegung4_code, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'geogr_laenge' AS col_x, 'umsatz' AS col_y, CASE WHEN 'geogr_laenge' = 'umsatz' THEN CASE WHEN regr_count(umsatz, geogr_laenge) >= 2 AND regr_sxx(umsatz, geogr_laenge) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, geogr_laenge) >= 2 AND regr_sxx(umsatz, geogr_laenge) > 0 AND regr_syy(umsatz, geogr_laenge) > 0 THEN corr(umsatz, geogr_laenge) END END AS r, regr_count(umsatz, geogr_laenge) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'stations_id' AS col_y, CASE WHEN 'stationshoehe' = 'stations_id' THEN CASE WHEN regr_count(stations_id, stationshoehe) >= 2 AND regr_sxx(stations_id, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, stationshoehe) >= 2 AND regr_sxx(stations_id, stationshoehe) > 0 AND regr_syy(stations_id, stationshoehe) > 0 THEN corr(stations_id, stationshoehe) END END AS r, regr_count(stations_id, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'qn_3' AS col_y, CASE WHEN 'stationshoehe' = 'qn_3' THEN CASE WHEN regr_count(qn_3, stationshoehe) >= 2 AND regr_sxx(qn_3, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, stationshoehe) >= 2 AND regr_sxx(qn_3, stationshoehe) > 0 AND regr_syy(qn_3, stationshoehe) > 0 THEN corr(qn_3, stationshoehe) END END AS r, regr_count(qn_3, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'fx' AS col_y, CASE WHEN 'stationshoehe' = 'fx' THEN CASE WHEN regr_count(fx, stationshoehe) >= 2 AND regr_sxx(fx, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, stationshoehe) >= 2 AND regr_sxx(fx, stationshoehe) > 0 AND regr_syy(fx, stationshoehe) > 0 THEN corr(fx, stationshoehe) END END AS r, regr_count(fx, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'fm' AS col_y, CASE WHEN 'stationshoehe' = 'fm' THEN CASE WHEN regr_count(fm, stationshoehe) >= 2 AND regr_sxx(fm, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, stationshoehe) >= 2 AND regr_sxx(fm, stationshoehe) > 0 AND regr_syy(fm, stationshoehe) > 0 THEN corr(fm, stationshoehe) END END AS r, regr_count(fm, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'qn_4' AS col_y, CASE WHEN 'stationshoehe' = 'qn_4' THEN CASE WHEN regr_count(qn_4, stationshoehe) >= 2 AND regr_sxx(qn_4, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, stationshoehe) >= 2 AND regr_sxx(qn_4, stationshoehe) > 0 AND regr_syy(qn_4, stationshoehe) > 0 THEN corr(qn_4, stationshoehe) END END AS r, regr_count(qn_4, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'rsk' AS col_y, CASE WHEN 'stationshoehe' = 'rsk' THEN CASE WHEN regr_count(rsk, stationshoehe) >= 2 AND regr_sxx(rsk, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, stationshoehe) >= 2 AND regr_sxx(rsk, stationshoehe) > 0 AND regr_syy(rsk, stationshoehe) > 0 THEN corr(rsk, stationshoehe) END END AS r, regr_count(rsk, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'rskf' AS col_y, CASE WHEN 'stationshoehe' = 'rskf' THEN CASE WHEN regr_count(rskf, stationshoehe) >= 2 AND regr_sxx(rskf, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, stationshoehe) >= 2 AND regr_sxx(rskf, stationshoehe) > 0 AND regr_syy(rskf, stationshoehe) > 0 THEN corr(rskf, stationshoehe) END END AS r, regr_count(rskf, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'sdk' AS col_y, CASE WHEN 'stationshoehe' = 'sdk' THEN CASE WHEN regr_count(sdk, stationshoehe) >= 2 AND regr_sxx(sdk, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, stationshoehe) >= 2 AND regr_sxx(sdk, stationshoehe) > 0 AND regr_syy(sdk, stationshoehe) > 0 THEN corr(sdk, stationshoehe) END END AS r, regr_count(sdk, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'stationshoehe' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, stationshoehe) >= 2 AND regr_sxx(shk_tag, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, stationshoehe) >= 2 AND regr_sxx(shk_tag, stationshoehe) > 0 AND regr_syy(shk_tag, stationshoehe) > 0 THEN corr(shk_tag, stationshoehe) END END AS r, regr_count(shk_tag, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'nm' AS col_y, CASE WHEN 'stationshoehe' = 'nm' THEN CASE WHEN regr_count(nm, stationshoehe) >= 2 AND regr_sxx(nm, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, stationshoehe) >= 2 AND regr_sxx(nm, stationshoehe) > 0 AND regr_syy(nm, stationshoehe) > 0 THEN corr(nm, stationshoehe) END END AS r, regr_count(nm, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'vpm' AS col_y, CASE WHEN 'stationshoehe' = 'vpm' THEN CASE WHEN regr_count(vpm, stationshoehe) >= 2 AND regr_sxx(vpm, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, stationshoehe) >= 2 AND regr_sxx(vpm, stationshoehe) > 0 AND regr_syy(vpm, stationshoehe) > 0 THEN corr(vpm, stationshoehe) END END AS r, regr_count(vpm, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'pm' AS col_y, CASE WHEN 'stationshoehe' = 'pm' THEN CASE WHEN regr_count(pm, stationshoehe) >= 2 AND regr_sxx(pm, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, stationshoehe) >= 2 AND regr_sxx(pm, stationshoehe) > 0 AND regr_syy(pm, stationshoehe) > 0 THEN corr(pm, stationshoehe) END END AS r, regr_count(pm, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'tmk' AS col_y, CASE WHEN 'stationshoehe' = 'tmk' THEN CASE WHEN regr_count(tmk, stationshoehe) >= 2 AND regr_sxx(tmk, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, stationshoehe) >= 2 AND regr_sxx(tmk, stationshoehe) > 0 AND regr_syy(tmk, stationshoehe) > 0 THEN corr(tmk, stationshoehe) END END AS r, regr_count(tmk, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'upm' AS col_y, CASE WHEN 'stationshoehe' = 'upm' THEN CASE WHEN regr_count(upm, stationshoehe) >= 2 AND regr_sxx(upm, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, stationshoehe) >= 2 AND regr_sxx(upm, stationshoehe) > 0 AND regr_syy(upm, stationshoehe) > 0 THEN corr(upm, stationshoehe) END END AS r, regr_count(upm, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'txk' AS col_y, CASE WHEN 'stationshoehe' = 'txk' THEN CASE WHEN regr_count(txk, stationshoehe) >= 2 AND regr_sxx(txk, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, stationshoehe) >= 2 AND regr_sxx(txk, stationshoehe) > 0 AND regr_syy(txk, stationshoehe) > 0 THEN corr(txk, stationshoehe) END END AS r, regr_count(txk, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'tnk' AS col_y, CASE WHEN 'stationshoehe' = 'tnk' THEN CASE WHEN regr_count(tnk, stationshoehe) >= 2 AND regr_sxx(tnk, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, stationshoehe) >= 2 AND regr_sxx(tnk, stationshoehe) > 0 AND regr_syy(tnk, stationshoehe) > 0 THEN corr(tnk, stationshoehe) END END AS r, regr_count(tnk, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'tgk' AS col_y, CASE WHEN 'stationshoehe' = 'tgk' THEN CASE WHEN regr_count(tgk, stationshoehe) >= 2 AND regr_sxx(tgk, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, stationshoehe) >= 2 AND regr_sxx(tgk, stationshoehe) > 0 AND regr_syy(tgk, stationshoehe) > 0 THEN corr(tgk, stationshoehe) END END AS r, regr_count(tgk, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'stationshoehe' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, stationshoehe) >= 2 AND regr_sxx(geogr_breite, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, stationshoehe) >= 2 AND regr_sxx(geogr_breite, stationshoehe) > 0 AND regr_syy(geogr_breite, stationshoehe) > 0 THEN corr(geogr_breite, stationshoehe) END END AS r, regr_count(geogr_breite, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'stationshoehe' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, stationshoehe) >= 2 AND regr_sxx(geogr_laenge, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, stationshoehe) >= 2 AND regr_sxx(geogr_laenge, stationshoehe) > 0 AND regr_syy(geogr_laenge, stationshoehe) > 0 THEN corr(geogr_laenge, stationshoehe) END END AS r, regr_count(geogr_laenge, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'stationshoehe' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, stationshoehe) >= 2 AND regr_sxx(stationshoehe, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, stationshoehe) >= 2 AND regr_sxx(stationshoehe, stationshoehe) > 0 AND regr_syy(stationshoehe, stationshoehe) > 0 THEN corr(stationshoehe, stationshoehe) END END AS r, regr_count(stationshoehe, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'stationshoehe' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, stationshoehe) >= 2 AND regr_sxx(auspraegung4_code, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, stationshoehe) >= 2 AND regr_sxx(auspraegung4_code, stationshoehe) > 0 AND regr_syy(auspraegung4_code, stationshoehe) > 0 THEN corr(auspraegung4_code, stationshoehe) END END AS r, regr_count(auspraegung4_code, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'stationshoehe' AS col_x, 'umsatz' AS col_y, CASE WHEN 'stationshoehe' = 'umsatz' THEN CASE WHEN regr_count(umsatz, stationshoehe) >= 2 AND regr_sxx(umsatz, stationshoehe) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, stationshoehe) >= 2 AND regr_sxx(umsatz, stationshoehe) > 0 AND regr_syy(umsatz, stationshoehe) > 0 THEN corr(umsatz, stationshoehe) END END AS r, regr_count(umsatz, stationshoehe) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'stations_id' AS col_y, CASE WHEN 'auspraegung4_code' = 'stations_id' THEN CASE WHEN regr_count(stations_id, auspraegung4_code) >= 2 AND regr_sxx(stations_id, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, auspraegung4_code) >= 2 AND regr_sxx(stations_id, auspraegung4_code) > 0 AND regr_syy(stations_id, auspraegung4_code) > 0 THEN corr(stations_id, auspraegung4_code) END END AS r, regr_count(stations_id, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'qn_3' AS col_y, CASE WHEN 'auspraegung4_code' = 'qn_3' THEN CASE WHEN regr_count(qn_3, auspraegung4_code) >= 2 AND regr_sxx(qn_3, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, auspraegung4_code) >= 2 AND regr_sxx(qn_3, auspraegung4_code) > 0 AND regr_syy(qn_3, auspraegung4_code) > 0 THEN corr(qn_3, auspraegung4_code) END END AS r, regr_count(qn_3, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'fx' AS col_y, CASE WHEN 'auspraegung4_code' = 'fx' THEN CASE WHEN regr_count(fx, auspraegung4_code) >= 2 AND regr_sxx(fx, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, auspraegung4_code) >= 2 AND regr_sxx(fx, auspraegung4_code) > 0 AND regr_syy(fx, auspraegung4_code) > 0 THEN corr(fx, auspraegung4_code) END END AS r, regr_count(fx, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'fm' AS col_y, CASE WHEN 'auspraegung4_code' = 'fm' THEN CASE WHEN regr_count(fm, auspraegung4_code) >= 2 AND regr_sxx(fm, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, auspraegung4_code) >= 2 AND regr_sxx(fm, auspraegung4_code) > 0 AND regr_syy(fm, auspraegung4_code) > 0 THEN corr(fm, auspraegung4_code) END END AS r, regr_count(fm, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'qn_4' AS col_y, CASE WHEN 'auspraegung4_code' = 'qn_4' THEN CASE WHEN regr_count(qn_4, auspraegung4_code) >= 2 AND regr_sxx(qn_4, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, auspraegung4_code) >= 2 AND regr_sxx(qn_4, auspraegung4_code) > 0 AND regr_syy(qn_4, auspraegung4_code) > 0 THEN corr(qn_4, auspraegung4_code) END END AS r, regr_count(qn_4, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'rsk' AS col_y, CASE WHEN 'auspraegung4_code' = 'rsk' THEN CASE WHEN regr_count(rsk, auspraegung4_code) >= 2 AND regr_sxx(rsk, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, auspraegung4_code) >= 2 AND regr_sxx(rsk, auspraegung4_code) > 0 AND regr_syy(rsk, auspraegung4_code) > 0 THEN corr(rsk, auspraegung4_code) END END AS r, regr_count(rsk, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'rskf' AS col_y, CASE WHEN 'auspraegung4_code' = 'rskf' THEN CASE WHEN regr_count(rskf, auspraegung4_code) >= 2 AND regr_sxx(rskf, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, auspraegung4_code) >= 2 AND regr_sxx(rskf, auspraegung4_code) > 0 AND regr_syy(rskf, auspraegung4_code) > 0 THEN corr(rskf, auspraegung4_code) END END AS r, regr_count(rskf, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'sdk' AS col_y, CASE WHEN 'auspraegung4_code' = 'sdk' THEN CASE WHEN regr_count(sdk, auspraegung4_code) >= 2 AND regr_sxx(sdk, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, auspraegung4_code) >= 2 AND regr_sxx(sdk, auspraegung4_code) > 0 AND regr_syy(sdk, auspraegung4_code) > 0 THEN corr(sdk, auspraegung4_code) END END AS r, regr_count(sdk, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'auspraegung4_code' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, auspraegung4_code) >= 2 AND regr_sxx(shk_tag, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, auspraegung4_code) >= 2 AND regr_sxx(shk_tag, auspraegung4_code) > 0 AND regr_syy(shk_tag, auspraegung4_code) > 0 THEN corr(shk_tag, auspraegung4_code) END END AS r, regr_count(shk_tag, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'nm' AS col_y, CASE WHEN 'auspraegung4_code' = 'nm' THEN CASE WHEN regr_count(nm, auspraegung4_code) >= 2 AND regr_sxx(nm, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, auspraegung4_code) >= 2 AND regr_sxx(nm, auspraegung4_code) > 0 AND regr_syy(nm, auspraegung4_code) > 0 THEN corr(nm, auspraegung4_code) END END AS r, regr_count(nm, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'vpm' AS col_y, CASE WHEN 'auspraegung4_code' = 'vpm' THEN CASE WHEN regr_count(vpm, auspraegung4_code) >= 2 AND regr_sxx(vpm, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, auspraegung4_code) >= 2 AND regr_sxx(vpm, auspraegung4_code) > 0 AND regr_syy(vpm, auspraegung4_code) > 0 THEN corr(vpm, auspraegung4_code) END END AS r, regr_count(vpm, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'pm' AS col_y, CASE WHEN 'auspraegung4_code' = 'pm' THEN CASE WHEN regr_count(pm, auspraegung4_code) >= 2 AND regr_sxx(pm, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, auspraegung4_code) >= 2 AND regr_sxx(pm, auspraegung4_code) > 0 AND regr_syy(pm, auspraegung4_code) > 0 THEN corr(pm, auspraegung4_code) END END AS r, regr_count(pm, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'tmk' AS col_y, CASE WHEN 'auspraegung4_code' = 'tmk' THEN CASE WHEN regr_count(tmk, auspraegung4_code) >= 2 AND regr_sxx(tmk, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, auspraegung4_code) >= 2 AND regr_sxx(tmk, auspraegung4_code) > 0 AND regr_syy(tmk, auspraegung4_code) > 0 THEN corr(tmk, auspraegung4_code) END END AS r, regr_count(tmk, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'upm' AS col_y, CASE WHEN 'auspraegung4_code' = 'upm' THEN CASE WHEN regr_count(upm, auspraegung4_code) >= 2 AND regr_sxx(upm, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, auspraegung4_code) >= 2 AND regr_sxx(upm, auspraegung4_code) > 0 AND regr_syy(upm, auspraegung4_code) > 0 THEN corr(upm, auspraegung4_code) END END AS r, regr_count(upm, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'txk' AS col_y, CASE WHEN 'auspraegung4_code' = 'txk' THEN CASE WHEN regr_count(txk, auspraegung4_code) >= 2 AND regr_sxx(txk, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, auspraegung4_code) >= 2 AND regr_sxx(txk, auspraegung4_code) > 0 AND regr_syy(txk, auspraegung4_code) > 0 THEN corr(txk, auspraegung4_code) END END AS r, regr_count(txk, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'tnk' AS col_y, CASE WHEN 'auspraegung4_code' = 'tnk' THEN CASE WHEN regr_count(tnk, auspraegung4_code) >= 2 AND regr_sxx(tnk, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, auspraegung4_code) >= 2 AND regr_sxx(tnk, auspraegung4_code) > 0 AND regr_syy(tnk, auspraegung4_code) > 0 THEN corr(tnk, auspraegung4_code) END END AS r, regr_count(tnk, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'tgk' AS col_y, CASE WHEN 'auspraegung4_code' = 'tgk' THEN CASE WHEN regr_count(tgk, auspraegung4_code) >= 2 AND regr_sxx(tgk, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, auspraegung4_code) >= 2 AND regr_sxx(tgk, auspraegung4_code) > 0 AND regr_syy(tgk, auspraegung4_code) > 0 THEN corr(tgk, auspraegung4_code) END END AS r, regr_count(tgk, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'auspraegung4_code' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, auspraegung4_code) >= 2 AND regr_sxx(geogr_breite, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, auspraegung4_code) >= 2 AND regr_sxx(geogr_breite, auspraegung4_code) > 0 AND regr_syy(geogr_breite, auspraegung4_code) > 0 THEN corr(geogr_breite, auspraegung4_code) END END AS r, regr_count(geogr_breite, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'auspraegung4_code' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, auspraegung4_code) >= 2 AND regr_sxx(geogr_laenge, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, auspraegung4_code) >= 2 AND regr_sxx(geogr_laenge, auspraegung4_code) > 0 AND regr_syy(geogr_laenge, auspraegung4_code) > 0 THEN corr(geogr_laenge, auspraegung4_code) END END AS r, regr_count(geogr_laenge, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'auspraegung4_code' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, auspraegung4_code) >= 2 AND regr_sxx(stationshoehe, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, auspraegung4_code) >= 2 AND regr_sxx(stationshoehe, auspraegung4_code) > 0 AND regr_syy(stationshoehe, auspraegung4_code) > 0 THEN corr(stationshoehe, auspraegung4_code) END END AS r, regr_count(stationshoehe, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'auspraegung4_code' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, auspraegung4_code) >= 2 AND regr_sxx(auspraegung4_code, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, auspraegung4_code) >= 2 AND regr_sxx(auspraegung4_code, auspraegung4_code) > 0 AND regr_syy(auspraegung4_code, auspraegung4_code) > 0 THEN corr(auspraegung4_code, auspraegung4_code) END END AS r, regr_count(auspraegung4_code, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'auspraegung4_code' AS col_x, 'umsatz' AS col_y, CASE WHEN 'auspraegung4_code' = 'umsatz' THEN CASE WHEN regr_count(umsatz, auspraegung4_code) >= 2 AND regr_sxx(umsatz, auspraegung4_code) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, auspraegung4_code) >= 2 AND regr_sxx(umsatz, auspraegung4_code) > 0 AND regr_syy(umsatz, auspraegung4_code) > 0 THEN corr(umsatz, auspraegung4_code) END END AS r, regr_count(umsatz, auspraegung4_code) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'stations_id' AS col_y, CASE WHEN 'umsatz' = 'stations_id' THEN CASE WHEN regr_count(stations_id, umsatz) >= 2 AND regr_sxx(stations_id, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stations_id, umsatz) >= 2 AND regr_sxx(stations_id, umsatz) > 0 AND regr_syy(stations_id, umsatz) > 0 THEN corr(stations_id, umsatz) END END AS r, regr_count(stations_id, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'qn_3' AS col_y, CASE WHEN 'umsatz' = 'qn_3' THEN CASE WHEN regr_count(qn_3, umsatz) >= 2 AND regr_sxx(qn_3, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_3, umsatz) >= 2 AND regr_sxx(qn_3, umsatz) > 0 AND regr_syy(qn_3, umsatz) > 0 THEN corr(qn_3, umsatz) END END AS r, regr_count(qn_3, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'fx' AS col_y, CASE WHEN 'umsatz' = 'fx' THEN CASE WHEN regr_count(fx, umsatz) >= 2 AND regr_sxx(fx, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fx, umsatz) >= 2 AND regr_sxx(fx, umsatz) > 0 AND regr_syy(fx, umsatz) > 0 THEN corr(fx, umsatz) END END AS r, regr_count(fx, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'fm' AS col_y, CASE WHEN 'umsatz' = 'fm' THEN CASE WHEN regr_count(fm, umsatz) >= 2 AND regr_sxx(fm, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(fm, umsatz) >= 2 AND regr_sxx(fm, umsatz) > 0 AND regr_syy(fm, umsatz) > 0 THEN corr(fm, umsatz) END END AS r, regr_count(fm, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'qn_4' AS col_y, CASE WHEN 'umsatz' = 'qn_4' THEN CASE WHEN regr_count(qn_4, umsatz) >= 2 AND regr_sxx(qn_4, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(qn_4, umsatz) >= 2 AND regr_sxx(qn_4, umsatz) > 0 AND regr_syy(qn_4, umsatz) > 0 THEN corr(qn_4, umsatz) END END AS r, regr_count(qn_4, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'rsk' AS col_y, CASE WHEN 'umsatz' = 'rsk' THEN CASE WHEN regr_count(rsk, umsatz) >= 2 AND regr_sxx(rsk, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rsk, umsatz) >= 2 AND regr_sxx(rsk, umsatz) > 0 AND regr_syy(rsk, umsatz) > 0 THEN corr(rsk, umsatz) END END AS r, regr_count(rsk, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'rskf' AS col_y, CASE WHEN 'umsatz' = 'rskf' THEN CASE WHEN regr_count(rskf, umsatz) >= 2 AND regr_sxx(rskf, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(rskf, umsatz) >= 2 AND regr_sxx(rskf, umsatz) > 0 AND regr_syy(rskf, umsatz) > 0 THEN corr(rskf, umsatz) END END AS r, regr_count(rskf, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'sdk' AS col_y, CASE WHEN 'umsatz' = 'sdk' THEN CASE WHEN regr_count(sdk, umsatz) >= 2 AND regr_sxx(sdk, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(sdk, umsatz) >= 2 AND regr_sxx(sdk, umsatz) > 0 AND regr_syy(sdk, umsatz) > 0 THEN corr(sdk, umsatz) END END AS r, regr_count(sdk, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'shk_tag' AS col_y, CASE WHEN 'umsatz' = 'shk_tag' THEN CASE WHEN regr_count(shk_tag, umsatz) >= 2 AND regr_sxx(shk_tag, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(shk_tag, umsatz) >= 2 AND regr_sxx(shk_tag, umsatz) > 0 AND regr_syy(shk_tag, umsatz) > 0 THEN corr(shk_tag, umsatz) END END AS r, regr_count(shk_tag, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'nm' AS col_y, CASE WHEN 'umsatz' = 'nm' THEN CASE WHEN regr_count(nm, umsatz) >= 2 AND regr_sxx(nm, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(nm, umsatz) >= 2 AND regr_sxx(nm, umsatz) > 0 AND regr_syy(nm, umsatz) > 0 THEN corr(nm, umsatz) END END AS r, regr_count(nm, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'vpm' AS col_y, CASE WHEN 'umsatz' = 'vpm' THEN CASE WHEN regr_count(vpm, umsatz) >= 2 AND regr_sxx(vpm, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(vpm, umsatz) >= 2 AND regr_sxx(vpm, umsatz) > 0 AND regr_syy(vpm, umsatz) > 0 THEN corr(vpm, umsatz) END END AS r, regr_count(vpm, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'pm' AS col_y, CASE WHEN 'umsatz' = 'pm' THEN CASE WHEN regr_count(pm, umsatz) >= 2 AND regr_sxx(pm, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(pm, umsatz) >= 2 AND regr_sxx(pm, umsatz) > 0 AND regr_syy(pm, umsatz) > 0 THEN corr(pm, umsatz) END END AS r, regr_count(pm, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'tmk' AS col_y, CASE WHEN 'umsatz' = 'tmk' THEN CASE WHEN regr_count(tmk, umsatz) >= 2 AND regr_sxx(tmk, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tmk, umsatz) >= 2 AND regr_sxx(tmk, umsatz) > 0 AND regr_syy(tmk, umsatz) > 0 THEN corr(tmk, umsatz) END END AS r, regr_count(tmk, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'upm' AS col_y, CASE WHEN 'umsatz' = 'upm' THEN CASE WHEN regr_count(upm, umsatz) >= 2 AND regr_sxx(upm, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(upm, umsatz) >= 2 AND regr_sxx(upm, umsatz) > 0 AND regr_syy(upm, umsatz) > 0 THEN corr(upm, umsatz) END END AS r, regr_count(upm, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'txk' AS col_y, CASE WHEN 'umsatz' = 'txk' THEN CASE WHEN regr_count(txk, umsatz) >= 2 AND regr_sxx(txk, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(txk, umsatz) >= 2 AND regr_sxx(txk, umsatz) > 0 AND regr_syy(txk, umsatz) > 0 THEN corr(txk, umsatz) END END AS r, regr_count(txk, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'tnk' AS col_y, CASE WHEN 'umsatz' = 'tnk' THEN CASE WHEN regr_count(tnk, umsatz) >= 2 AND regr_sxx(tnk, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tnk, umsatz) >= 2 AND regr_sxx(tnk, umsatz) > 0 AND regr_syy(tnk, umsatz) > 0 THEN corr(tnk, umsatz) END END AS r, regr_count(tnk, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'tgk' AS col_y, CASE WHEN 'umsatz' = 'tgk' THEN CASE WHEN regr_count(tgk, umsatz) >= 2 AND regr_sxx(tgk, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(tgk, umsatz) >= 2 AND regr_sxx(tgk, umsatz) > 0 AND regr_syy(tgk, umsatz) > 0 THEN corr(tgk, umsatz) END END AS r, regr_count(tgk, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'geogr_breite' AS col_y, CASE WHEN 'umsatz' = 'geogr_breite' THEN CASE WHEN regr_count(geogr_breite, umsatz) >= 2 AND regr_sxx(geogr_breite, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_breite, umsatz) >= 2 AND regr_sxx(geogr_breite, umsatz) > 0 AND regr_syy(geogr_breite, umsatz) > 0 THEN corr(geogr_breite, umsatz) END END AS r, regr_count(geogr_breite, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'geogr_laenge' AS col_y, CASE WHEN 'umsatz' = 'geogr_laenge' THEN CASE WHEN regr_count(geogr_laenge, umsatz) >= 2 AND regr_sxx(geogr_laenge, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(geogr_laenge, umsatz) >= 2 AND regr_sxx(geogr_laenge, umsatz) > 0 AND regr_syy(geogr_laenge, umsatz) > 0 THEN corr(geogr_laenge, umsatz) END END AS r, regr_count(geogr_laenge, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'stationshoehe' AS col_y, CASE WHEN 'umsatz' = 'stationshoehe' THEN CASE WHEN regr_count(stationshoehe, umsatz) >= 2 AND regr_sxx(stationshoehe, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(stationshoehe, umsatz) >= 2 AND regr_sxx(stationshoehe, umsatz) > 0 AND regr_syy(stationshoehe, umsatz) > 0 THEN corr(stationshoehe, umsatz) END END AS r, regr_count(stationshoehe, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'auspraegung4_code' AS col_y, CASE WHEN 'umsatz' = 'auspraegung4_code' THEN CASE WHEN regr_count(auspraegung4_code, umsatz) >= 2 AND regr_sxx(auspraegung4_code, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(auspraegung4_code, umsatz) >= 2 AND regr_sxx(auspraegung4_code, umsatz) > 0 AND regr_syy(auspraegung4_code, umsatz) > 0 THEN corr(auspraegung4_code, umsatz) END END AS r, regr_count(auspraegung4_code, umsatz) AS n FROM driver
    UNION ALL SELECT 'umsatz' AS col_x, 'umsatz' AS col_y, CASE WHEN 'umsatz' = 'umsatz' THEN CASE WHEN regr_count(umsatz, umsatz) >= 2 AND regr_sxx(umsatz, umsatz) > 0 THEN 1.0 END ELSE CASE WHEN regr_count(umsatz, umsatz) >= 2 AND regr_sxx(umsatz, umsatz) > 0 AND regr_syy(umsatz, umsatz) > 0 THEN corr(umsatz, umsatz) END END AS r, regr_count(umsatz, umsatz) AS n FROM driver
)
SELECT * FROM pairs
