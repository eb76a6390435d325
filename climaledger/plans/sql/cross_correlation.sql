-- Lag sweep -30..30 months of revenue against first-day mean temperature.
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
daily AS (
    SELECT mess_datum, avg(tmk) AS mean_temperature FROM panel GROUP BY mess_datum
),
aligned AS (
    SELECT r.zeit AS datum, r.auspraegung1_code, r.auspraegung5_label, r.umsatz, d.mean_temperature
    FROM revenue r JOIN daily d ON d.mess_datum = r.zeit
),
lags AS (SELECT CAST(k AS INTEGER) AS lag FROM range(-30, 31) AS t(k)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY auspraegung1_code, auspraegung5_label
                                 ORDER BY datum, umsatz, mean_temperature) AS t
    FROM aligned
),
pairs AS (
    SELECT a.auspraegung1_code, a.auspraegung5_label, l.lag, a.umsatz AS y, b.mean_temperature AS x
    FROM numbered a CROSS JOIN lags l
    LEFT JOIN numbered b
      ON b.auspraegung1_code = a.auspraegung1_code AND b.auspraegung5_label = a.auspraegung5_label
     AND b.t = a.t - l.lag
),
sweep AS (
    SELECT auspraegung1_code, auspraegung5_label, lag,
           CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS r,
           regr_count(y, x) AS n
    FROM pairs GROUP BY auspraegung1_code, auspraegung5_label, lag
)
SELECT * FROM sweep
