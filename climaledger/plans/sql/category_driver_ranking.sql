-- Driver ranking per region and category (brute force over pooled station-days).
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
pooled AS (
    SELECT p.*, r.auspraegung1_code, r.auspraegung5_label, r.umsatz, r.auspraegung4_code
    FROM panel p JOIN revenue r ON r.zeit = p.mess_datum
    WHERE p.stations_id IS DISTINCT FROM 5792 AND r.umsatz IS NOT NULL
),
series AS (SELECT DISTINCT auspraegung1_code, auspraegung5_label FROM revenue),
corrs AS (
    SELECT auspraegung1_code, auspraegung5_label, 'stations_id' AS feature, CASE WHEN regr_count(umsatz, stations_id) >= 2 AND regr_sxx(umsatz, stations_id) > 0 AND regr_syy(umsatz, stations_id) > 0 THEN corr(umsatz, stations_id) END AS r, regr_count(umsatz, stations_id) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'qn_3' AS feature, CASE WHEN regr_count(umsatz, qn_3) >= 2 AND regr_sxx(umsatz, qn_3) > 0 AND regr_syy(umsatz, qn_3) > 0 THEN corr(umsatz, qn_3) END AS r, regr_count(umsatz, qn_3) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'fx' AS feature, CASE WHEN regr_count(umsatz, fx) >= 2 AND regr_sxx(umsatz, fx) > 0 AND regr_syy(umsatz, fx) > 0 THEN corr(umsatz, fx) END AS r, regr_count(umsatz, fx) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'fm' AS feature, CASE WHEN regr_count(umsatz, fm) >= 2 AND regr_sxx(umsatz, fm) > 0 AND regr_syy(umsatz, fm) > 0 THEN corr(umsatz, fm) END AS r, regr_count(umsatz, fm) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'qn_4' AS feature, CASE WHEN regr_count(umsatz, qn_4) >= 2 AND regr_sxx(umsatz, qn_4) > 0 AND regr_syy(umsatz, qn_4) > 0 THEN corr(umsatz, qn_4) END AS r, regr_count(umsatz, qn_4) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'rsk' AS feature, CASE WHEN regr_count(umsatz, rsk) >= 2 AND regr_sxx(umsatz, rsk) > 0 AND regr_syy(umsatz, rsk) > 0 THEN corr(umsatz, rsk) END AS r, regr_count(umsatz, rsk) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'rskf' AS feature, CASE WHEN regr_count(umsatz, rskf) >= 2 AND regr_sxx(umsatz, rskf) > 0 AND regr_syy(umsatz, rskf) > 0 THEN corr(umsatz, rskf) END AS r, regr_count(umsatz, rskf) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'sdk' AS feature, CASE WHEN regr_count(umsatz, sdk) >= 2 AND regr_sxx(umsatz, sdk) > 0 AND regr_syy(umsatz, sdk) > 0 THEN corr(umsatz, sdk) END AS r, regr_count(umsatz, sdk) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'shk_tag' AS feature, CASE WHEN regr_count(umsatz, shk_tag) >= 2 AND regr_sxx(umsatz, shk_tag) > 0 AND regr_syy(umsatz, shk_tag) > 0 THEN corr(umsatz, shk_tag) END AS r, regr_count(umsatz, shk_tag) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'nm' AS feature, CASE WHEN regr_count(umsatz, nm) >= 2 AND regr_sxx(umsatz, nm) > 0 AND regr_syy(umsatz, nm) > 0 THEN corr(umsatz, nm) END AS r, regr_count(umsatz, nm) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'vpm' AS feature, CASE WHEN regr_count(umsatz, vpm) >= 2 AND regr_sxx(umsatz, vpm) > 0 AND regr_syy(umsatz, vpm) > 0 THEN corr(umsatz, vpm) END AS r, regr_count(umsatz, vpm) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'pm' AS feature, CASE WHEN regr_count(umsatz, pm) >= 2 AND regr_sxx(umsatz, pm) > 0 AND regr_syy(umsatz, pm) > 0 THEN corr(umsatz, pm) END AS r, regr_count(umsatz, pm) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'tmk' AS feature, CASE WHEN regr_count(umsatz, tmk) >= 2 AND regr_sxx(umsatz, tmk) > 0 AND regr_syy(umsatz, tmk) > 0 THEN corr(umsatz, tmk) END AS r, regr_count(umsatz, tmk) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'upm' AS feature, CASE WHEN regr_count(umsatz, upm) >= 2 AND regr_sxx(umsatz, upm) > 0 AND regr_syy(umsatz, upm) > 0 THEN corr(umsatz, upm) END AS r, regr_count(umsatz, upm) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'txk' AS feature, CASE WHEN regr_count(umsatz, txk) >= 2 AND regr_sxx(umsatz, txk) > 0 AND regr_syy(umsatz, txk) > 0 THEN corr(umsatz, txk) END AS r, regr_count(umsatz, txk) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'tnk' AS feature, CASE WHEN regr_count(umsatz, tnk) >= 2 AND regr_sxx(umsatz, tnk) > 0 AND regr_syy(umsatz, tnk) > 0 THEN corr(umsatz, tnk) END AS r, regr_count(umsatz, tnk) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'tgk' AS feature, CASE WHEN regr_count(umsatz, tgk) >= 2 AND regr_sxx(umsatz, tgk) > 0 AND regr_syy(umsatz, tgk) > 0 THEN corr(umsatz, tgk) END AS r, regr_count(umsatz, tgk) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'geogr_breite' AS feature, CASE WHEN regr_count(umsatz, geogr_breite) >= 2 AND regr_sxx(umsatz, geogr_breite) > 0 AND regr_syy(umsatz, geogr_breite) > 0 THEN corr(umsatz, geogr_breite) END AS r, regr_count(umsatz, geogr_breite) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'geogr_laenge' AS feature, CASE WHEN regr_count(umsatz, geogr_laenge) >= 2 AND regr_sxx(umsatz, geogr_laenge) > 0 AND regr_syy(umsatz, geogr_laenge) > 0 THEN corr(umsatz, geogr_laenge) END AS r, regr_count(umsatz, geogr_laenge) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'stationshoehe' AS feature, CASE WHEN regr_count(umsatz, stationshoehe) >= 2 AND regr_sxx(umsatz, stationshoehe) > 0 AND regr_syy(umsatz, stationshoehe) > 0 THEN corr(umsatz, stationshoehe) END AS r, regr_count(umsatz, stationshoehe) AS n FROM pooled GROUP BY ALL
    UNION ALL SELECT auspraegung1_code, auspraegung5_label, 'auspraegung4_code' AS feature, CASE WHEN regr_count(umsatz, auspraegung4_code) >= 2 AND regr_sxx(umsatz, auspraegung4_code) > 0 AND regr_syy(umsatz, auspraegung4_code) > 0 THEN corr(umsatz, auspraegung4_code) END AS r, regr_count(umsatz, auspraegung4_code) AS n FROM pooled GROUP BY ALL
),
features AS (SELECT unnest(['stations_id', 'qn_3', 'fx', 'fm', 'qn_4', 'rsk', 'rskf', 'sdk', 'shk_tag', 'nm', 'vpm', 'pm', 'tmk', 'upm', 'txk', 'tnk', 'tgk', 'geogr_breite', 'geogr_laenge', 'stationshoehe', 'auspraegung4_code']) AS feature),
full_grid AS (
    SELECT s.auspraegung1_code, s.auspraegung5_label, f.feature, c.r, coalesce(c.n, 0) AS n
    FROM series s CROSS JOIN features f
    LEFT JOIN corrs c ON c.auspraegung1_code = s.auspraegung1_code
                     AND c.auspraegung5_label = s.auspraegung5_label AND c.feature = f.feature
)
SELECT *, CAST(row_number() OVER (PARTITION BY auspraegung1_code, auspraegung5_label
                                  ORDER BY round(r, 12) DESC NULLS LAST, feature) AS INTEGER) AS position
FROM full_grid
