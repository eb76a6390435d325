-- Repaired station sheet rows of panel stations.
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
catalogue AS (
    SELECT sheet_row, stations_id,
           CASE WHEN ends_with(replace(stationsname, '¸', 'ü'), ', Bad')
                THEN 'Bad ' || left(replace(stationsname, '¸', 'ü'), length(replace(stationsname, '¸', 'ü')) - 5)
                ELSE replace(stationsname, '¸', 'ü') END AS stationsname,
           replace(bundesland, '¸', 'ü') AS bundesland
    FROM station_sheet
    WHERE stations_id IN (SELECT stations_id FROM observations)
)
SELECT * FROM catalogue
