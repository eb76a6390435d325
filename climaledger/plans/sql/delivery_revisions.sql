-- Station-days delivered more than once with differing typed values.
WITH typed AS (
    SELECT line_id, folder, file_name, line_no, delivered_at, stations_id,
           CAST(strptime(replace(mess_datum, ' ', ''), '%Y%m%d') AS DATE) AS mess_datum,
           CASE WHEN regexp_full_match(replace(qn_3, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(qn_3, ' ', ''), ',', '.') AS DOUBLE), -999) END AS qn_3,
       CASE WHEN regexp_full_match(replace(fx, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(fx, ' ', ''), ',', '.') AS DOUBLE), -999) END AS fx,
       CASE WHEN regexp_full_match(replace(fm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(fm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS fm,
       CASE WHEN regexp_full_match(replace(qn_4, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(qn_4, ' ', ''), ',', '.') AS DOUBLE), -999) END AS qn_4,
       CASE WHEN regexp_full_match(replace(rsk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(rsk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS rsk,
       CASE WHEN regexp_full_match(replace(rskf, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(rskf, ' ', ''), ',', '.') AS DOUBLE), -999) END AS rskf,
       CASE WHEN regexp_full_match(replace(sdk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(sdk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS sdk,
       CASE WHEN regexp_full_match(replace(shk_tag, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(shk_tag, ' ', ''), ',', '.') AS DOUBLE), -999) END AS shk_tag,
       CASE WHEN regexp_full_match(replace(nm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(nm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS nm,
       CASE WHEN regexp_full_match(replace(vpm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(vpm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS vpm,
       CASE WHEN regexp_full_match(replace(pm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(pm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS pm,
       CASE WHEN regexp_full_match(replace(tmk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(tmk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS tmk,
       CASE WHEN regexp_full_match(replace(upm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(upm, ' ', ''), ',', '.') AS DOUBLE), -999) END AS upm,
       CASE WHEN regexp_full_match(replace(txk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(txk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS txk,
       CASE WHEN regexp_full_match(replace(tnk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(tnk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS tnk,
       CASE WHEN regexp_full_match(replace(tgk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(replace(tgk, ' ', ''), ',', '.') AS DOUBLE), -999) END AS tgk,
           replace(eor, ' ', '') AS eor
    FROM weather_lines
),
versions AS (
    SELECT stations_id, mess_datum, count(*) AS copies,
           min(delivered_at) AS f, max(delivered_at) AS l
    FROM typed GROUP BY stations_id, mess_datum, qn_3, fx, fm, qn_4, rsk, rskf, sdk, shk_tag, nm, vpm, pm, tmk, upm, txk, tnk, tgk, eor
)
SELECT stations_id, mess_datum, sum(copies) AS lines, count(*) AS versions,
       min(f) AS first_delivered, max(l) AS last_delivered
FROM versions GROUP BY stations_id, mess_datum
HAVING sum(copies) >= 2 AND count(*) >= 2
