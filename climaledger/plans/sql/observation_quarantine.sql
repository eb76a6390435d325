-- Lines that cannot be typed, with the first reason that applies.
SELECT line_id,
       CASE WHEN try_strptime(replace(mess_datum, ' ', ''), '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN eor IS NULL THEN 'truncated'
            ELSE 'bad_number' END AS reason,
       folder, file_name, line_no
FROM weather_lines
WHERE try_strptime(replace(mess_datum, ' ', ''), '%Y%m%d') IS NULL OR eor IS NULL
   OR (replace(qn_3, ' ', '') <> '' AND NOT regexp_full_match(replace(qn_3, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(fx, ' ', '') <> '' AND NOT regexp_full_match(replace(fx, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(fm, ' ', '') <> '' AND NOT regexp_full_match(replace(fm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(qn_4, ' ', '') <> '' AND NOT regexp_full_match(replace(qn_4, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(rsk, ' ', '') <> '' AND NOT regexp_full_match(replace(rsk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(rskf, ' ', '') <> '' AND NOT regexp_full_match(replace(rskf, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(sdk, ' ', '') <> '' AND NOT regexp_full_match(replace(sdk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(shk_tag, ' ', '') <> '' AND NOT regexp_full_match(replace(shk_tag, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(nm, ' ', '') <> '' AND NOT regexp_full_match(replace(nm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(vpm, ' ', '') <> '' AND NOT regexp_full_match(replace(vpm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(pm, ' ', '') <> '' AND NOT regexp_full_match(replace(pm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(tmk, ' ', '') <> '' AND NOT regexp_full_match(replace(tmk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(upm, ' ', '') <> '' AND NOT regexp_full_match(replace(upm, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(txk, ' ', '') <> '' AND NOT regexp_full_match(replace(txk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(tnk, ' ', '') <> '' AND NOT regexp_full_match(replace(tnk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?')) OR (replace(tgk, ' ', '') <> '' AND NOT regexp_full_match(replace(tgk, ' ', ''), '[+-]?[0-9]+([.,][0-9]+)?'))
