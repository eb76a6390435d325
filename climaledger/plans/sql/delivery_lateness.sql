-- Per product file: lines, days covered, median and maximum delivery delay in days.
WITH days AS (
    SELECT folder, file_name, stations_id, delivered_at,
           CAST(try_strptime(replace(mess_datum, ' ', ''), '%Y%m%d') AS DATE) AS d
    FROM weather_lines
)
SELECT folder, file_name, min(stations_id) AS stations_id, count(*) AS lines,
       min(d) AS first_day, max(d) AS last_day,
       CAST(quantile_disc(CAST(delivered_at AS DATE) - d, 0.5) AS INTEGER) AS median_delay_days,
       max(CAST(delivered_at AS DATE) - d) AS max_delay_days
FROM days WHERE d IS NOT NULL
GROUP BY folder, file_name
