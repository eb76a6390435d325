-- Geography records per station in validity order with the move from the previous record.
WITH records AS (
    SELECT folder, file_name, stations_id, von_datum, bis_datum, nullif(stationshoehe, -999) AS stationshoehe,
           geogr_breite, geogr_laenge, stationsname, min(line_no) AS line_no
    FROM geo_lines GROUP BY ALL
),
ordered AS (
    SELECT *, lag(geogr_breite) OVER w AS plat, lag(geogr_laenge) OVER w AS plon,
           lag(stationshoehe) OVER w AS ph, CAST(row_number() OVER w AS INTEGER) AS record
    FROM records
    WINDOW w AS (PARTITION BY folder, file_name, stations_id ORDER BY von_datum, line_no)
)
SELECT folder, stations_id, von_datum, bis_datum, stationsname, geogr_breite, geogr_laenge,
       stationshoehe, record,
       2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(geogr_breite - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(geogr_breite)) * pow(sin(radians(geogr_laenge - plon) / 2), 2))))
           AS moved_km,
       stationshoehe - ph AS elevation_change_m
FROM ordered
