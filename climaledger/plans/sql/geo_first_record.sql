-- First record in file order per geography file and station id.
WITH geo_first AS (
    SELECT folder, file_name, stations_id, line_no,
           nullif(stationshoehe, -999) AS stationshoehe, geogr_breite, geogr_laenge,
           von_datum, bis_datum, stationsname
    FROM geo_lines
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, stations_id ORDER BY line_no) = 1
)
SELECT * FROM geo_first
