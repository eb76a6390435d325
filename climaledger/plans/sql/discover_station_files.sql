-- Per station folder: chosen product and geography file, and whether both exist.
SELECT folder,
       min(CASE WHEN starts_with(file_name, 'produkt_klima_tag') THEN file_name END) AS product_file,
       min(CASE WHEN starts_with(file_name, 'Metadaten_Geographie_') THEN file_name END) AS geo_file,
       count(CASE WHEN starts_with(file_name, 'produkt_klima_tag') THEN 1 END) AS product_files,
       product_file IS NOT NULL AND geo_file IS NOT NULL AS used
FROM landing_files
WHERE folder IS NOT NULL
GROUP BY folder
