-- Each manifest URL with its latest stored fetch, or missing.
WITH kinds AS (SELECT unnest(['ostern', 'pfingsten', 'sommer', 'herbst', 'weihnachten', 'winter']) AS kind),
states AS (SELECT unnest(['Brandenburg', 'Baden-Wuerttemberg', 'Mecklenburg-Vorpommern', 'Bayern',
                          'Niedersachsen', 'Nordrhein-Westfalen', 'Rheinland-Pfalz', 'Berlin',
                          'Hamburg', 'Hessen']) AS bundesland),
manifest AS (
    SELECT 'https://ferienkalender.example/deutschland/ferien/' || kind || '/'
           || replace(replace(replace(replace(lower(bundesland), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss')
           || '/' AS url, kind, bundesland
    FROM kinds CROSS JOIN states
),
latest AS (
    SELECT * FROM holiday_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT m.url, m.kind, m.bundesland, l.page_id, l.http_status, l.fetched_at,
       CAST(length(l.html) AS INTEGER) AS html_chars,
       CASE WHEN l.page_id IS NULL THEN 'missing_page' ELSE 'ok' END AS status
FROM manifest m LEFT JOIN latest l ON l.url = m.url
