-- Typed revenue rows with their position in category, month, region order.
WITH revenue AS (
    SELECT statistik_code, statistik_label, zeit_code,
           make_date(CAST(zeit AS INTEGER), CAST(right(auspraegung4_code, 2) AS INTEGER), 1) AS zeit,
           auspraegung1_code, auspraegung1_label,
           CAST(right(auspraegung4_code, 2) AS INTEGER) AS auspraegung4_code,
           auspraegung4_label, auspraegung5_code, auspraegung5_label,
           CASE WHEN ums002_umsatz_2015_100 = '...' THEN NULL
                ELSE CAST(replace(ums002_umsatz_2015_100, ',', '.') AS DOUBLE) END AS umsatz
    FROM revenue_export
)
SELECT *, CAST(row_number() OVER (ORDER BY auspraegung5_label NULLS LAST, zeit NULLS LAST,
                                  auspraegung1_code NULLS LAST) AS INTEGER) AS position
FROM revenue
