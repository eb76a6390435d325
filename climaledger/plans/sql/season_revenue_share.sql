-- Each season's share of a year's summed revenue per region and category.
WITH revenue AS (
    SELECT statistik_code, statistik_label, zeit_code,
           make_date(CAST(zeit AS INTEGER), CAST(right(auspraegung4_code, 2) AS INTEGER), 1) AS zeit,
           auspraegung1_code, auspraegung1_label,
           CAST(right(auspraegung4_code, 2) AS INTEGER) AS auspraegung4_code,
           auspraegung4_label, auspraegung5_code, auspraegung5_label,
           CASE WHEN ums002_umsatz_2015_100 = '...' THEN NULL
                ELSE CAST(replace(ums002_umsatz_2015_100, ',', '.') AS DOUBLE) END AS umsatz
    FROM revenue_export
),
totals AS (
    SELECT auspraegung1_code, auspraegung5_label, CAST(year(zeit) AS INTEGER) AS jahr,
           CASE WHEN month(zeit) IN (12, 1, 2) THEN 'winter' WHEN month(zeit) IN (3, 4, 5) THEN 'spring'
                WHEN month(zeit) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
           sum(umsatz) AS total
    FROM revenue WHERE umsatz IS NOT NULL GROUP BY ALL
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY auspraegung1_code, auspraegung5_label, jahr), 0) AS share
FROM totals
