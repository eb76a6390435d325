-- Per revenue series: rows, valued months, first and last valued month, repeated rows.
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
distinct_rows AS (
    SELECT auspraegung1_code, auspraegung5_label, count(*) AS n
    FROM (SELECT DISTINCT * FROM revenue) GROUP BY ALL
)
SELECT r.auspraegung1_code, r.auspraegung5_label, count(*) AS rows,
       count(DISTINCT CASE WHEN umsatz IS NOT NULL THEN zeit END) AS months_with_value,
       min(CASE WHEN umsatz IS NOT NULL THEN zeit END) AS first_month,
       max(CASE WHEN umsatz IS NOT NULL THEN zeit END) AS last_month,
       count(*) - any_value(d.n) AS repeated_rows
FROM revenue r JOIN distinct_rows d USING (auspraegung1_code, auspraegung5_label)
GROUP BY r.auspraegung1_code, r.auspraegung5_label
