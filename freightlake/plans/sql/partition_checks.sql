WITH {{_fact_tracking}},
{{_fact_margin}}
SELECT 'tracking_years' AS "check", (SELECT count(DISTINCT year) FROM ft) AS observed, 7 AS expected,
       (SELECT count(DISTINCT year) FROM ft) = 7 AS passed
UNION ALL SELECT 'margin_years_outside',
       (SELECT count(*) FROM fact_margin WHERE year NOT BETWEEN 2020 AND 2027 AND year <> -1), 0,
       (SELECT count(*) FROM fact_margin WHERE year NOT BETWEEN 2020 AND 2027 AND year <> -1) = 0
UNION ALL SELECT 'margin_unknown_year_rows', (SELECT count(*) FROM fact_margin WHERE year = -1),
       (SELECT count(*) FROM cost_entry WHERE NOT (billing_month BETWEEN DATE '2019-01-01' AND DATE '2027-12-31')),
       (SELECT count(*) FROM fact_margin WHERE year = -1)
           = (SELECT count(*) FROM cost_entry WHERE NOT (billing_month BETWEEN DATE '2019-01-01' AND DATE '2027-12-31'))
