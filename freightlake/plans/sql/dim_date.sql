SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%Y-%m') AS year_month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(isodow(d) AS INTEGER) AS iso_weekday, isodow(d) >= 6 AS weekend
FROM range(DATE '2019-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
UNION ALL SELECT -1, NULL, -1, NULL, 'invalid', NULL, NULL, NULL
