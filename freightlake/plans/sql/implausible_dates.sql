WITH {{_current_delivery}},
d AS (SELECT CAST(delivered_at AS DATE) AS delivery_date FROM cur WHERE delivered_at IS NOT NULL)
SELECT delivery_date, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM d) AS pct
FROM d WHERE NOT (delivery_date BETWEEN DATE '2019-01-01' AND DATE '2027-12-31')
GROUP BY delivery_date
