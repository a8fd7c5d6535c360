SELECT strftime(s.snapshot_date, '%Y-%m') AS year_month, sum(s.m3_used) AS m3, count(*) AS rows
FROM stock_snapshot s JOIN sku k ON k.sku_id = s.sku_id
WHERE s.snapshot_date BETWEEN DATE '2019-01-01' AND DATE '2027-12-31' AND strftime(s.snapshot_date, '%Y-%m') < '2026-09'
GROUP BY 1
