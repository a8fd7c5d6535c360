WITH f AS (SELECT s.*, k.owner_id AS customer_id, k.unit_price IS NULL AS missing_price, s.m3_used * 25 AS storage_cost
           FROM stock_snapshot s JOIN sku k ON k.sku_id = s.sku_id),
g AS (SELECT customer_id, snapshot_date, sum(material_value) AS value, sum(balance) AS units, sum(m3_used) AS m3,
             sum(storage_cost) AS cost, avg(idle_days) AS mean_idle_days,
             count(DISTINCT sku_id) FILTER (WHERE idle_days >= 90) AS idle_items,
             100.0 * count(DISTINCT sku_id) FILTER (WHERE NOT missing_price) / count(DISTINCT sku_id) AS priced_pct,
             sum(damaged_value) AS damaged_value
      FROM f GROUP BY 1, 2)
SELECT customer_id, snapshot_date, value, units, m3, cost,
       sum(cost) OVER (PARTITION BY customer_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost,
       mean_idle_days, idle_items, priced_pct, damaged_value
FROM g
