SELECT s.snapshot_id, CAST(strftime(s.snapshot_date, '%Y%m%d') AS INTEGER) AS snapshot_key, s.sku_id,
       k.owner_id AS customer_id, s.warehouse_id, s.balance, s.m3_used, s.material_value, s.damaged_value,
       s.idle_days, k.unit_price IS NULL AS missing_price, s.m3_used * 25 AS storage_cost,
       s.damaged_value > 0 AS damaged, CAST(year(s.snapshot_date) AS INTEGER) AS year
FROM stock_snapshot s JOIN sku k ON k.sku_id = s.sku_id
