SELECT sku_id, warehouse_id, balance, CAST(round(balance * 0.06) AS INTEGER) AS reserved,
       CAST(round(balance * 0.12) AS INTEGER) AS in_quota
FROM stock_snapshot WHERE snapshot_date = DATE '2026-09-01'
