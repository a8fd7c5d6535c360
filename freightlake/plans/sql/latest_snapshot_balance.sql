SELECT sku_id, sum(balance) AS balance FROM stock_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshot) GROUP BY sku_id
