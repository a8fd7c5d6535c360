WITH l AS (SELECT sku_id, sum(quantity) AS ledger FROM stock_move GROUP BY sku_id),
s AS (SELECT sku_id, sum(balance) AS snap FROM stock_snapshot
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshot) GROUP BY sku_id),
j AS (SELECT * FROM l JOIN s USING (sku_id))
SELECT count(*) AS items, count(*) FILTER (WHERE ledger <> snap) AS divergent,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE ledger <> snap) / count(*) END AS pct
FROM j
