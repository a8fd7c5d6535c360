WITH l AS (SELECT sku_id, sum(quantity) AS ledger FROM stock_move GROUP BY sku_id),
s AS (SELECT sku_id, sum(balance) AS snap FROM stock_snapshot
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshot) GROUP BY sku_id),
bad AS (SELECT sku_id FROM l JOIN s USING (sku_id) WHERE ledger <> snap)
SELECT m.move_id, m.sku_id, m.warehouse_id, m.move_type, m.quantity, m.moved_at, m.order_id, m.receipt_id,
       m.lot_code, b.sku_id IS NOT NULL AS unreconciled
FROM stock_move m LEFT JOIN bad b ON b.sku_id = m.sku_id
