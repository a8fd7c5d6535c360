WITH l AS (SELECT sku_id, sum(quantity) AS ledger FROM stock_move GROUP BY sku_id),
s AS (SELECT sku_id, sum(balance) AS snap FROM stock_snapshot
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshot) GROUP BY sku_id),
bad AS (SELECT sku_id FROM l JOIN s USING (sku_id) WHERE ledger <> snap),
{{_ranked_events}},
t AS (SELECT order_id, min(CASE WHEN phase = 'DSP' THEN exited_at END) AS h,
             min(CASE WHEN phase = 'DLV' THEN entered_at END) AS p
      FROM order_phase GROUP BY order_id)
SELECT m.move_id, CAST(strftime(m.moved_at, '%Y%m%d') AS INTEGER) AS move_key, o.customer_id, o.mode, m.sku_id,
       m.warehouse_id, m.order_id, -m.quantity AS quantity,
       date_diff('day', CAST(o.requested_at AS DATE), CAST(t.h AS DATE)) AS handling_days,
       date_diff('day', CAST(t.h AS DATE), CAST(t.p AS DATE)) AS pickup_days,
       bd.sku_id IS NOT NULL AS unreconciled, b.order_id IS NOT NULL AS broken_timeline,
       CAST(year(m.moved_at) AS INTEGER) AS year
FROM stock_move m JOIN order_head o ON o.order_id = m.order_id
LEFT JOIN t ON t.order_id = m.order_id
LEFT JOIN bad bd ON bd.sku_id = m.sku_id
LEFT JOIN broken b ON b.order_id = m.order_id
WHERE m.move_type = 'OUT'
