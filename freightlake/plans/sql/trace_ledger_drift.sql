WITH b AS (SELECT sku_id, warehouse_id, snapshot_date, sum(balance)::BIGINT AS balance FROM stock_snapshot GROUP BY ALL),
p AS (SELECT *, lag(snapshot_date) OVER w AS previous_date, coalesce(lag(balance) OVER w, 0) AS opening FROM b WINDOW w AS (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date)),
m AS (SELECT p.*, coalesce((SELECT sum(quantity) FROM stock_move v WHERE v.sku_id = p.sku_id AND v.warehouse_id = p.warehouse_id
        AND v.moved_at < p.snapshot_date AND (p.previous_date IS NULL OR v.moved_at >= p.previous_date)), 0)::BIGINT AS moved FROM p)
SELECT sku_id, warehouse_id, snapshot_date, previous_date, opening, moved, balance, balance - opening - moved AS drift FROM m WHERE balance - opening - moved <> 0
