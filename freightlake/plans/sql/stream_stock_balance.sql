SELECT sku_id, warehouse_id, sum(quantity) AS balance,
       coalesce(sum(quantity) FILTER (move_type = 'IN'), 0) AS received,
       coalesce(-sum(quantity) FILTER (move_type = 'OUT'), 0) AS issued,
       max(moved_at) AS last_moved_at, sum(quantity) < 0 AS below_zero
FROM stock_move GROUP BY sku_id, warehouse_id
