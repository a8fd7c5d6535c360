WITH c AS (
    SELECT order_id, requested_at, strftime(requested_at, '%Y-%m') AS year_month FROM order_head
    WHERE phase IN ('DLV', 'CLS') AND (mode IS NULL OR mode <> 'PICKUP')
),
p AS (SELECT order_id, year_month,
             CAST(row_number() OVER (PARTITION BY year_month ORDER BY requested_at, order_id) AS INTEGER) AS position
      FROM c)
SELECT order_id, year_month, position, CAST((position - 1) // 22 + 1 AS INTEGER) AS manifest_seq FROM p
