WITH {{_current_delivery}},
x AS (SELECT o.order_id, c.delivered_at FROM order_head o LEFT JOIN cur c ON c.order_id = o.order_id
      WHERE o.phase IN ('DLV', 'CLS'))
SELECT count(*) AS orders, count(delivered_at) AS with_date,
       CASE WHEN count(*) > 0 THEN count(delivered_at) / count(*) END AS share
FROM x
