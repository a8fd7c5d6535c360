SELECT count(*) AS orders,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.order_id = o.order_id)) AS without_lines,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.order_id = o.order_id)) / count(*) END AS share
FROM order_head o
