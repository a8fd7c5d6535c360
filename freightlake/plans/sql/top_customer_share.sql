WITH per AS (SELECT customer_id, count(*) AS n FROM order_head GROUP BY customer_id),
top AS (SELECT n FROM per ORDER BY n DESC LIMIT 5)
SELECT coalesce((SELECT sum(n) FROM top), 0) AS top_orders, (SELECT count(*) FROM order_head) AS all_orders,
       coalesce((SELECT sum(n) FROM top), 0) / greatest((SELECT count(*) FROM order_head), 1) AS share
