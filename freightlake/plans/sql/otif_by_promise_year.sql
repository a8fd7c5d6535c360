WITH {{_fact_tracking}}
SELECT c.year, count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date) AS delivered_orders,
       count(DISTINCT ft.order_id) FILTER (WHERE on_time) AS on_time_orders,
       CASE WHEN count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date) > 0 THEN
       count(DISTINCT ft.order_id) FILTER (WHERE on_time)
           / count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date) END AS otif
FROM ft JOIN cal c ON c.date_key = ft.promise_key
GROUP BY c.year
