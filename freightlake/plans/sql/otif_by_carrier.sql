WITH {{_fact_tracking}},
x AS (SELECT ft.carrier_id, c.year,
             count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date) AS delivered_orders,
             count(DISTINCT ft.order_id) FILTER (WHERE on_time) AS on_time_orders
      FROM ft JOIN cal c ON c.date_key = ft.promise_key WHERE ft.carrier_id IS NOT NULL GROUP BY 1, 2),
names AS (SELECT carrier_id, min(carrier_name) AS carrier_name FROM manifest_order
          WHERE carrier_id IS NOT NULL GROUP BY carrier_id)
SELECT x.carrier_id, n.carrier_name, x.year, x.delivered_orders, x.on_time_orders,
       x.on_time_orders / nullif(x.delivered_orders, 0) AS otif
FROM x LEFT JOIN names n ON n.carrier_id = x.carrier_id
