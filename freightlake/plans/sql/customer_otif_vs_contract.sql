WITH {{_fact_tracking}},
x AS (SELECT ft.customer_id, c.year, p.contract_otif,
             count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date) AS delivered_orders,
             count(DISTINCT ft.order_id) FILTER (WHERE on_time) AS on_time_orders
      FROM ft JOIN party p ON p.party_id = ft.customer_id AND p.party_type = 'CUSTOMER'
      JOIN cal c ON c.date_key = ft.promise_key GROUP BY 1, 2, 3)
SELECT customer_id, year, delivered_orders, on_time_orders,
       on_time_orders / nullif(delivered_orders, 0) AS otif, contract_otif,
       on_time_orders / nullif(delivered_orders, 0) - CAST(contract_otif AS DOUBLE) AS gap,
       on_time_orders / nullif(delivered_orders, 0) >= CAST(contract_otif AS DOUBLE) AS meets
FROM x
