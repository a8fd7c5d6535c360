WITH {{_fact_tracking}},
x AS (SELECT p.size_class, c.year, ft.order_id, ft.delivered, ft.invalid_delivery_date, ft.on_time
      FROM ft JOIN party p ON p.party_id = ft.customer_id AND p.party_type = 'CUSTOMER'
      JOIN cal c ON c.date_key = ft.promise_key WHERE c.year IN (2024, 2025))
SELECT size_class,
       100.0 * count(DISTINCT order_id) FILTER (WHERE year = 2024 AND on_time)
           / nullif(count(DISTINCT order_id) FILTER (WHERE year = 2024 AND delivered AND NOT invalid_delivery_date), 0) AS otif_2024,
       100.0 * count(DISTINCT order_id) FILTER (WHERE year = 2025 AND on_time)
           / nullif(count(DISTINCT order_id) FILTER (WHERE year = 2025 AND delivered AND NOT invalid_delivery_date), 0) AS otif_2025
FROM x GROUP BY size_class
