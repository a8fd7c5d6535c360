WITH {{_fact_tracking}},
m AS (SELECT c.year_month, count(DISTINCT ft.order_id) AS orders
      FROM ft JOIN cal c ON c.date_key = ft.request_key WHERE c.year_month < '2026-09' GROUP BY c.year_month)
SELECT year_month, orders, row_number() OVER (ORDER BY orders DESC, year_month) = 1 AS peak FROM m
