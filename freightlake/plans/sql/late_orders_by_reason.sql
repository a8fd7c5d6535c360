WITH {{_fact_tracking}},
o AS (SELECT c.year, ft.order_id, max(ft.delay_reason) AS delay_reason
      FROM ft JOIN cal c ON c.date_key = ft.promise_key WHERE ft.days_late > 0 GROUP BY 1, 2),
g AS (SELECT year, delay_reason, count(*) AS late_orders FROM o GROUP BY 1, 2)
SELECT year, delay_reason, late_orders, late_orders / sum(late_orders) OVER (PARTITION BY year) AS share FROM g
