WITH {{_fact_tracking}},
o AS (SELECT customer_id, year, order_id, bool_or(delivered) AS delivered, max(days_late) AS days_late,
             bool_or(broken_timeline) AS broken, sum(quantity) AS quantity, sum(line_value) AS value
      FROM ft GROUP BY 1, 2, 3)
SELECT customer_id, year, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
       count(*) FILTER (WHERE days_late > 0) AS late_orders, sum(quantity) AS quantity, sum(value) AS value,
       avg(days_late) FILTER (WHERE delivered) AS mean_days_late, count(*) FILTER (WHERE broken) AS broken_orders
FROM o GROUP BY 1, 2
