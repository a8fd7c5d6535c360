WITH o AS (SELECT customer_id, year(billing_month) AS year, order_id,
                  bool_or(NOT return_flag) AS shipped, bool_or(return_flag) AS returned
           FROM freight_invoice WHERE order_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT customer_id, CAST(year AS INTEGER) AS year, count(*) FILTER (WHERE shipped) AS shipped_orders,
       count(*) FILTER (WHERE returned) AS returned_orders,
       count(*) FILTER (WHERE returned) / nullif(count(*) FILTER (WHERE shipped), 0) AS return_rate
FROM o GROUP BY 1, 2
