WITH {{_fact_margin}},
m AS (SELECT customer_id, strptime(CAST(billing_month_key AS VARCHAR), '%Y%m%d')::DATE AS billing_month,
             sum(revenue) AS revenue
      FROM fact_margin WHERE year <> -1 GROUP BY 1, 2)
SELECT a.customer_id, a.billing_month, a.revenue,
       a.revenue - p.revenue AS prev_month_change, a.revenue - y.revenue AS prev_year_change,
       CAST(a.revenue AS DOUBLE) / nullif(CAST(sum(a.revenue) OVER (PARTITION BY a.billing_month) AS DOUBLE), 0) AS share,
       CAST(dense_rank() OVER (PARTITION BY a.billing_month ORDER BY a.revenue DESC) AS INTEGER) AS rank
FROM m a
LEFT JOIN m p ON p.customer_id = a.customer_id AND p.billing_month = a.billing_month - INTERVAL 1 MONTH
LEFT JOIN m y ON y.customer_id = a.customer_id AND y.billing_month = a.billing_month - INTERVAL 12 MONTH
