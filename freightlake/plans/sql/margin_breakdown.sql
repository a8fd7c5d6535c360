WITH {{_fact_margin}}
SELECT customer_id, year, sum(revenue) AS revenue, sum(revenue_tax) AS revenue_tax, sum(icms) AS icms,
       sum(variable_cost) AS variable_cost, sum(margin) AS margin,
       count(*) FILTER (WHERE NOT return_cost) AS operations, count(*) FILTER (WHERE return_cost) AS returns,
       100.0 * CAST(sum(margin) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin_pct,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT return_cost), 0) AS ticket
FROM fact_margin GROUP BY 1, 2
