WITH {{_fact_tracking}},
{{_fact_freight}},
{{_fact_margin}},
g AS (
    SELECT 'tracking_rows' AS "check", CAST(count(*) AS DOUBLE) AS gold, CAST((SELECT count(*) FROM order_line) AS DOUBLE) AS source FROM ft
    UNION ALL SELECT 'tracking_orders', CAST(count(DISTINCT order_id) AS DOUBLE), CAST((SELECT count(*) FROM order_head) AS DOUBLE) FROM ft
    UNION ALL SELECT 'stock_rows', CAST((SELECT count(*) FROM stock_snapshot s JOIN sku k ON k.sku_id = s.sku_id) AS DOUBLE),
                     CAST((SELECT count(*) FROM stock_snapshot) AS DOUBLE)
    UNION ALL SELECT 'freight_revenue', CAST(round(sum(gross_freight), 0) AS DOUBLE),
                     CAST((SELECT round(sum(gross_freight), 0) FROM freight_invoice) AS DOUBLE) FROM ff
    UNION ALL SELECT 'margin_revenue', CAST(round(sum(revenue), 0) AS DOUBLE),
                     CAST((SELECT round(sum(gross_freight), 0) FROM freight_invoice) AS DOUBLE) FROM fact_margin WHERE op_type = 1
)
SELECT *, coalesce(abs(gold - source) <= 0.5, false) AS passed FROM g
