WITH {{_fact_tracking}},
{{_fact_freight}},
{{_fact_margin}},
items AS (SELECT s.sku_id FROM sku s JOIN party p ON p.party_id = s.owner_id),
customers AS (SELECT party_id FROM party WHERE party_type = 'CUSTOMER'),
fs AS (SELECT s.sku_id FROM stock_snapshot s JOIN sku k ON k.sku_id = s.sku_id),
r AS (
    SELECT 'tracking_customer' AS "check", avg(CASE WHEN customer_id IN (SELECT party_id FROM customers) THEN 1.0 ELSE 0.0 END) AS rate FROM ft
    UNION ALL SELECT 'tracking_item', avg(CASE WHEN sku_id IN (SELECT sku_id FROM items) THEN 1.0 ELSE 0.0 END) FROM ft
    UNION ALL SELECT 'tracking_request_date', avg(CASE WHEN request_key IN (SELECT date_key FROM cal) THEN 1.0 ELSE 0.0 END) FROM ft
    UNION ALL SELECT 'stock_item', avg(CASE WHEN sku_id IN (SELECT sku_id FROM items) THEN 1.0 ELSE 0.0 END) FROM fs
    UNION ALL SELECT 'freight_weight_band', avg(CASE WHEN weight_band_key BETWEEN 1 AND 5 THEN 1.0 ELSE 0.0 END) FROM ff
    UNION ALL SELECT 'freight_target', avg(CASE WHEN target_key BETWEEN 1 AND 24 THEN 1.0 ELSE 0.0 END) FROM ff
    UNION ALL SELECT 'margin_billing_month', avg(CASE WHEN billing_month_key IN (SELECT date_key FROM cal) OR billing_month_key = -1 THEN 1.0 ELSE 0.0 END) FROM fact_margin
)
SELECT "check", CAST(rate AS DOUBLE) AS rate, coalesce(rate = 1, false) AS passed FROM r
