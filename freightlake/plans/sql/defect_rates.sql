WITH {{_current_delivery}}
SELECT 'sentinel_delivery_date' AS "check",
       avg(CASE WHEN CAST(delivered_at AS DATE) <= DATE '1900-01-01' OR CAST(delivered_at AS DATE) >= DATE '2030-01-01'
                THEN 1.0 ELSE 0.0 END) AS rate
FROM cur WHERE delivered_at IS NOT NULL
UNION ALL SELECT 'unpriced_items', avg(CASE WHEN unit_price IS NULL THEN 1.0 ELSE 0.0 END) FROM sku
