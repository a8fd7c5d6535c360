WITH {{_rated}},
{{_current_delivery}},
f AS (
    SELECT r.order_id, 'FREIGHT_COST' AS category, round(r.gross * 0.33, 2) AS amount,
           CAST(c.delivered_at AS DATE) AS posted_on
    FROM rated r LEFT JOIN cur c ON c.order_id = r.order_id
    WHERE r.mode IS NULL OR r.mode <> 'PICKUP'
),
ret AS (
    SELECT x.order_id, 'RETURN_REDELIVERY' AS category, round(30 + 0.9 * coalesce(t.kg, 0), 2) AS amount,
           CAST(c.delivered_at AS DATE) + 32 AS posted_on
    FROM (SELECT DISTINCT order_id FROM freight_invoice WHERE return_flag
          AND order_id IN (SELECT order_id FROM order_head)) x
    LEFT JOIN tot t ON t.order_id = x.order_id
    LEFT JOIN cur c ON c.order_id = x.order_id
)
SELECT *, CAST(date_trunc('month', posted_on) AS DATE) AS billing_month FROM (SELECT * FROM f UNION ALL SELECT * FROM ret)
