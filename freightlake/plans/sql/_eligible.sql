{{_current_delivery}},
elig AS (
    SELECT o.order_id, o.customer_id, o.requested_at, CAST(c.delivered_at AS DATE) <= c.promised_date AS on_time
    FROM order_head o JOIN cur c ON c.order_id = o.order_id
    WHERE c.delivered_at IS NOT NULL AND c.promised_date IS NOT NULL
      AND CAST(c.delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31'
)
