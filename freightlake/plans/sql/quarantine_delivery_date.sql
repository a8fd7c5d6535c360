SELECT order_id, promised_date, internal_deadline, revised_date, scheduled_date,
       CASE WHEN CAST(delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31' THEN delivered_at END AS delivered_at,
       receiver, proof_received, delay_reason, updated_at, delivered_at AS delivered_at_original,
       coalesce(NOT (CAST(delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31'), false) AS invalid_delivery_date
FROM delivery
