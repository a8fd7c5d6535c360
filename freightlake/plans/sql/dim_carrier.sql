SELECT carrier_id, min(carrier_name) AS carrier_name FROM manifest_order
WHERE carrier_id IS NOT NULL GROUP BY carrier_id
