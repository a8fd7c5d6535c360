SELECT order_id, min(carrier_id) AS carrier_id, min(vehicle_type) AS vehicle_type,
       count(DISTINCT manifest_id) AS manifests
FROM manifest_order GROUP BY order_id
