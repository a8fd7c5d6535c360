SELECT CAST(row_number() OVER (ORDER BY vehicle_type) AS INTEGER) AS vehicle_key, vehicle_type
FROM (SELECT DISTINCT vehicle_type FROM manifest_order WHERE vehicle_type IS NOT NULL)
