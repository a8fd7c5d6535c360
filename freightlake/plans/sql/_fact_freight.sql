ff_roll AS (
    SELECT order_id, min(carrier_id) AS carrier_id, min(vehicle_type) AS vehicle_type
    FROM manifest_order GROUP BY order_id
),
ff_veh AS (
    SELECT vehicle_type, CAST(row_number() OVER (ORDER BY vehicle_type) AS INTEGER) AS vehicle_key
    FROM (SELECT DISTINCT vehicle_type FROM manifest_order WHERE vehicle_type IS NOT NULL)
),
ff_qty AS (SELECT order_id, sum(quantity) AS quantity FROM order_line GROUP BY order_id),
bases(commercial_region, base, rpos) AS (VALUES ('SP_CAPITAL', 0.9, 1), ('SP_INTERIOR', 1.1, 2),
    ('SOUTHEAST', 1.4, 3), ('SOUTH', 1.8, 4), ('NORTHEAST', 2.6, 5), ('NORTH_CENTER', 3.2, 6)),
factors(dest_type, factor, dpos) AS (VALUES ('STORE', 1.15, 1), ('BASE', 0.85, 2),
    ('DISTRIBUTOR', 0.95, 3), ('REP', 1.05, 4)),
targets AS (
    SELECT (rpos - 1) * 4 + dpos AS target_key, commercial_region, dest_type,
           round(CAST(base AS DECIMAL(8,3)) * CAST(factor AS DECIMAL(8,3)), 3) AS target_per_kg
    FROM bases, factors
),
ff AS (
    SELECT i.invoice_id,
           CAST(strftime(i.invoice_date, '%Y%m%d') AS INTEGER) AS invoice_key,
           CAST(strftime(i.billing_month, '%Y%m%d') AS INTEGER) AS billing_month_key,
           i.customer_id, o.dest_city_id, o.mode, o.dest_type, o.budget_value,
           r.carrier_id, v.vehicle_key,
           CASE WHEN i.billed_weight_kg >= 0 AND i.billed_weight_kg < 30 THEN 1
                WHEN i.billed_weight_kg >= 30 AND i.billed_weight_kg < 100 THEN 2
                WHEN i.billed_weight_kg >= 100 AND i.billed_weight_kg < 300 THEN 3
                WHEN i.billed_weight_kg >= 300 AND i.billed_weight_kg < 1000 THEN 4
                WHEN i.billed_weight_kg >= 1000 THEN 5 END AS weight_band_key,
           t.target_key, i.order_id, i.gross_freight, i.net_freight,
           i.gross_freight - i.net_freight AS icms, i.billed_weight_kg, q.quantity,
           i.gross_freight <= 0.05 AS token_freight, i.return_flag,
           CAST(year(i.billing_month) AS INTEGER) AS year
    FROM freight_invoice i
    JOIN order_head o ON o.order_id = i.order_id
    LEFT JOIN ff_qty q ON q.order_id = i.order_id
    LEFT JOIN ff_roll r ON r.order_id = i.order_id
    LEFT JOIN ff_veh v ON v.vehicle_type = r.vehicle_type
    LEFT JOIN city c ON c.city_id = o.dest_city_id
    LEFT JOIN targets t ON t.commercial_region = c.commercial_region AND t.dest_type = o.dest_type
)
