{{_current_delivery}},
{{_ranked_events}},
roll AS (
    SELECT order_id, min(carrier_id) AS carrier_id, min(vehicle_type) AS vehicle_type
    FROM manifest_order GROUP BY order_id
),
veh AS (
    SELECT vehicle_type, CAST(row_number() OVER (ORDER BY vehicle_type) AS INTEGER) AS vehicle_key
    FROM (SELECT DISTINCT vehicle_type FROM manifest_order WHERE vehicle_type IS NOT NULL)
),
ft AS (
    SELECT l.line_id, l.order_id, o.customer_id, l.sku_id, o.dest_city_id, o.mode, c.delay_reason,
           CAST(strftime(o.requested_at, '%Y%m%d') AS INTEGER) AS request_key,
           CAST(strftime(c.promised_date, '%Y%m%d') AS INTEGER) AS promise_key,
           CAST(strftime(c.internal_deadline, '%Y%m%d') AS INTEGER) AS deadline_key,
           CAST(strftime(c.clean_delivered_at, '%Y%m%d') AS INTEGER) AS delivery_key,
           r.carrier_id, v.vehicle_key, l.quantity, l.line_value,
           l.quantity * s.weight_kg AS weight_kg,
           l.quantity * (s.height_cm * s.width_cm * s.length_cm * 0.000001) AS m3,
           coalesce(greatest(0, date_diff('day', c.promised_date, CAST(c.clean_delivered_at AS DATE))), 0)
               AS days_late,
           c.clean_delivered_at IS NOT NULL AS delivered,
           CAST(c.clean_delivered_at AS DATE) <= c.promised_date AS on_time,
           coalesce(c.invalid_date, false) AS invalid_delivery_date,
           b.order_id IS NOT NULL AS broken_timeline,
           CAST(year(o.requested_at) AS INTEGER) AS year
    FROM order_line l
    JOIN order_head o ON o.order_id = l.order_id
    JOIN sku s ON s.sku_id = l.sku_id
    LEFT JOIN cur_clean c ON c.order_id = l.order_id
    LEFT JOIN roll r ON r.order_id = l.order_id
    LEFT JOIN veh v ON v.vehicle_type = r.vehicle_type
    LEFT JOIN broken b ON b.order_id = l.order_id
),
cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
           CAST(year(d) AS INTEGER) AS year, strftime(d, '%Y-%m') AS year_month
    FROM range(DATE '2019-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
)
