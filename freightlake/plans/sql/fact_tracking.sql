WITH {{_fact_tracking}}
SELECT line_id, order_id, customer_id, sku_id, dest_city_id, mode, delay_reason, request_key, promise_key,
       deadline_key, delivery_key, carrier_id, vehicle_key, quantity, line_value, weight_kg, m3, days_late,
       delivered, on_time, invalid_delivery_date, broken_timeline, year
FROM ft
