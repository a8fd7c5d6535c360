SELECT l.order_id, count(*) AS lines,
       sum(coalesce(l.quantity * s.unit_price, 0)) AS order_value,
       sum(coalesce(l.quantity * s.weight_kg, 0)) AS weight_kg,
       sum(coalesce(l.quantity * (s.height_cm * s.width_cm * s.length_cm * 0.000001), 0)) AS m3
FROM order_line l JOIN sku s ON s.sku_id = l.sku_id GROUP BY l.order_id
