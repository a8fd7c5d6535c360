tot AS (
    SELECT l.order_id, sum(coalesce(l.quantity * s.weight_kg, 0)) AS kg,
           CAST(sum(coalesce(l.quantity * (s.height_cm * s.width_cm * s.length_cm * 0.000001), 0)) AS DECIMAL(30,12)) AS m3
    FROM order_line l JOIN sku s ON s.sku_id = l.sku_id GROUP BY l.order_id
),
rated_base AS (
    SELECT o.order_id, o.mode, c.state,
           round(greatest(CAST(coalesce(t.kg, 0) AS DECIMAL(30,12)), coalesce(t.m3, 0) * 300), 3) AS chargeable_kg
    FROM order_head o LEFT JOIN tot t ON t.order_id = o.order_id LEFT JOIN city c ON c.city_id = o.dest_city_id
    WHERE o.phase IN ('DLV', 'CLS')
),
rated_gross AS (
    SELECT *, CASE WHEN mode = 'PICKUP' THEN 0.01 ELSE greatest(18, chargeable_kg * 1.5) END AS g,
           CASE WHEN state = 'SP' THEN 0.12 ELSE 0.07 END AS tax
    FROM rated_base
),
rated AS (
    SELECT order_id, mode, chargeable_kg, round(g, 2) AS gross, round(g - g * tax, 2) AS net FROM rated_gross
)
