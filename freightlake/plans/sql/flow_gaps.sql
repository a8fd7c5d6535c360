WITH done AS (SELECT * FROM order_head WHERE phase IN ('DLV', 'CLS'))
SELECT 'delivered_without_delivery' AS "check",
       (SELECT count(DISTINCT order_id) FROM done d
        WHERE NOT EXISTS (SELECT 1 FROM delivery x WHERE x.order_id = d.order_id)) AS n
UNION ALL SELECT 'vehicle_delivery_without_manifest',
       (SELECT count(DISTINCT order_id) FROM done d
        WHERE (d.mode IS NULL OR d.mode <> 'PICKUP')
          AND NOT EXISTS (SELECT 1 FROM manifest_order m WHERE m.order_id = d.order_id))
