SELECT 'sku_without_owner' AS "check", count(*) AS n FROM sku s
    WHERE s.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = s.owner_id)
UNION ALL SELECT 'line_without_sku', count(*) FROM order_line l
    WHERE l.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sku s WHERE s.sku_id = l.sku_id)
UNION ALL SELECT 'line_without_order', count(*) FROM order_line l
    WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_head o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'order_without_city', count(*) FROM order_head o
    WHERE o.dest_city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = o.dest_city_id)
UNION ALL SELECT 'phase_without_order', count(*) FROM order_phase e
    WHERE e.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_head o WHERE o.order_id = e.order_id)
