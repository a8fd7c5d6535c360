SELECT 'pickup_on_manifest' AS "check",
       (SELECT count(DISTINCT m.order_id) FROM manifest_order m JOIN order_head o ON o.order_id = m.order_id
        WHERE o.mode = 'PICKUP') AS n
UNION ALL SELECT 'sku_owned_by_non_customer',
       (SELECT count(*) FROM sku s JOIN party p ON p.party_id = s.owner_id WHERE p.party_type <> 'CUSTOMER')
