SELECT s.sku_id, s.owner_id, p.code AS owner_code, s.sku_code, s.description, s.product_group, s.brand,
       s.category, s.weight_kg, s.height_cm * s.width_cm * s.length_cm * 0.000001 AS unit_m3,
       s.issue_multiple, s.unit_price, s.unit_price IS NULL AS missing_price
FROM sku s JOIN party p ON p.party_id = s.owner_id
