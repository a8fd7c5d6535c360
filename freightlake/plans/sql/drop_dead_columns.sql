SELECT sku_id, owner_id, sku_code, customer_sku_code, description, product_group, brand, category,
       height_cm, width_cm, length_cm, weight_kg, issue_multiple, unit_price, active
FROM sku
