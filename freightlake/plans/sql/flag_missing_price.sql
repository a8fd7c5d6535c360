SELECT *, unit_price IS NULL AS missing_price FROM sku
