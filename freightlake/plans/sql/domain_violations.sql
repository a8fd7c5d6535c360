SELECT 'tax_id_not_14_digits' AS "check", count(*) AS n FROM party
    WHERE tax_id IS NOT NULL AND NOT regexp_full_match(tax_id, '[0-9]{14}')
UNION ALL SELECT 'postcode_not_8_digits', count(*) FROM order_head
    WHERE postcode IS NOT NULL AND NOT regexp_full_match(postcode, '[0-9]{8}')
UNION ALL SELECT 'contract_otif_out_of_range', count(*) FROM party
    WHERE contract_otif < 0 OR contract_otif > 1
UNION ALL SELECT 'measure_not_positive', count(*) FROM sku
    WHERE coalesce(height_cm <= 0, false) OR coalesce(width_cm <= 0, false)
       OR coalesce(length_cm <= 0, false) OR coalesce(weight_kg <= 0, false)
