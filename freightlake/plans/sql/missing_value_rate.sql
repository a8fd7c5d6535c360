SELECT count(*) AS items, count(*) FILTER (WHERE unit_price IS NULL) AS missing,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE unit_price IS NULL) / count(*) END AS pct
FROM sku
