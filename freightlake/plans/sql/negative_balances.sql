WITH b AS (SELECT sku_id, sum(quantity) AS s FROM stock_move GROUP BY sku_id)
SELECT count(*) AS items, count(*) FILTER (WHERE s < 0) AS negative,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE s < 0) / count(*) END AS pct
FROM b
