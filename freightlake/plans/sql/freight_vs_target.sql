WITH {{_fact_freight}}
SELECT t.commercial_region, t.dest_type, ff.weight_band_key AS band_key, count(*) AS invoices,
       sum(ff.gross_freight) AS revenue, sum(ff.billed_weight_kg) AS weight_kg,
       CAST(sum(ff.gross_freight) AS DOUBLE) / CAST(sum(ff.billed_weight_kg) AS DOUBLE) AS realised_per_kg,
       t.target_per_kg,
       CAST(sum(ff.gross_freight) AS DOUBLE) / CAST(sum(ff.billed_weight_kg) AS DOUBLE) / CAST(t.target_per_kg AS DOUBLE) AS ratio
FROM ff JOIN targets t ON t.target_key = ff.target_key
WHERE NOT ff.token_freight AND ff.billed_weight_kg > 0
GROUP BY t.commercial_region, t.dest_type, ff.weight_band_key, t.target_per_kg
