WITH {{_fact_freight}}
SELECT c.commercial_region, count(*) AS invoices, CAST(sum(ff.gross_freight) AS DOUBLE) / 1000000 AS revenue_millions
FROM ff JOIN city c ON c.city_id = ff.dest_city_id WHERE NOT ff.token_freight GROUP BY c.commercial_region
