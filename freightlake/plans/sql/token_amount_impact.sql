SELECT count(*) AS invoices, count(*) FILTER (WHERE gross_freight <= 0.05) AS token,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE gross_freight <= 0.05) / count(*) END AS token_pct,
       avg(CAST(gross_freight AS DOUBLE)) AS mean_ticket,
       avg(CAST(gross_freight AS DOUBLE)) FILTER (WHERE gross_freight > 0.05) AS mean_ticket_non_token
FROM freight_invoice
