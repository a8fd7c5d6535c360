WITH i AS (SELECT sum(gross_freight) AS revenue, sum(gross_freight - net_freight) AS icms FROM freight_invoice),
c AS (SELECT coalesce(sum(amount), 0) AS cost FROM cost_entry WHERE category IN ('FREIGHT_COST', 'RETURN_REDELIVERY'))
SELECT i.revenue, c.cost,
       CASE WHEN i.revenue > 0 THEN (CAST(i.revenue AS DOUBLE) - CAST(i.revenue AS DOUBLE) * 0.0673
            - CAST(i.icms AS DOUBLE) - CAST(c.cost AS DOUBLE)) / CAST(i.revenue AS DOUBLE) END AS ratio
FROM i, c
