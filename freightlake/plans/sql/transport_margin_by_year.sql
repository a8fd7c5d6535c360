WITH i AS (SELECT year(billing_month) AS year, sum(gross_freight) AS revenue, sum(gross_freight - net_freight) AS icms
           FROM freight_invoice GROUP BY 1),
c AS (SELECT year(billing_month) AS year, sum(amount) AS cost FROM cost_entry
      WHERE category IN ('FREIGHT_COST', 'RETURN_REDELIVERY') GROUP BY 1)
SELECT CAST(i.year AS INTEGER) AS year,
       CAST(round(CAST(i.revenue AS DECIMAL(30,6)) / 1000000, 2) AS DECIMAL(20,2)) AS revenue_millions,
       CAST(round(CAST(i.revenue - i.revenue * 0.0673 - i.icms - c.cost AS DECIMAL(30,6))
                  / CAST(i.revenue AS DECIMAL(30,6)), 3) AS DECIMAL(10,3)) AS margin_ratio
FROM i JOIN c ON c.year = i.year WHERE i.year BETWEEN 2020 AND 2026
