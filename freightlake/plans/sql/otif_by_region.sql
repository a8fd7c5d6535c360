WITH {{_fact_tracking}},
x AS (SELECT c.commercial_region, count(DISTINCT ft.order_id) AS orders,
             count(DISTINCT ft.order_id) FILTER (WHERE on_time) AS k,
             count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date) AS d
      FROM ft JOIN city c ON c.city_id = ft.dest_city_id GROUP BY c.commercial_region)
SELECT commercial_region, orders,
       CAST(round(CAST(k AS DECIMAL(38,10)) * 100 / nullif(d, 0), 1) AS DECIMAL(5,1)) AS otif_pct
FROM x
