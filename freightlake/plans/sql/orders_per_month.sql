SELECT CAST(year(requested_at) AS INTEGER) AS year, count(*) AS orders, count(DISTINCT month(requested_at)) AS months,
       count(*) / count(DISTINCT month(requested_at)) AS mean_per_month
FROM order_head GROUP BY 1
