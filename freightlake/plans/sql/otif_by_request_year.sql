WITH {{_eligible}}
SELECT CAST(year(requested_at) AS INTEGER) AS year, count(*) AS orders, count(*) FILTER (WHERE on_time) AS on_time,
       count(*) FILTER (WHERE on_time) / count(*) AS otif
FROM elig GROUP BY 1
