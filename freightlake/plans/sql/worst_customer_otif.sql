WITH {{_eligible}},
per AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE on_time) AS k
        FROM elig WHERE year(requested_at) = 2020 GROUP BY customer_id HAVING count(*) >= 100)
SELECT min(k / n) AS worst_otif, count(*) AS customers FROM per
