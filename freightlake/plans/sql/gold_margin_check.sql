WITH {{_fact_margin}},
m AS (SELECT CAST(sum(margin) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS observed
      FROM fact_margin WHERE op_type = 1)
SELECT 1 AS op_type, observed, 0.35 AS low, 0.60 AS high, coalesce(observed BETWEEN 0.35 AND 0.60, false) AS passed FROM m
