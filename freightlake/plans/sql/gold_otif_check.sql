WITH {{_fact_tracking}},
o AS (
    SELECT c.year,
           count(DISTINCT ft.order_id) FILTER (WHERE on_time)
               / nullif(count(DISTINCT ft.order_id) FILTER (WHERE delivered AND NOT invalid_delivery_date), 0) AS otif
    FROM ft JOIN cal c ON c.date_key = ft.promise_key GROUP BY c.year
),
b(year, low, high) AS (VALUES (2020, 0.75, 0.90), (2021, 0.75, 0.90), (2022, 0.75, 0.90), (2023, 0.75, 0.90),
                              (2024, 0.80, 0.93), (2025, 0.93, 0.99), (2026, 0.94, 0.99))
SELECT b.year, o.otif AS observed, CAST(b.low AS DOUBLE) AS low, CAST(b.high AS DOUBLE) AS high,
       coalesce(o.otif BETWEEN b.low AND b.high, false) AS passed
FROM b LEFT JOIN o ON o.year = b.year
