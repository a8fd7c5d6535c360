WITH {{_eligible}},
opm AS (SELECT 'orders_per_month' AS "check", CAST(year(requested_at) AS INTEGER) AS year,
               count(*) / count(DISTINCT month(requested_at)) AS observed FROM order_head GROUP BY 2),
otif AS (SELECT 'otif' AS "check", CAST(year(requested_at) AS INTEGER) AS year,
                count(*) FILTER (WHERE on_time) / count(*) AS observed FROM elig GROUP BY 2),
per AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE on_time) AS k
        FROM elig WHERE year(requested_at) = 2020 GROUP BY customer_id HAVING count(*) >= 100),
pc AS (SELECT customer_id, count(*) AS n FROM order_head GROUP BY customer_id),
sc AS (
    SELECT 'lines_per_order' AS "check", CAST((SELECT count(*) / greatest(count(DISTINCT order_id), 1) FROM order_line) AS DOUBLE) AS observed
    UNION ALL SELECT 'total_lines', (SELECT count(*) FROM order_line)
    UNION ALL SELECT 'worst_customer_otif', (SELECT min(k / n) FROM per)
    UNION ALL SELECT 'top_customer_share', (SELECT coalesce(sum(n), 0) FROM (SELECT n FROM pc ORDER BY n DESC LIMIT 5))
                                           / greatest((SELECT count(*) FROM order_head), 1)
    UNION ALL SELECT 'phase_incidence_' || p, (SELECT count(DISTINCT order_id) FROM order_phase WHERE phase = p)
                                              / greatest((SELECT count(*) FROM order_head), 1)
        FROM (VALUES ('OPN'), ('CRD'), ('EXC')) t(p)
    UNION ALL SELECT 'completed_with_date',
        (SELECT CASE WHEN count(*) > 0 THEN count(c.delivered_at) / count(*) END
         FROM order_head o LEFT JOIN cur c ON c.order_id = o.order_id WHERE o.phase IN ('DLV', 'CLS'))
    UNION ALL SELECT 'sentinel_delivery_date',
        (SELECT avg(CASE WHEN CAST(delivered_at AS DATE) <= DATE '1900-01-01' OR CAST(delivered_at AS DATE) >= DATE '2030-01-01'
                THEN 1.0 ELSE 0.0 END) FROM cur WHERE delivered_at IS NOT NULL)
    UNION ALL SELECT 'unpriced_items', (SELECT avg(CASE WHEN unit_price IS NULL THEN 1.0 ELSE 0.0 END) FROM sku)
    UNION ALL SELECT 'orders_without_lines',
        (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.order_id = o.order_id)) / count(*) END FROM order_head o)
    UNION ALL SELECT 'transport_margin',
        (SELECT CASE WHEN r > 0 THEN (r - r * 0.0673 - i - c) / r END FROM
            (SELECT CAST(sum(gross_freight) AS DOUBLE) AS r, CAST(sum(gross_freight - net_freight) AS DOUBLE) AS i FROM freight_invoice),
            (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS c FROM cost_entry WHERE category IN ('FREIGHT_COST', 'RETURN_REDELIVERY')))
),
metrics AS (
    SELECT "check", year, CAST(observed AS DOUBLE) AS observed FROM opm
    UNION ALL SELECT "check", year, CAST(observed AS DOUBLE) FROM otif
    UNION ALL SELECT "check", NULL, CAST(observed AS DOUBLE) FROM sc
),
bands("check", year, low, high) AS (VALUES
    ('orders_per_month', 2020, 6000.0, 9500.0), ('orders_per_month', 2021, 8000.0, 11500.0),
    ('orders_per_month', 2022, 9000.0, 13000.0), ('orders_per_month', 2023, 11000.0, 15000.0),
    ('orders_per_month', 2024, 13000.0, 17500.0), ('orders_per_month', 2025, 15000.0, 19500.0),
    ('orders_per_month', 2026, 16000.0, 21000.0), ('lines_per_order', NULL, 3.0, 7.0),
    ('total_lines', NULL, 4000000.0, 9000000.0), ('otif', 2020, 0.75, 0.90), ('otif', 2021, 0.75, 0.90),
    ('otif', 2022, 0.75, 0.90), ('otif', 2023, 0.75, 0.90), ('otif', 2024, 0.80, 0.93), ('otif', 2025, 0.93, 0.99),
    ('otif', 2026, 0.94, 0.99), ('worst_customer_otif', NULL, 0.45, 0.62), ('top_customer_share', NULL, 0.50, 0.75),
    ('phase_incidence_OPN', NULL, 0.999, 1.0), ('phase_incidence_CRD', NULL, 0.60, 0.95),
    ('phase_incidence_EXC', NULL, 0.10, 0.90), ('completed_with_date', NULL, 0.99, 1.0),
    ('sentinel_delivery_date', NULL, 0.001, 0.02), ('unpriced_items', NULL, 0.005, 0.03),
    ('orders_without_lines', NULL, 0.0, 0.005), ('transport_margin', NULL, 0.35, 0.60))
SELECT b."check", CAST(b.year AS INTEGER) AS year, m.observed, CAST(b.low AS DOUBLE) AS low, CAST(b.high AS DOUBLE) AS high,
       coalesce(m.observed BETWEEN b.low AND b.high, false) AS passed
FROM bands b LEFT JOIN metrics m ON m."check" = b."check" AND m.year IS NOT DISTINCT FROM b.year
