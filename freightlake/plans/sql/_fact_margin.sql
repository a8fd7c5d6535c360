fm_roll AS (
    SELECT order_id, min(vehicle_type) AS vehicle_type FROM manifest_order GROUP BY order_id
),
fm_veh AS (
    SELECT vehicle_type, CAST(row_number() OVER (ORDER BY vehicle_type) AS INTEGER) AS vehicle_key
    FROM (SELECT DISTINCT vehicle_type FROM manifest_order WHERE vehicle_type IS NOT NULL)
),
fm_cost AS (
    SELECT order_id, sum(amount) AS cost FROM cost_entry
    WHERE category = 'FREIGHT_COST' GROUP BY order_id
),
fm_ce AS (
    SELECT *,
           CASE WHEN billing_month BETWEEN DATE '2019-01-01' AND DATE '2027-12-31' THEN billing_month END AS bm,
           CASE WHEN billing_month BETWEEN DATE '2019-01-01' AND DATE '2027-12-31' THEN posted_on END AS po
    FROM cost_entry
),
fm AS (
    SELECT 1 AS op_type, i.invoice_id AS source_id, false AS return_cost,
           CAST(strftime(i.billing_month, '%Y%m%d') AS INTEGER) AS billing_month_key,
           CAST(strftime(i.invoice_date, '%Y%m%d') AS INTEGER) AS invoice_key,
           i.customer_id, o.mode, o.dest_city_id, v.vehicle_key, i.order_id,
           CAST(i.gross_freight AS DECIMAL(38,6)) AS revenue,
           CAST(i.gross_freight AS DECIMAL(38,6)) * 0.0673 AS revenue_tax,
           CAST(i.gross_freight - i.net_freight AS DECIMAL(38,6)) AS icms,
           CAST(coalesce(f.cost, 0) AS DECIMAL(38,6)) AS variable_cost,
           i.billed_weight_kg AS weight_kg, o.budget_value AS goods_value,
           i.gross_freight <= 0.05 AS token_freight,
           coalesce(CAST(year(i.billing_month) AS INTEGER), -1) AS year
    FROM freight_invoice i
    JOIN order_head o ON o.order_id = i.order_id
    LEFT JOIN fm_cost f ON f.order_id = i.order_id
    LEFT JOIN fm_roll r ON r.order_id = i.order_id
    LEFT JOIN fm_veh v ON v.vehicle_type = r.vehicle_type
    UNION ALL
    SELECT 1, c.cost_id, true,
           coalesce(CAST(strftime(c.bm, '%Y%m%d') AS INTEGER), -1),
           coalesce(CAST(strftime(c.po, '%Y%m%d') AS INTEGER), -1),
           c.customer_id, o.mode, o.dest_city_id, NULL, c.order_id,
           CAST(0 AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6)),
           CAST(c.amount AS DECIMAL(38,6)), NULL, NULL, false,
           coalesce(CAST(year(c.bm) AS INTEGER), -1)
    FROM fm_ce c JOIN order_head o ON o.order_id = c.order_id
    WHERE c.category = 'RETURN_REDELIVERY'
),
fact_margin AS (
    SELECT *, revenue_tax + icms AS total_tax, revenue_tax + icms + variable_cost AS cost_and_tax,
           revenue - revenue_tax - icms - variable_cost AS margin
    FROM fm
)
