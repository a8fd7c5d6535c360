WITH {{_fact_margin}}
SELECT op_type, source_id, return_cost, billing_month_key, invoice_key, customer_id, mode, dest_city_id,
       vehicle_key, order_id, revenue, revenue_tax, icms, total_tax, variable_cost, cost_and_tax, margin,
       weight_kg, goods_value, token_freight, year
FROM fact_margin
