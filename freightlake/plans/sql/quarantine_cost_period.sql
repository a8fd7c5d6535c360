SELECT cost_id, customer_id, category, order_id, amount,
       CASE WHEN ok THEN billing_month END AS billing_month,
       CASE WHEN ok THEN posted_on END AS posted_on, description,
       billing_month AS billing_month_original, posted_on AS posted_on_original,
       coalesce(NOT ok, false) AS invalid_period
FROM (SELECT *, billing_month BETWEEN DATE '2019-01-01' AND DATE '2027-12-31' AS ok FROM cost_entry)
