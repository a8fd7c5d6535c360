WITH versions AS (SELECT DISTINCT * FROM delivery),
marked AS (
  SELECT *, lag(order_id) OVER w IS NULL
            OR lag(promised_date) OVER w IS DISTINCT FROM promised_date
            OR lag(revised_date) OVER w IS DISTINCT FROM revised_date
            OR lag(delivered_at) OVER w IS DISTINCT FROM delivered_at
            OR lag(delay_reason) OVER w IS DISTINCT FROM delay_reason AS starts
  FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY updated_at))
SELECT order_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, row_number() OVER w AS version,
       promised_date, revised_date, delivered_at, delay_reason, lead(updated_at) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
