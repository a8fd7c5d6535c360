cur AS (
    SELECT * FROM delivery
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
cur_clean AS (
    SELECT *,
           CASE WHEN CAST(delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31'
                THEN delivered_at END AS clean_delivered_at,
           coalesce(NOT (CAST(delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31'),
                    false) AS invalid_date
    FROM cur
)
