WITH {{_current_delivery}},
x AS (
    SELECT CAST(delivered_at AS DATE) AS d, promised_date, delay_reason,
           CAST(delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31' AS ok
    FROM cur WHERE delivered_at IS NOT NULL
)
SELECT 'plausible_without_promise' AS "check", count(*) FILTER (WHERE ok AND promised_date IS NULL) AS n FROM x
UNION ALL SELECT 'late_without_reason', count(*) FILTER (WHERE ok AND d > promised_date AND delay_reason IS NULL) FROM x
UNION ALL SELECT 'on_time_with_reason', count(*) FILTER (WHERE ok AND d <= promised_date AND delay_reason IS NOT NULL) FROM x
UNION ALL SELECT 'future_sentinel_without_reason', count(*) FILTER (WHERE d > DATE '2027-12-31' AND delay_reason IS NULL) FROM x
