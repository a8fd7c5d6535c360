SELECT CAST(row_number() OVER (ORDER BY delay_reason) AS INTEGER) AS reason_key, delay_reason
FROM (SELECT DISTINCT delay_reason FROM delivery WHERE delay_reason IS NOT NULL)
