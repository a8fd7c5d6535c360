SELECT count(DISTINCT snapshot_date) AS dates, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT date_trunc('month', snapshot_date)) AS months
FROM stock_snapshot
