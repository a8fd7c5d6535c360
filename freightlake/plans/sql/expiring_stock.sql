-- Lots are taken one after the other: each ships what the item's pace still allows before it expires.
WITH RECURSIVE on_hand AS (
  SELECT sku_id, snapshot_date AS d, sum(balance) AS balance FROM stock_snapshot
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshot) GROUP BY ALL HAVING sum(balance) > 0),
lines AS (
  SELECT r.*, d, balance, sum(quantity) OVER (PARTITION BY sku_id ORDER BY received_on DESC, receipt_line_id DESC) AS upto
  FROM receipt_line r JOIN on_hand USING (sku_id) WHERE received_on <= d),
lots AS (
  SELECT sku_id, d, lot_code, CASE WHEN expiry_date <= DATE '2040-01-01' THEN expiry_date END AS expiry, sum(least(upto, balance) - (upto - quantity)) AS units
  FROM lines WHERE upto - quantity < balance AND quantity > 0 GROUP BY ALL),
issued AS (
  SELECT sku_id, -sum(quantity) AS n FROM stock_move, (SELECT max(snapshot_date) AS d FROM stock_snapshot)
  WHERE move_type = 'OUT' AND moved_at >= d - INTERVAL 180 DAY AND moved_at < d GROUP BY sku_id),
numbered AS (
  SELECT l.*, row_number() OVER (PARTITION BY sku_id ORDER BY expiry NULLS LAST, lot_code NULLS LAST) AS k,
         greatest(0, floor(coalesce(n, 0) * (expiry - d) / 180)) AS most
  FROM lots l LEFT JOIN issued USING (sku_id)),
walk AS (
  SELECT *, CASE WHEN expiry IS NULL THEN units ELSE least(units, most) END AS shipped, 0::HUGEINT AS shipped_before FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.*, CASE WHEN n.expiry IS NULL THEN w.shipped + n.units ELSE least(w.shipped + n.units, n.most) END, w.shipped
  FROM walk w JOIN numbered n ON n.sku_id = w.sku_id AND n.k = w.k + 1)
SELECT sku_id, lot_code, expiry AS expiry_date, units, expiry < d AS expired, (shipped_before + units - shipped)::BIGINT AS unsold,
       (shipped_before + units - shipped)::BIGINT * unit_price AS unsold_value
FROM walk LEFT JOIN sku USING (sku_id)
