-- Each receipt line takes a stretch of the item's units, newest first; the balance covers those from 0 on.
WITH on_hand AS (
  SELECT sku_id, snapshot_date AS d, sum(balance) AS balance FROM stock_snapshot
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshot) GROUP BY ALL HAVING sum(balance) > 0),
lines AS (
  SELECT sku_id, received_on, d, balance, quantity,
         sum(quantity) OVER (PARTITION BY sku_id ORDER BY received_on DESC, receipt_line_id) AS upto
  FROM receipt_line JOIN on_hand USING (sku_id) WHERE received_on <= d),
placed AS (
  SELECT sku_id, greatest(0, least(upto, balance) - (upto - quantity)) AS units,
         CASE WHEN received_on <= d - INTERVAL 12 MONTH THEN '12M_PLUS' WHEN received_on <= d - INTERVAL 9 MONTH THEN '9_12M'
              WHEN received_on <= d - INTERVAL 6 MONTH THEN '6_9M' WHEN received_on <= d - INTERVAL 3 MONTH THEN '3_6M' ELSE 'UNDER_3M' END AS band
  FROM lines
  UNION ALL
  SELECT sku_id, balance - coalesce((SELECT sum(quantity) FROM receipt_line r WHERE r.sku_id = o.sku_id AND received_on <= d), 0), 'UNKNOWN' FROM on_hand o)
SELECT p.sku_id, band, owner_id AS customer_id, sum(units) AS units, sum(units) * any_value(unit_price) AS value,
       CASE WHEN band = 'UNDER_3M' THEN 0 ELSE
         (SELECT max_by(s.value, effective_from) FROM setting s WHERE kind = 'PARAMETER' AND key = 'aging_' || lower(band)) END AS surcharge_rate
FROM placed p LEFT JOIN sku USING (sku_id) WHERE units > 0 GROUP BY p.sku_id, band, owner_id
