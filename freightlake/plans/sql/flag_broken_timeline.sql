WITH {{_ranked_events}}
SELECT o.order_id, b.order_id IS NOT NULL AS broken_timeline
FROM order_head o LEFT JOIN broken b ON b.order_id = o.order_id
