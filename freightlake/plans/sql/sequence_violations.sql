WITH {{_ranked_events}}
SELECT phase, count(*) AS violations, count(DISTINCT order_id) AS orders
FROM ev_seq WHERE violation GROUP BY phase
