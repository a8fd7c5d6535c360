WITH {{_ranked_events}},
top AS (
    SELECT order_id, phase AS current_phase FROM ev_rank
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rk DESC NULLS LAST, phase DESC) = 1
)
SELECT t.current_phase AS phase, count(*) AS orders,
       count(*) FILTER (WHERE o.phase IS DISTINCT FROM t.current_phase) AS header_disagrees
FROM top t LEFT JOIN order_head o ON o.order_id = t.order_id
GROUP BY t.current_phase
