ev AS (SELECT DISTINCT * FROM order_phase),
ev_rank AS (
    SELECT *, CASE phase WHEN 'OPN' THEN 1 WHEN 'CHK' THEN 2 WHEN 'CRD' THEN 3 WHEN 'PLN' THEN 4
                         WHEN 'EXC' THEN 5 WHEN 'CNF' THEN 6 WHEN 'DSP' THEN 7 WHEN 'RTE' THEN 8
                         WHEN 'DLV' THEN 9 WHEN 'CLS' THEN 10 END AS rk
    FROM ev
),
ev_seq AS (
    SELECT *,
           lag(entered_at) OVER w AS prev_entered,
           lead(entered_at) OVER w AS next_entered,
           lead(event_id) OVER w AS next_event,
           coalesce(entered_at < lag(entered_at) OVER w, false) AS violation
    FROM ev_rank
    WINDOW w AS (PARTITION BY order_id ORDER BY rk NULLS FIRST, entered_at, event_id)
),
broken AS (SELECT DISTINCT order_id FROM ev_seq WHERE violation)
