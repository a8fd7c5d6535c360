WITH p(phase) AS (VALUES ('OPN'), ('CRD'), ('EXC'))
SELECT p.phase, (SELECT count(DISTINCT order_id) FROM order_phase e WHERE e.phase = p.phase) AS orders,
       (SELECT count(DISTINCT order_id) FROM order_phase e WHERE e.phase = p.phase)
           / greatest((SELECT count(*) FROM order_head), 1) AS share
FROM p
