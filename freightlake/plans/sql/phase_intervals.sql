WITH {{_ranked_events}}
SELECT event_id, order_id, phase, entered_at,
       CASE WHEN next_event IS NOT NULL THEN next_entered WHEN phase = 'DLV' THEN entered_at END AS derived_exit,
       exited_at AS stored_exit
FROM ev_seq
