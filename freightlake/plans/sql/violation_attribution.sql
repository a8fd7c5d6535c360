WITH {{_current_delivery}},
{{_ranked_events}}
SELECT count(*) AS orders_out_of_order,
       count(*) FILTER (WHERE c.delivered_at IS NOT NULL
                        AND NOT (CAST(c.delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31'))
           AS with_implausible_date,
       count(*) FILTER (WHERE CAST(c.delivered_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2027-12-31')
           AS with_plausible_date
FROM broken b LEFT JOIN cur c ON c.order_id = b.order_id
