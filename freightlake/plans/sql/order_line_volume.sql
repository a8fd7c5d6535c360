SELECT count(*) AS lines, count(DISTINCT order_id) AS orders_with_lines,
       count(*) / greatest(count(DISTINCT order_id), 1) AS lines_per_order
FROM order_line
