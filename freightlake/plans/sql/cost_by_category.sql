SELECT category, count(*) AS entries, sum(amount) AS total FROM cost_entry GROUP BY category
