SELECT upper(trim(state)) AS state, max(discount) AS max_discount FROM accounts GROUP BY 1
