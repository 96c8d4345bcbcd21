WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY acct_id, updated_at
        ORDER BY sales DESC NULLS LAST, discount DESC NULLS LAST, state DESC NULLS LAST,
                 name DESC NULLS LAST) AS place
    FROM accounts
)
SELECT acct_id, name, sales, discount, state, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY acct_id ORDER BY updated_at NULLS FIRST) AS valid_to
FROM ranked WHERE place = 1
