WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY acct_id
            ORDER BY updated_at DESC, sales DESC NULLS LAST, name DESC NULLS LAST,
                     discount DESC NULLS LAST, state DESC NULLS LAST) AS rn
        FROM accounts) WHERE rn = 1
)
SELECT acct_id, name, sales, discount, state, updated_at FROM latest
