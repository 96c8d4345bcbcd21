SELECT DISTINCT acct_id, name, sales, discount, state, updated_at FROM accounts
