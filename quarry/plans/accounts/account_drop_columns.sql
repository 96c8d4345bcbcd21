SELECT acct_id, name, state, updated_at FROM accounts
