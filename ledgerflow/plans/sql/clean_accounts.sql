SELECT * FROM clean_accounts
