SELECT * FROM dim_account
