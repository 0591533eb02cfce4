SELECT accountid, balancedate, balance FROM core_balances
