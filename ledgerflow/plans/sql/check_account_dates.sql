SELECT accountid, opendate, closeddate FROM core_accounts WHERE closeddate < opendate
