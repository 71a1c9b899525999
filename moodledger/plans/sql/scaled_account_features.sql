-- with: accounts
SELECT * FROM acct_scaled
