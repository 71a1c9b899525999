-- with: accounts
SELECT * FROM acct_features
