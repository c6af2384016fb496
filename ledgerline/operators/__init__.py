"""DataFrame operators of the ledger: valuation, posting, aggregates, the log lifecycle,
balances, checks and activity metrics."""
