"""ledgerline: an account ledger and its reports on Spark DataFrames.

Credits and debits are posted to user balances in order, overdrafts are refused
and every attempt is written to a JSON audit log. Daily sums per country and
operation type are kept as a day-partitioned table, reports convert turnover and
commission to the base currency with subtotals, and the audit log is migrated to
day partitions, deduplicated and expired. Everything is expressed with the
DataFrame API and Structured Streaming over Parquet; money is always decimal.
"""

__all__ = ["schemas", "session"]
