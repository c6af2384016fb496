"""Column expressions shared by the ledger jobs: money, time and JSON payloads."""
