"""Report plans and the jobs that read, compute and store ledger tables end to end."""
