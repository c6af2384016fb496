"""Readers for the ledger tables."""

from ledgerline.sources.tables import Ledger, SchemaMismatch, read_table, table_path

__all__ = ["Ledger", "SchemaMismatch", "read_table", "table_path"]
