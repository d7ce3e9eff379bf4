"""Readers, current-row reduction of raw deliveries, CSV record parsing and table writers."""
from vintage.sources.ledger import (
    LEDGER_SCHEMA,
    current_ledger,
    ledger_as_of,
    read_ledger,
    scan_transactions,
)
from vintage.sources.panel import COUNTS_SCHEMA, current_panel, read_monthly_counts
from vintage.sources.tables import read_table, shared_dir, table_path, write_table

__all__ = [
    "COUNTS_SCHEMA",
    "LEDGER_SCHEMA",
    "current_ledger",
    "current_panel",
    "ledger_as_of",
    "read_ledger",
    "read_monthly_counts",
    "read_table",
    "scan_transactions",
    "shared_dir",
    "table_path",
    "write_table",
]
