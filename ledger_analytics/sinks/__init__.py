"""Writers: ledger snapshots, quarantine tables, CSV and JSON exports."""
