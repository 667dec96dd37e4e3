"""Readers for the ledger snapshot, its change feeds and the price list."""
