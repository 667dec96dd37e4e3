"""Structured Streaming jobs: keep the ledger and daily revenue current."""
