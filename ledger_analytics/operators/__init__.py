"""Ledger operators: DataFrame functions composed from Spark primitives."""
