"""Spark-native analytics for the sales ledger of a laundry or dry-cleaning shop.

The package prices orders from a price list with bulk discounts, merges order,
payment and catalogue change feeds into the ledger tables, and builds revenue,
garment, receivables, customer and staff reports, receipts and exports.  Every
operator is a function from DataFrames to a DataFrame built from Spark's own
primitives, so Catalyst plans, prunes and parallelises the work.
"""

__all__ = ["session", "schemas"]
