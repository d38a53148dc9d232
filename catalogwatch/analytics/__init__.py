"""Analytics on the snapshot history: discounts, prices, assortments and data quality.

Window functions here run over one product in one listing, or over one row per snapshot, so window
partition size is bounded by the listing's number of runs, regardless of how large the listing is.
"""
