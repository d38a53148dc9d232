"""Column functions for parsing and normalising text, prices, timestamps, URLs, JSON and markup."""
