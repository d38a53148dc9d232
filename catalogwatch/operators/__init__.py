"""DataFrame operators: deduplication, pagination rules, comparison and watchlist matching."""
