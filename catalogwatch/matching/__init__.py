"""Entity resolution for products and brands across different ids, names and spellings."""
