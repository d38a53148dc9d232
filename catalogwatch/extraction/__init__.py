"""Extract product rows from pages and browser tiles, with one module per markup type.

Extraction is a map-side step: pages are parsed where they are read, and only the much smaller
product rows are ever shuffled.
"""
