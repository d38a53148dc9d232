"""Readers for crawl tables and files, and writers for publishing results."""
