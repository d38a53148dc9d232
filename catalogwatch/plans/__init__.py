"""Crawl plans: the page URLs and start URLs that a fetcher should visit."""
