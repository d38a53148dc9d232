"""Structured Streaming jobs that incrementally update result tables as crawl data arrives.

Every job takes input streams and a :class:`~catalogwatch.sources.store.Store`, and returns a stream writer
for the caller to start with a trigger of their choice. The checkpoint is kept inside the store, and each
micro-batch is committed as a single load, so a restart neither loses nor duplicates rows.

By default late rows are never dropped, and state holds one small entry for every key seen; use the
RocksDB state store on a cluster. Jobs keyed by fetch or run have an unbounded key space, so they
accept a ``max_delay`` that bounds their state with a watermark.
"""
