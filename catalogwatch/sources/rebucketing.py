"""Rebucketing of growing tables, to keep each bucket small enough for a single task."""

from dataclasses import replace

from catalogwatch.errors import Refused
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.published import Table
from catalogwatch.sources.store import Store

BUCKET_BYTES = 256 * 1024 * 1024


def rebucket(
    store: Store,
    table: Table,
    n_buckets: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> int:
    """Rewrite a bucketed table with a new bucket count and return that count.

    If ``n_buckets`` is omitted, the count targets ``bucket_bytes`` per bucket and never decreases. The data is
    unchanged and is shuffled once, which also compacts the small files left by appends. The entire table is
    overwritten, so no other job may be using it.
    """
    if not table.bucket_by:
        raise Refused(f"{table.name} has no buckets")
    if n_buckets is not None and n_buckets < 1:
        raise Refused("a table needs at least one bucket")
    store.finish_promotion()
    existing = store.table(table.name)
    table_dir = store.folder(table.name)
    if n_buckets is None:
        n_buckets = max(
            existing.n_buckets,
            -(-FileSystem(store.spark, table_dir).size_of(table_dir) // bucket_bytes),
        )
    tables = {replace(table, whole=True, merge=None): store.read(table.name)}
    Store(store.spark, store.root, n_buckets).publish(tables, f"rebucket-{table.name}")
    return n_buckets
