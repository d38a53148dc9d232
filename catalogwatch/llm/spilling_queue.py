"""A task-local priority queue that spills to disk to bound memory use."""

import heapq
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np

from catalogwatch.sources.filesystem import task_file_system

_ENTRIES_PER_READ = 512

Entry = tuple[int, ...]


class SpillingQueue(ExitStack):
    """A min-priority queue of fixed-length tuples of longs.

    Whenever ``capacity`` entries are in memory, they are spilled to a new file in ``spill_dir`` as one sorted run.
    Only a small read buffer is kept per run. Spill files are deleted on exiting the ``with`` block.
    """

    def __init__(self, capacity: int, spill_dir: str):
        super().__init__()
        self._capacity, self._folder = capacity, spill_dir
        self._fresh: list[Entry] = []
        self._heads: list[tuple[Entry, int]] = []
        self._runs: list[Iterator[Entry]] = []

    def push(self, entry: Entry) -> None:
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) >= self._capacity:
            self._spill()

    def pop_all(self, prefix: Entry) -> Iterator[Entry]:
        """Pop all entries that start with ``prefix``, which must not be greater than the smallest remaining entry."""
        while self._fresh and self._fresh[0][: len(prefix)] == prefix:
            yield heapq.heappop(self._fresh)
        while self._heads and self._heads[0][0][: len(prefix)] == prefix:
            entry, run_index = heapq.heappop(self._heads)
            self._advance(run_index)
            yield entry

    def _spill(self) -> None:
        fs, spill_dir = task_file_system(self._folder)
        path = f"{spill_dir}/{uuid.uuid4().hex}"
        n_fields = len(self._fresh[0])
        fs.create_dir(spill_dir)
        with fs.open_output_stream(path) as output_stream:
            output_stream.write(np.array(sorted(self._fresh), np.int64).tobytes())
        self.callback(fs.delete_file, path)
        input_stream = self.enter_context(fs.open_input_stream(path))

        def read_entries() -> Iterator[Entry]:
            while data := input_stream.read(8 * n_fields * _ENTRIES_PER_READ):
                yield from map(
                    tuple, np.frombuffer(data, np.int64).reshape(-1, n_fields).tolist()
                )

        self._fresh = []
        self._runs.append(read_entries())
        self._advance(len(self._runs) - 1)

    def _advance(self, run_index: int) -> None:
        if entry := next(self._runs[run_index], None):
            heapq.heappush(self._heads, (entry, run_index))
