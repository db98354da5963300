"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import heapq
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np

from tillhouse.llm.tasks import resolve_filesystem


class Scratch:
    """Manages one task attempt's spill files in a unique directory that is deleted on exit.

    ``memory_bytes`` is the memory limit for each queue or array. ``page_rows`` is the approximate
    number of tuples processed at a time.
    """

    def __init__(self, parent_uri: str, memory_bytes: int, page_rows: int = 1 << 15):
        self.memory_bytes = memory_bytes
        self.page_rows = page_rows
        self.bytes_written = 0
        self._system, path = resolve_filesystem(parent_uri)
        self._folder = f"{path}/{uuid.uuid4().hex}"
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._system.delete_dir(self._folder)

    def array(self, pages: Iterable[np.ndarray], kind: np.dtype) -> np.ndarray:
        """Concatenate pages into a flat array.

        Large arrays spill to a file, which is memory-mapped on mounted filesystems.
        """
        pages = (np.ascontiguousarray(page, kind).ravel() for page in pages)
        buffered, size = [np.empty(0, kind)], 0
        for page in pages:
            buffered.append(page)
            if (size := size + page.nbytes) > self.memory_bytes:
                path = self.write(chain(buffered, pages))
                with self._system.open_input_file(path) as file:
                    content = file.read_buffer()
                self.remove(path)
                return np.frombuffer(content, kind)
        return np.concatenate(buffered)

    def write(self, pages: Iterable[np.ndarray]) -> str:
        path = f"{self._folder}/{next(self._numbers)}"
        with self._system.open_output_stream(path, buffer_size=1 << 20) as file:
            for page in pages:
                self.bytes_written += file.write(page)
        return path

    def read(self, path: str, start: int, stop: int) -> bytes:
        with self._system.open_input_file(path) as file:
            return file.read_at(stop - start, start)

    def remove(self, path: str) -> None:
        self._system.delete_file(path)


class ExternalQueue:
    """A stable min-priority queue of integer rows, keyed by the first column.

    Rows are bucketed into half-open priority ranges between consecutive ``boundaries``. A bucket
    for a single priority may be any size; the caller must choose boundaries that keep the others
    small. When the memory limit is exceeded, all buckets spill to a single file.
    """

    def __init__(
        self, scratch: Scratch, boundaries: np.ndarray, kind: np.dtype, n_cols: int
    ):
        self._scratch = scratch
        self._edges = boundaries
        self._row = np.dtype((kind, (n_cols,)))
        self._buckets: dict[int, tuple[deque, deque]] = {}
        self._lowest: list[int] = []
        self._files: list[str] = []
        self._held_bytes = 0

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows, which must already be sorted by priority."""
        offsets = np.searchsorted(rows[:, 0], self._edges)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            if bucket not in self._buckets:
                self._buckets[bucket] = (deque(), deque())
                heapq.heappush(self._lowest, bucket)
            chunk = rows[offsets[bucket] : offsets[bucket + 1]].astype(
                self._row.base, order="C"
            )
            self._buckets[bucket][1].append(chunk)
        self._held_bytes += len(rows) * self._row.itemsize
        if self._held_bytes > self._scratch.memory_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield sorted pages, each with a lower bound on the priorities still in the queue.

        Rows may be pushed while draining.
        """
        while self._lowest:
            bucket = self._lowest[0]
            low, high = self._edges[bucket : bucket + 2].tolist()
            if high == low + 1:
                yield self._take(
                    bucket, self._scratch.page_rows * self._row.itemsize
                ), low
            else:
                yield sorted_rows(self._take(bucket, 1 << 62)), high
        for path in self._files:
            self._scratch.remove(path)

    def _take(self, bucket: int, byte_budget: int) -> np.ndarray:
        (spilled, buffered), chunks = self._buckets[bucket], []
        while byte_budget > 0 and (spilled or buffered):
            if spilled:
                path, start, stop = spilled.popleft()
                if start + byte_budget < stop:
                    spilled.appendleft((path, start + byte_budget, stop))
                content = self._scratch.read(
                    path, start, min(stop, start + byte_budget)
                )
                chunks.append(np.frombuffer(content, self._row))
            else:
                chunks.append(buffered.popleft())
                self._held_bytes -= chunks[-1].nbytes
            byte_budget -= chunks[-1].nbytes
        if not (spilled or buffered):
            del self._buckets[heapq.heappop(self._lowest)]
        return np.concatenate(chunks)

    def _spill(self) -> None:
        path = self._scratch.write(
            chunk for _, buffered in self._buckets.values() for chunk in buffered
        )
        start = 0
        for spilled, buffered in self._buckets.values():
            if size := sum(chunk.nbytes for chunk in buffered):
                spilled.append((path, start, start + size))
                start += size
                buffered.clear()
        self._files.append(path)
        self._held_bytes = 0


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of integers up to 40 bits with a single sort of packed keys."""
    index_bits = len(values).bit_length()
    packed = values.astype(np.int64) << index_bits | np.arange(len(values))
    packed.sort()
    return packed & (1 << index_bits) - 1


def sorted_rows(rows: np.ndarray) -> np.ndarray:
    """Return the rows stably sorted by their first column."""
    keys = rows[:, 0].copy()
    return (
        rows
        if np.all(keys[:-1] <= keys[1:])
        else rows.take(stable_argsort(keys), axis=0)
    )
