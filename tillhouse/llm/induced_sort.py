"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, DCC 2009), with LCP induction from Fischer (WADS 2011) and
external priority queues in place of the suffix array, as in Bingmann et al. (ALENEX 2013).

A suffix is S-type if it is smaller than the next one, and L-type otherwise. An LMS suffix, or seed,
is an S-type suffix preceded by an L-type one. Given sorted seeds, an ascending sweep induces the
order of the L-type suffixes, and a descending sweep that of the S-type ones. One round of sweeps
from unsorted seeds sorts the LMS substrings. Their names (ranks) form a reduced text at most half
as long, which is suffix-sorted recursively to give the seeds' order and LCPs for the final sweeps.

Suffixes are streamed in pages of tuples. No array as long as the text is held in memory.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from tillhouse.llm.spill import ExternalQueue, Scratch, sorted_rows, stable_argsort

SAMPLES_PER_BUCKET = 16
MAX_STRIDE = 64
# Above this many active runs of one symbol, the runs advance through the queue one step at a time.
RUNS_PER_BATCH = 128

_UNKNOWN = -1
_UPWARDS, _DOWNWARDS = 1, -1

# The positions of consecutive suffixes, and each suffix's LCP with the previous one.
Page = tuple[np.ndarray, np.ndarray]


def descending_suffixes(
    text: np.ndarray, longest: int, scratch: Scratch
) -> Iterator[Page]:
    """Yield pages of suffixes in descending order, with LCPs capped at ``longest``.

    The text must end with a unique 0 sentinel, whose suffix is omitted.
    """
    if len(text) > 1:
        level = _RecursionLevel(text, scratch)
        l_suffixes = level.upwards(level.sorted_seeds(longest), longest)
        yield from level.downwards(l_suffixes, longest)


def sort_by_position(
    pages: Iterable[np.ndarray], size: int, width: int, scratch: Scratch
) -> Iterator:
    """Sort rows by their first column, a position below ``size`` that occurs at most twice."""
    edges = np.arange(0, size + 2 * scratch.page_rows, 2 * scratch.page_rows)
    queue = ExternalQueue(scratch, edges, _index_dtype(size), width)
    for rows in pages:
        queue.push(sorted_rows(rows))
    return (rows for rows, _ in queue.drain())


class _RecursionLevel:
    """One SA-IS recursion level. ``keys`` encodes its text as ``2 * symbol + is_s_type``."""

    def __init__(self, text: np.ndarray, scratch: Scratch):
        self.scratch = scratch
        self.size = len(text)
        self.kind = _index_dtype(len(text))
        self.keys = scratch.array(
            _iter_keys_reversed(text, scratch.page_rows), text.dtype
        )[::-1]
        # Use more buckets than memory requires, so few suffixes are induced into the current one.
        n_buckets = max(self.size // scratch.page_rows, min(self.size // 2048, 48))
        sample = np.random.default_rng(0).integers(
            self.size, size=n_buckets * SAMPLES_PER_BUCKET
        )
        self._splitters = np.sort(self.keys[sample])[::SAMPLES_PER_BUCKET].astype(
            np.int64
        )

    def upwards(self, seeds: Iterable[Page], longest: int) -> Iterator[Page]:
        """Induce the L-type suffixes in ascending order from seeds in ascending order."""
        sentinel = (np.array([self.size - 1]), np.zeros(1, np.int64))
        for rows in self._sweep(chain([sentinel], seeds), _UPWARDS, longest):
            yield tuple(rows.compress(rows[:, 0] & 1 == 0, axis=0)[:, 1:].T)

    def downwards(self, l_suffixes: Iterable[Page], longest: int) -> Iterator[Page]:
        """Induce S-type suffixes from ascending L-type ones, and yield both in descending order."""
        for rows in self._sweep(self._reversed(l_suffixes), _DOWNWARDS, longest):
            yield rows[:, 1].astype(np.int64), rows[:, 2]

    def sorted_seeds(self, longest: int) -> Iterator[Page]:
        """Yield the seeds in ascending order by recursively suffix-sorting the reduced text."""
        seed_positions, names = self._named_seeds()
        # Each name covers at least two symbols, so the LCP cap can be halved.
        reduced = descending_suffixes(names, (longest + 1) // 2, self.scratch)
        last_pos = self.size - 1
        for index, reduced_lcp in self._reversed(reduced):
            pos = seed_positions[index].astype(np.int64)
            min_lcp = seed_positions[index + reduced_lcp] - pos
            yield pos, self._common_prefixes(
                pos, np.append(last_pos, pos[:-1]), min_lcp, longest
            )
            last_pos = pos[-1]

    def _named_seeds(self) -> np.ndarray:
        """Return the seed positions in text order and the rank of each seed's LMS substring."""
        n_names = 0

        def iter_unsorted_seeds() -> Iterator[Page]:
            for start in range(0, self.size - 1, 2 * self.scratch.page_rows):
                pos = np.arange(
                    start, min(start + 2 * self.scratch.page_rows, self.size - 1)
                )
                pos = self._seeds_among(pos)
                yield pos, np.zeros_like(pos)

        def iter_leftmost_l_suffixes() -> Iterator[Page]:
            """Yield L-type suffixes preceded by an S-type one, as only these can induce a seed."""
            for pos, _ in self.upwards(iter_unsorted_seeds(), longest=0):
                pos = pos[self._inducing(pos, _DOWNWARDS)[0]]
                yield pos, np.zeros_like(pos)

        def rank_seeds_descending() -> Iterator[np.ndarray]:
            nonlocal n_names
            last_pos = self.size - 1
            for pos, _ in self.downwards(iter_leftmost_l_suffixes(), longest=0):
                if len(pos := self._seeds_among(pos)):
                    ranks = n_names + np.cumsum(
                        self._differ(pos, np.append(last_pos, pos[:-1]))
                    )
                    last_pos, n_names = pos[-1], int(ranks[-1])
                    yield np.column_stack([pos, -ranks])

        by_position = sort_by_position(
            rank_seeds_descending(), self.size, 2, self.scratch
        )
        named = chain(
            (rows + [0, n_names + 1] for rows in by_position), [[self.size - 1, 0]]
        )
        return self.scratch.array(named, self.kind).reshape(-1, 2).T

    def _sweep(
        self, pages: Iterable[Page], direction: int, longest: int
    ) -> Iterator[np.ndarray]:
        """Yield the input suffixes and those they induce, as (priority, position, LCP) rows.

        While a row is queued, its LCP is relative to the previous row of the same priority.
        """
        limits = np.iinfo(self.kind)
        splitters = direction * self._splitters
        hot_keys = splitters[1:][splitters[1:] == splitters[:-1]]
        edges = np.unique([limits.min, *splitters, *(hot_keys + 1), limits.max])
        queue = ExternalQueue(self.scratch, edges.astype(self.kind), self.kind, 3)
        for pos, lcp in pages:
            queue.push(
                sorted_rows(self._rows(self._priorities(pos, direction), pos, lcp))
            )
        last_row = self._rows([direction], [self.size - 1], [0])[0]
        for rows, bound in queue.drain():
            source, priority = self._inducing(rows[:, 1], direction)
            n_in_page = np.count_nonzero(priority < bound)
            if n_in_page and (n_in_page <= RUNS_PER_BATCH or rows[0, 0] < rows[-1, 0]):
                rows = self._with_induced_below(bound, rows, direction)
                source, priority = self._inducing(rows[:, 1], direction)
                source = source[priority >= bound]
                priority = priority[priority >= bound]
            order = stable_argsort(priority)
            source = source[order]
            priority = priority[order]
            lcp = 0
            if longest:
                self._settle_common_prefixes(rows, last_row, longest)
                lcp = np.minimum(
                    _compute_induced_lcp(rows[:, 2], source, priority), longest
                )
            queue.push(self._rows(priority, rows[:, 1][source] - 1, lcp))
            last_row = rows[-1]
            yield rows

    def _inducing(
        self, pos: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that induce a predecessor, and its priority for each."""
        priority = self._priorities(pos - np.int64(1), direction)
        source = np.flatnonzero((priority & 1 == (direction == _DOWNWARDS)) & (pos > 0))
        return source, priority[source]

    def _with_induced_below(
        self, bound: int, rows: np.ndarray, direction: int
    ) -> np.ndarray:
        """Merge into a page the suffixes that it induces within its own priority range.

        Induced suffixes sort after queued rows of equal priority, in the order of their source
        suffixes. Ties are resolved by pointer doubling, since the sources may also be new rows.
        """
        pos = rows[:, 1].astype(np.int64)
        index = np.arange(len(rows))
        size = len(rows)
        batches, sources = [rows], [index]
        while len(pos):
            source, priority = self._inducing(pos, direction)
            source = source[priority < bound]
            priority = priority[priority < bound]
            pos = pos[source]
            lengths = self._run_lengths(pos - 1)
            run_ids = np.repeat(np.arange(len(pos)), lengths)
            batch_idx = np.arange(len(run_ids))
            run_offset = batch_idx - _run_starts(run_ids)
            batches.append(
                self._rows(priority[run_ids], pos[run_ids] - 1 - run_offset, _UNKNOWN)
            )
            sources.append(
                np.where(run_offset == 0, index[source][run_ids], size + batch_idx - 1)
            )
            pos = pos - lengths
            index = size + np.cumsum(lengths) - 1
            size = size + len(run_ids)
        merged = np.concatenate(batches)
        pointers = np.concatenate(sources)
        order = stable_argsort(merged[:, 0])
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)
        tied = order[order >= len(rows)]
        rank[tied] = rank[tied][_run_starts(merged[tied, 0])]
        while len(tied):
            rank_pairs = rank[tied] * size + rank[pointers[tied]]
            pair_order = np.argsort(rank_pairs)
            tied = tied[pair_order]
            starts = _run_starts(rank_pairs[pair_order])
            rank[tied] += starts - _run_starts(rank[tied])
            pointers[tied] = pointers[pointers[tied]]
            tied = tied[np.bincount(starts)[starts] > 1]
        order[rank] = np.arange(size)
        return merged.take(order, axis=0)

    def _run_lengths(self, pos: np.ndarray) -> np.ndarray:
        """Measure the run of equal keys ending at each position. A run is induced in one step."""
        lengths = np.ones_like(pos)
        active = np.arange(len(pos))
        stride = 1
        while len(active):
            lookback = np.maximum(
                (pos - lengths)[active] - np.arange(stride)[:, None], -1
            )
            n_matched = _count_leading_matches(
                self.keys[lookback] == self.keys[pos[active]]
            )
            lengths[active] += n_matched
            active = active[n_matched == stride]
            stride = 4 * stride
        return lengths

    def _settle_common_prefixes(
        self, rows: np.ndarray, last_row: np.ndarray, longest: int
    ) -> None:
        """Fill in the LCPs that the queue cannot track: those at priority and page boundaries."""
        priority, pos, lcp = rows.T
        prev_priority = np.append(last_row[0], priority[:-1])
        boundaries = np.flatnonzero(priority != prev_priority)
        same_symbol = (
            abs(priority[boundaries]) >> 1 == abs(prev_priority[boundaries]) >> 1
        )
        lcp[boundaries] = np.where(same_symbol, _UNKNOWN, 0)
        unresolved = np.flatnonzero(lcp == _UNKNOWN)
        prev_pos = np.where(unresolved > 0, pos[unresolved - 1], last_row[1])
        lcp[unresolved] = self._common_prefixes(
            pos[unresolved], prev_pos, np.ones_like(unresolved), longest
        )

    def _common_prefixes(
        self, a: np.ndarray, b: np.ndarray, min_lcp: np.ndarray, longest: int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by comparing symbols from offset ``min_lcp``."""
        lcp, active, stride = (
            min_lcp.astype(np.int64),
            np.flatnonzero(min_lcp < longest),
            2,
        )
        while len(active):
            offsets = lcp[active] + np.arange(stride)[:, None]
            a_keys, b_keys = (
                self.keys[np.minimum(i[active] + offsets, self.size - 1)]
                for i in (a, b)
            )
            n_matched = _count_leading_matches(a_keys ^ b_keys < 2)
            lcp[active] += n_matched
            active = active[(n_matched == stride) & (lcp[active] < longest)]
            stride = min(4 * stride, MAX_STRIDE)
        return np.minimum(lcp, longest)

    def _differ(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether the LMS substrings of each pair of seeds differ."""
        differs = np.ones(len(a), bool)
        active = np.arange(len(a))
        was_s_type = np.ones(len(a), bool)
        while len(active):
            key = self.keys[a]
            same_key = key == self.keys[b]
            is_s_type = key & 1 == 1
            is_seed = is_s_type & ~was_s_type
            differs[active[same_key & is_seed]] = False
            pending = np.flatnonzero(same_key & ~is_seed)
            a = a[pending] + 1
            b = b[pending] + 1
            active = active[pending]
            was_s_type = is_s_type[pending]
        return differs

    def _reversed(self, pages: Iterable[Page]) -> Iterator[Page]:
        stored = self.scratch.array(map(np.column_stack, pages), self.kind)
        pos, next_lcp = stored.reshape(-1, 2)[::-1].T
        boundary_lcp = 0
        for start in range(0, len(pos), self.scratch.page_rows):
            page = slice(start, start + self.scratch.page_rows)
            yield pos[page].astype(np.int64), np.append(
                boundary_lcp, next_lcp[page][:-1]
            )
            boundary_lcp = next_lcp[page][-1]

    def _seeds_among(self, pos: np.ndarray) -> np.ndarray:
        return pos.compress(self.keys[pos] & 1 > self.keys[pos - 1] & 1)

    def _priorities(self, pos: np.ndarray, direction: int) -> np.ndarray:
        return np.multiply(self.keys[pos], direction, dtype=self.kind)

    def _rows(self, priority, pos, lcp) -> np.ndarray:
        rows = np.empty((len(pos), 3), self.kind)
        rows[:, 0], rows[:, 1], rows[:, 2] = priority, pos, lcp
        return rows


def _compute_induced_lcp(
    lcp: np.ndarray, source: np.ndarray, priority: np.ndarray
) -> np.ndarray:
    """Compute the LCPs of suffixes induced consecutively at the same priority.

    Each is one more than the LCP of the two source suffixes, which is a range minimum over ``lcp``.
    """
    successors = np.flatnonzero(priority[1:] == priority[:-1]) + 1
    successor_by_source = np.zeros(len(lcp), np.int64)
    successor_by_source[source[successors - 1]] = successors
    # Order the ranges right to left, so ``reduceat`` does no work in the gaps between them.
    range_starts = np.flatnonzero(successor_by_source > 0)[::-1]
    successors = successor_by_source[range_starts]
    ranges = np.column_stack([range_starts, source[successors]]).ravel()
    induced_lcp = np.full(len(source), _UNKNOWN)
    induced_lcp[successors] = np.minimum.reduceat(np.roll(lcp, -1), ranges)[::2] + 1
    return induced_lcp


def _iter_keys_reversed(text: np.ndarray, page_rows: int) -> Iterator[np.ndarray]:
    next_symbol, is_s_type = 1, np.ones(1, bool)
    for start in range(0, len(text), page_rows):
        symbols = text[::-1][start : start + page_rows].astype(np.int64)
        deltas = np.diff(symbols, prepend=next_symbol)
        last_change = np.maximum.accumulate(
            (deltas != 0) * np.arange(1, len(symbols) + 1)
        )
        next_symbol = symbols[-1]
        is_s_type = np.append(is_s_type[-1], deltas < 0)[last_change]
        yield 2 * symbols + is_s_type


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in a sorted array."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)


def _count_leading_matches(matches: np.ndarray) -> np.ndarray:
    """Count the leading true values in each column."""
    return np.logical_and.accumulate(matches).sum(axis=0)


def _index_dtype(size: int) -> np.dtype:
    return np.dtype(np.int32 if size < 1 << 29 else np.int64)
