"""Batches of texts stored in one contiguous byte array for vectorized processing."""

import string
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACE = ord(" ")

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint64(0xD6E8FEB86659FD93)


class Texts(NamedTuple):
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow binary column, which must not contain nulls."""
        _, offsets, data = column.buffers()
        dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        offsets = np.frombuffer(offsets, dtype)[column.offset :][
            : len(column) + 1
        ].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers)

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def ended_by(self, terminator: int) -> "Texts":
        """Return a copy with the ``terminator`` byte appended to each text."""
        data = np.insert(self.data, self.offsets[1:], terminator)
        return Texts(data, self.offsets + np.arange(len(self.offsets)))


class Words(NamedTuple):
    """The words in a batch of texts, each followed by a single space in ``data``.

    Word ``w`` begins at ``starts[w]``. Text ``i`` contains the words from ``firsts[i]`` up to, but
    not including, ``firsts[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, table: bytes) -> "Words":
        """Split texts into words using a table from ``build_translation_table``."""
        data, offsets = texts.translated(table).ended_by(SPACE)
        in_word = data != SPACE
        is_word_end = np.zeros_like(in_word)
        is_word_end[1:] = in_word[:-1] & ~in_word[1:]
        first_word_indices = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        data = data[in_word | is_word_end]
        return cls(
            data, np.append(0, np.flatnonzero(data == SPACE) + 1), first_word_indices
        )

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Join the words in each range with spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[starts].tolist(), (self.starts[stops] - 1).tolist()
        )
        return [data[begin:end] for begin, end in byte_ranges]


class SpanHashes:
    """Computes 64-bit polynomial hashes of arbitrary spans of a byte array using prefix sums."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        powers, self._inverses = (
            _default_hash_powers()
            if size <= 2 * SLICE_BYTES
            else _compute_hash_powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        terms = np.add(data, 1, out=self._sums[1:], dtype=np.uint64)
        terms *= powers[1:size]
        np.cumsum(terms, out=terms)

    def __call__(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        hashes = self._sums[stops] - self._sums[starts]
        hashes *= self._inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MIXER
        return hashes


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    lowercase = bytes.maketrans(
        string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
    )
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in lowercase)


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a binary column into row slices; only a single-text slice may exceed ``max_bytes``."""
    for row_slice in split_by_budget(Texts.of(column).offsets, max_bytes):
        yield row_slice, Texts.of(column[row_slice])


def split_by_budget(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of the items delimited by ``offsets``, each spanning at most ``budget``.

    An item larger than ``budget`` gets a slice of its own.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the ``offsets`` range that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top ``n_bits`` of each hash as an index into a table of ``2 ** n_bits`` slots."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def build_struct_lists(
    parent_indices: np.ndarray, n_parents: int, **fields
) -> pa.Array:
    """Build one Arrow list of structs per parent from fields sorted by ``parent_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(parent_indices, np.arange(n_parents + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def _compute_hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the first ``size`` powers of the hash base and their inverses, modulo ``2 ** 64``."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)


@cache
def _default_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(2 * SLICE_BYTES)
