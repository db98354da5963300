"""Tokenization and feature extraction (token shape, context, file type) for the secret tagger."""

import string

import numpy as np
import pyarrow.compute as pc

from tillhouse.llm.crf import TokenSequences
from tillhouse.llm.texts import (
    SpanHashes,
    Texts,
    build_translation_table,
    offsets_to_parent_indices,
    top_bits,
)

VOCABULARY_SIZE = 400
CONTEXT_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
CONTEXT_SHAPE_OFFSETS = (-2, -1, 1, 2)
# Inclusive lower bin edges for length, the number of character class transitions, and the
# fraction of a file's tokens that are assignment or quoting syntax.
LENGTH_BINS = (2, 4, 6, 8, 12, 16, 24, 32)
CHANGE_BINS = (1, 2, 3, 5, 8, 12)
SYNTAX_BINS = (0.01, 0.05, 0.15)

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _MARK = (1 << bit for bit in range(6))
_N_KINDS = 2 * _MARK
_N_LENGTHS = len(LENGTH_BINS) + 1
_N_CHANGES = len(CHANGE_BINS) + 1
_CHAR_CLASSES = bytes(
    _LOWER * (char in string.ascii_lowercase)
    + _UPPER * (char in string.ascii_uppercase)
    + _DIGIT * (char in string.digits)
    + _NOT_HEX * (char in string.ascii_letters and char not in string.hexdigits)
    + _MARK * (char in string.punctuation)
    + (_NOT_ASCII + _LOWER + _NOT_HEX) * (not char.isascii())
    for char in map(chr, range(256))
)
_LOWER_CASE = build_translation_table([])
_IS_SYNTAX = np.isin(np.arange(256), list(b"=:\"'{}<>"))
_VOCABULARY_BITS = 16


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and single punctuation marks.

    ``starts`` and ``stops`` are byte offsets into ``self.texts``, where each text ends in a newline.
    """

    def __init__(self, texts: Texts):
        self.texts = texts.ended_by(ord("\n"))
        self._kinds = self.texts.translated(_CHAR_CLASSES).data
        is_visible = self._kinds > 0
        in_word = is_visible & (self._kinds < _MARK)
        continues_word = np.append(False, in_word[:-1] & in_word[1:])
        self.starts = np.flatnonzero(is_visible & ~continues_word)
        self.stops = np.flatnonzero(is_visible[:-1] & ~continues_word[1:]) + 1
        self._firsts = np.searchsorted(self.starts, self.texts.offsets)
        self._words = SpanHashes(self.texts.translated(_LOWER_CASE).data)(
            self.starts, self.stops
        )
        char_classes = self._kinds & (_LOWER | _UPPER | _DIGIT)
        self._changes = np.flatnonzero(
            continues_word[1:] & (char_classes[1:] != char_classes[:-1])
        )

    def vocabulary(self) -> np.ndarray:
        """Return the hashes of the most frequent tokens, after ASCII lowercasing."""
        hashes, counts = np.unique(self._words, return_counts=True)
        return hashes[np.argsort(counts, kind="stable")[-VOCABULARY_SIZE:]]

    def chains(self, vocabulary: np.ndarray) -> tuple[TokenSequences, int]:
        """Return a feature sequence for each text with tokens, and the feature space size."""
        text_idx = offsets_to_parent_indices(self._firsts)
        seq_starts = self._firsts[:-1][np.diff(self._firsts) > 0]

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            """Return the value ``offset`` tokens ahead, or 0 beyond either end of the text."""
            shifted = np.roll(values, -offset)
            boundary_idx = self._firsts[:, None] + np.arange(
                min(0, -offset), max(0, -offset)
            )
            shifted[
                boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(values))]
            ] = 0
            return shifted

        data = self.texts.data
        char_classes = np.bitwise_or.reduceat(self._kinds, self.starts).astype(np.int16)
        change_token_idx = np.searchsorted(self.stops, self._changes, "right")
        n_changes = np.bincount(change_token_idx, minlength=len(text_idx))
        shapes = _shape_features(char_classes, self.stops - self.starts, n_changes)

        gap_before, gap_after = (
            (self._kinds[pos] == 0).astype(np.int16) + (data[pos] == ord("\n"))
            for pos in (self.starts - 1, self.stops)
        )
        # Features of the whitespace-delimited run containing each token, e.g. a hyphenated key.
        run_starts = np.flatnonzero(gap_before)
        run_classes = np.bitwise_or.reduceat(char_classes, run_starts)
        run_changes = np.add.reduceat(n_changes, run_starts)
        run_shapes = _shape_features(
            run_classes,
            self.stops[gap_after > 0] - self.starts[run_starts],
            run_changes,
        )
        run_idx = np.cumsum(gap_before > 0) - 1

        n_syntax = np.bincount(
            text_idx[_IS_SYNTAX[data[self.starts]]], minlength=self.texts.size
        )
        syntax_bin = np.digitize(
            n_syntax / np.maximum(np.diff(self._firsts), 1), SYNTAX_BINS
        )
        has_key_block = pc.match_substring_regex(
            self.texts.to_arrow(), "PRIVATE KEY-----"
        )
        file_type = 2 * syntax_bin + has_key_block.to_numpy(zero_copy_only=False)

        word_ids, (context_shape, n_context_shapes) = (
            self._numbers_in(vocabulary),
            shapes[1],
        )
        templates = [
            *shapes,
            *((shape[run_idx], size) for shape, size in run_shapes),
            *(
                (shift(context_shape, offset), n_context_shapes)
                for offset in CONTEXT_SHAPE_OFFSETS
            ),
            *(
                (shift(word_ids, offset), VOCABULARY_SIZE + 2)
                for offset in CONTEXT_WORD_OFFSETS
            ),
            ((gap_before * 3 + gap_after) * 2 + (char_classes == _MARK), 18),
            (
                file_type[text_idx] * _N_KINDS + char_classes,
                2 * (len(SYNTAX_BINS) + 1) * _N_KINDS,
            ),
        ]
        features = np.empty((len(templates), len(text_idx)), np.int64)
        n_features = 0
        for row, (values, size) in zip(features, templates):
            np.add(values, n_features, out=row, dtype=np.int64)
            n_features += size
        return TokenSequences(features, seq_starts), n_features

    def _numbers_in(self, vocabulary: np.ndarray) -> np.ndarray:
        """Map each token to its vocabulary id, starting at 2. Out-of-vocabulary tokens map to 1."""
        lookup_table = np.full(1 << _VOCABULARY_BITS, -1, np.int16)
        lookup_table[top_bits(vocabulary, _VOCABULARY_BITS)] = np.arange(
            len(vocabulary)
        )
        vocab_idx = lookup_table[top_bits(self._words, _VOCABULARY_BITS)]
        return (vocabulary[vocab_idx] == self._words) * (vocab_idx + 1) + 1


def _shape_features(
    char_classes: np.ndarray, length: np.ndarray, n_changes: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return pairwise feature crosses of character classes, length and class transitions.

    Each cross is a tuple of its encoded values and its cardinality.
    """
    length = _bucketize(length, LENGTH_BINS)
    changes = _bucketize(n_changes, CHANGE_BINS)
    return [
        (char_classes * _N_LENGTHS + length, _N_KINDS * _N_LENGTHS),
        (char_classes * _N_CHANGES + changes, _N_KINDS * _N_CHANGES),
        (length * _N_CHANGES + changes, _N_LENGTHS * _N_CHANGES),
    ]


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    return (
        np.digitize(np.arange(bin_edges[-1] + 1), bin_edges)
        .astype(np.int16)
        .take(values, mode="clip")
    )
