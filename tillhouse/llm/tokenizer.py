"""Tokenize texts. DataFrames store token ids as bytes: little-endian unsigned 32-bit integers."""

import json
import os
import string
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.tasks import Batches, get_cached_in_worker
from tillhouse.llm.texts import SPACE, Texts, iter_text_slices

ID = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODED_BYTES = 1 << 21
REMEMBERED_PIECES = 800_000
REMEMBERED_PIECE_BYTES = 40
PIECES_PER_CALL = 64

_ALPHANUMERIC = 1
_PUNCTUATION = 2
_OTHER_VISIBLE = 4
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEADS = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_BYTE_CLASSES = bytes(
    _ALPHANUMERIC * (chr(byte) in string.ascii_letters + string.digits)
    + _PUNCTUATION * (chr(byte) in string.punctuation)
    + _OTHER_VISIBLE * (byte in _VISIBLE_LEADS)
    for byte in range(256)
)

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Callable[[Batches], Iterator[EncodedBatch]]:
    """Build a task function that maps (doc_id, bytes) batches to (doc_ids, ids, offsets into ids).

    ``end_id`` is appended to each document. Special token strings in the input are encoded as
    ordinary text. ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``; it
    is read on the driver and broadcast.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def encode_batches(batches: Batches) -> Iterator[EncodedBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch.column(1), ENCODED_BYTES):
                encoded = get_cached_in_worker(_build_encoder, definition.value).encode(
                    texts
                )
                offsets = encoded.offsets // ID.itemsize
                ids = np.insert(encoded.data.view(ID), offsets[1:], end_id)
                yield batch.column(0)[row_slice], ids, offsets + np.arange(len(offsets))

    return encode_batches


class PieceCache:
    """Cache of token ids for short text pieces.

    Entries are stored in flat arrays, which use a quarter of the memory of a dictionary. Lookups
    find a candidate by hash, then compare the stored piece to guard against collisions.
    """

    def __init__(self):
        # Sentinel: the empty piece has no ids, and its maximal hash keeps every search in bounds.
        self._pieces = self._ids = pa.array([b""], pa.binary())
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of distinct ``pieces``, passing only cache misses to ``encode``."""
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, piece_bytes), np.int64, len(pieces))
        hash_order = np.argsort(hashes)
        cache_indices = np.empty(len(pieces), np.int32)
        cache_indices[hash_order] = self._places[
            np.searchsorted(self._hashes, hashes[hash_order])
        ]
        is_miss = pc.not_equal(self._pieces.take(cache_indices), pieces)
        misses = pc.indices_nonzero(is_miss).to_numpy()
        new_ids = pa.array(encode(piece_bytes[misses].tolist()), pa.binary())
        ids = pc.replace_with_mask(self._ids.take(cache_indices), is_miss, new_ids)
        cacheable = misses[
            pc.binary_length(pieces).to_numpy()[misses] <= REMEMBERED_PIECE_BYTES
        ]
        if len(cacheable):
            self._remember(
                pieces.take(cacheable), ids.take(cacheable), hashes[cacheable]
            )
        return ids

    def _remember(self, pieces: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        if (n_retained := len(self._pieces)) > REMEMBERED_PIECES:
            # Evict the newest entries, since the pieces first seen latest are the rarest.
            n_retained -= n_retained // 4
            is_retained = self._places < n_retained
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )
        hash_order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[hash_order])
        self._places = np.insert(
            self._places, insert_positions, n_retained + hash_order
        )
        # Arrow's default allocator would retain the memory of the replaced arrays.
        pool = pa.system_memory_pool()
        self._pieces = pa.concat_arrays([self._pieces[:n_retained], pieces], pool)
        self._ids = pa.concat_arrays([self._ids[:n_retained], ids], pool)


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once, when that cannot change the ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(json.loads(definition))
        self._known = PieceCache()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Texts) -> Texts:
        """Return the token ids of each text as bytes."""
        if not self._by_pieces:
            return Texts.of(
                pa.array(self._encode_each(texts.to_arrow().to_pylist()), pa.binary())
            )
        split_points = _find_safe_split_points(texts)
        pieces = Texts(texts.data, split_points).to_arrow().dictionary_encode()
        ids = self._known.ids_of(pieces.dictionary, self._encode_pieces)
        encoded = Texts.of(ids.take(pieces.indices))
        return Texts(
            encoded.data, encoded.offsets[np.searchsorted(split_points, texts.offsets)]
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        words, others = [], []
        for piece in pieces:
            is_word = len(piece) > 1 and piece[0] == SPACE and _BYTE_CLASSES[piece[1]]
            (words if is_word else others).append(piece)
        piece_ids = dict(
            zip(words + others, self._encode_words(words) + self._encode_each(others))
        )
        return list(map(piece_ids.get, pieces))

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encoded = []
        for batch in batched(texts, PIECES_PER_CALL):
            strings = [text.decode(errors="replace") for text in batch]
            results = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded += [np.array(result.ids, ID).tobytes() for result in results]
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Concatenate words to encode them in fewer calls. Tokens must not span word boundaries."""
        words = [word.decode(errors="replace").encode() for word in words]
        ids = b"".join(
            self._encode_each(list(map(b"".join, batched(words, PIECES_PER_CALL))))
        )
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, ID)])
        bounds = np.searchsorted(token_ends, np.cumsum([0, *map(len, words)]), "right")
        return [
            ids[start:stop] for start, stop in pairwise((bounds * ID.itemsize).tolist())
        ]


def _build_encoder(definition: str) -> Encoder:
    # Avoid oversubscribing the CPU: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        definition["normalizer"] is None
        and required_options.items() <= (definition["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in definition["added_tokens"])
        and not any(
            definition["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return byte offsets where a byte-level tokenizer always splits, regardless of context."""
    data = texts.data
    classes = texts.translated(_BYTE_CLASSES).data
    visible = classes > 0
    visible_ascii = (classes & (_ALPHANUMERIC | _PUNCTUATION)) > 0
    ends_line = visible_ascii[:-1] & (data[1:] == ord("\n"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == SPACE) & visible[1:]
    is_split[1:-1] |= ends_line | (
        (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
    )
    is_split[2:-1] |= ends_line[:-1] & visible[2:]
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
