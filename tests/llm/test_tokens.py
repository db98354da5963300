"""Tests for tokenization, the token file format and sequence packing."""

import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    plain_ids,
    plain_tokenizer,
    generate_text,
)
from tillhouse.llm import tokenizer
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.pfor import IDS_PER_BLOCK, HEADER, decode_blocks, encode_blocks
from tillhouse.llm.texts import Texts
from tillhouse.llm.token_files import (
    TokenReader,
    read_manifest,
    read_token_files,
    write_token_files,
)

CORPUS = EDGE_CASE_DOCUMENTS + [
    (i * 7 % 61, generate_text(i, 20 * i)) for i in range(60)
]
WHITE_SPACE = "   \n\n\t\r\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [*WHITE_SPACE, *"'.,_-9aZéß字😀\x00", "'s", "'ll", "<|endoftext|>"]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@cache
def encoder(name: str) -> tokenizer.Encoder:
    return tokenizer.Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text())


def encode(texts: list, name: str = "byte_bpe_50k.json") -> list[list[int]]:
    encoded = encoder(name).encode(Texts.of(pa.array(texts, pa.binary())))
    return list(map(ids_of, encoded.to_arrow().to_pylist()))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode(texts) == list(map(plain_ids, texts))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_PIECES", 50)
    for seed in range(3):
        assert encode([generate_text(seed, 500)]) == [
            plain_ids(generate_text(seed, 500))
        ]


def test_only_short_pieces_are_cached():
    piece_cache = tokenizer.PieceCache()
    cache_misses = []
    long_piece = b"x" * 100

    def fake_encode(pieces: list[bytes]) -> list[bytes]:
        cache_misses.extend(pieces)
        return [piece.upper() for piece in pieces]

    for pieces in ([b"a", long_piece, b"b"], [], [b"c", b"b", long_piece, b"a"]):
        actual = piece_cache.ids_of(pa.array(pieces, pa.binary()), fake_encode)
        assert actual.to_pylist() == [piece.upper() for piece in pieces]
    assert cache_misses == [b"a", long_piece, b"b", b"c", long_piece]


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "hash", len, raising=False)
    for seed in range(3):
        assert encode([generate_text(seed, 200)]) == [
            plain_ids(generate_text(seed, 200))
        ]


def test_invalid_utf8_becomes_replacement_characters():
    # Deliberately corrupted text.
    invalid_utf8 = b"a \xc3 b\xff, \xe5\xad c"
    assert encode([invalid_utf8]) == [plain_ids(invalid_utf8.decode(errors="replace"))]


def test_other_tokenizer_types_encode_full_text():
    name = "word_bpe_49k.json"
    text = "It's  ONE,\ntext"
    expected = plain_tokenizer(name).encode(text, add_special_tokens=False)
    assert encode([text], name) == [expected.ids]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("widths", [[0], [32], [1], range(33)])
def test_block_encoding_round_trips(percentile, widths):
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 2**width, IDS_PER_BLOCK) for width in widths]
    blocks += [block >> rng.integers(0, 32, IDS_PER_BLOCK) for block in blocks]
    ids = np.concatenate([*blocks, *(2**32 - 1 - block for block in blocks)]).astype(
        np.uint32
    )
    data, sizes = encode_blocks(ids, percentile)
    assert np.array_equal(decode_blocks(data, np.cumsum(sizes) - sizes), ids)


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    ids = (40_000 + np.arange(IDS_PER_BLOCK) % 8).astype(np.uint32)
    ids[[5, 200]] = 50_000
    data, _ = encode_blocks(ids, 90)
    assert data[: HEADER.itemsize].view(HEADER).tolist() == [(40_000, 3, 2, 2)]
    assert len(data) == HEADER.itemsize + 3 * IDS_PER_BLOCK // 8 + 2 * (1 + 2)


def test_heavily_duplicated_rows_are_spread_across_write_tasks(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_files(documents(spark, [(1, "again")] * 900), str(tmp_path), end_id=0)
    doc_counts = [
        entry.n_documents for entry in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert sum(doc_counts) == 900 and len(doc_counts) == 3 and max(doc_counts) < 310


def test_token_files_contain_all_documents_sorted_by_doc_id(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, CORPUS), output_dir, end_id=0, ids_per_file=9000)
    # Simulate an orphan file from a failed task; it is not listed in the manifest.
    Path(output_dir, "tokens-lost.pfor").write_bytes(b"half a file")
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in CORPUS),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert Counter((row.doc_id, *ids_of(row.ids)) for row in stored_rows) == Counter(
        (doc_id, *plain_ids(text), 0) for doc_id, text in CORPUS
    )
    end_offsets = [row.start + row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    all_ids = ids_of(b"".join(row.ids for row in stored_rows))
    manifest_df = read_manifest(spark, output_dir)
    assert manifest_df.count() > 8
    for entry in manifest_df.collect():
        start, stop = entry.n_tokens // 3, entry.n_tokens
        with TokenReader(f"{output_dir}/{entry.file}") as reader:
            assert (
                reader.ids(start, stop).tolist() == all_ids[entry.start :][start:stop]
            )


def test_packing_fills_all_sequences_except_last(spark):
    pieces_df = pack_documents(documents(spark, CORPUS), end_id=1, sequence_length=300)
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    restored_docs = []
    ids_by_sequence = defaultdict(list)
    for piece in sorted_pieces:
        if piece.start == 0:
            restored_docs.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(restored_docs[-1]) - 2
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        assert piece.length == len(ids_of(piece.ids)) > 0
        restored_docs[-1] += ids_of(piece.ids)
        ids_by_sequence[piece.sequence_id] += ids_of(piece.ids)

    assert Counter(map(tuple, restored_docs)) == Counter(
        (doc_id, len(ids := plain_ids(text)) + 1, *ids, 1) for doc_id, text in CORPUS
    )
    assert all(len(ids_by_sequence[i]) == 300 for i in range(len(ids_by_sequence) - 1))
    for sequence in assemble_sequences(
        pieces_df, pad_id=7, sequence_length=300
    ).collect():
        assert (
            ids_of(sequence.ids)[: sequence.n_tokens]
            == ids_by_sequence[sequence.sequence_id]
        )
        assert (
            sum(boundary.length for boundary in sequence.boundaries)
            == sequence.n_tokens
        )


@pytest.mark.parametrize(
    "n_documents, ids", [(3, [1, 1, 1, 7, 7, 7, 7, 7]), (4, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_documents, ids
):
    pieces_df = pack_documents(
        documents(spark, [(5, "")] * n_documents), end_id=1, sequence_length=8
    )
    assert (
        ids_of(assemble_sequences(pieces_df, pad_id=7, sequence_length=8).first().ids)
        == ids
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    assert pack_documents(documents(spark, []), end_id=1).isEmpty()
