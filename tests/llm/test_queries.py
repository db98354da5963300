"""Test the predefined queries and pipeline on the sample corpus against Python and SQL references."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, brute_force_components, plain_ids
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_simhash import fingerprint
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    only_scalable_plans,
)
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.session import materialize

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    with connect(sample_dir) as connection:
        return dict(
            connection.sql("SELECT doc_id, text FROM documents ORDER BY ALL").fetchall()
        )


@pytest.fixture
def result(spark, sample_dir):
    def run_query(query) -> list:
        with only_scalable_plans() as dfs:
            dfs.append(result_df := query(spark, sample_dir))
        return result_df.collect()

    return run_query


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def pattern_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def expected_component_ids(texts: dict[int, str]) -> list[int]:
    doc_ids = list(texts)
    fingerprints = list(map(fingerprint, texts.values()))
    components = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    return [min(doc_ids[member] for member in members) for members in components]


def test_token_files(result, texts):
    token_ids = [[*plain_ids(text), 0] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(crc, token_ids),
    )
    assert_same_rows(result(queries.token_files), expected)


def test_benchmark_overlap(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, sample_dir)


def test_secret_findings(result, texts):
    expected = []
    for doc_id, text in texts.items():
        kind_counts = Counter(kind for kind, _, _ in pattern_spans(text))
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in pattern_spans(text)
        )
        counts = [kind_counts[kind] for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    actual = result(queries.secret_findings)
    assert_same_rows([row[:-1] for row in actual], expected)
    # All secrets in the sample are hexadecimal, and the tagger detects the same spans independently.
    for row in actual:
        assert re.findall(r"tagged:([\d:]+)", row.spans) == re.findall(
            r"hex:([\d:]+)", row.spans
        )


def test_packed_pieces(result, texts):
    token_ids = {doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()}
    n_packed = 0
    for piece in sorted(
        result(queries.packed_pieces), key=lambda p: (p.sequence_id, p.offset)
    ):
        assert divmod(n_packed, 2048) == (piece.sequence_id, piece.offset)
        assert piece.ids_crc32 == crc(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        n_packed += piece.length
    assert n_packed == sum(map(len, token_ids.values()))


def test_shard_assignment(result, texts):
    shards = defaultdict(list)
    for row in result(queries.shard_assignment):
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(40)) and sum(map(len, shards.values())) == len(
        texts
    )
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert max(sizes) < 1.01 * min(sizes)


def test_url_verdicts(result):
    verdicts = result(queries.url_verdicts)
    blocked_pattern = r"(?<!^www)\.example\.com/en/|\.net/(es|fr)/"
    assert len(verdicts) == len({row.page_id for row in verdicts}) == 250
    for row in verdicts:
        assert (row.verdict == "block") == bool(
            re.search(blocked_pattern, row.host + row.path)
        )


def test_repeated_passages(result, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, deduped_bytes, *spans in brute_force_remove_repeats(
            list(texts.items()), 400
        )
    ]
    assert_same_rows(result(queries.repeated_passages), expected)


def test_simhash_classes(result, texts):
    fingerprints = [f"{fingerprint(text):016x}" for text in texts.values()]
    expected = zip(texts, fingerprints, expected_component_ids(texts))
    assert_same_rows(result(queries.simhash_classes), expected)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, texts):
    docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    non_toxic, deduped, decontaminated, redacted = stage_outputs
    with connect(sample_dir) as connection:
        labels = dict(connection.sql("SELECT doc_id, toxic FROM labels").fetchall())
        overlap = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()

    assert (
        np.mean(
            [(doc_id not in non_toxic) == label for doc_id, label in labels.items()]
        )
        > 0.97
    )
    assert set(deduped) == set(expected_component_ids(non_toxic)) < set(non_toxic)
    assert (
        set(decontaminated)
        == set(deduped) - {row[0] for row in overlap if row[-1]}
        < set(deduped)
    )
    changed_ids = {
        doc_id for doc_id in decontaminated if redacted[doc_id] != texts[doc_id]
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in decontaminated.items() if pattern_spans(text)}
        != set()
    )
    assert not any(map(pattern_spans, redacted.values()))


@pytest.mark.parametrize("records, n_kept", [(EDGE_CASE_DOCUMENTS, 9), ([], 0)])
def test_pipeline_handles_edge_cases_and_empty_tables(
    spark, sample_dir, tmp_path, records, n_kept
):
    for name in ("documents", "labels", "benchmark"):
        rows = [
            dict(zip(("doc_id", "text"), row)) for row in records if name == "documents"
        ]
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count() == n_kept
    )
