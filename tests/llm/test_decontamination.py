"""Test the prefix-filtered join against a brute-force comparison of all windows."""

import math
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    create_partitioned_df,
    generate_text,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import detect_contamination, drop_contaminated

BENCHMARK_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (1, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:17])),
    (2, "Short item, five words long."),
    (3, "two words"),
    (4, "ONE"),
    (5, "la " * 12),
    (6, "?!"),
    (7, None),
    (None, "an item without any id"),
]
CORPUS = [
    *((doc_id, text and text[:9000]) for doc_id, text in EDGE_CASE_DOCUMENTS),
    (
        1,
        f"{generate_text(11, 20)} {' '.join(BENCHMARK_WORDS)} {generate_text(12, 20)} two  WORDS",
    ),
    (2, "-\n".join(BENCHMARK_WORDS[:10]).replace("ka", "KA")),
    (3, " ".join(BENCHMARK_WORDS[:9])),
    (4, " ".join(BENCHMARK_WORDS[9:18])),
    (
        5,
        " ".join(
            [
                *BENCHMARK_WORDS[:8],
                "replaced",
                *BENCHMARK_WORDS[9:17],
                "again",
                *BENCHMARK_WORDS[18:],
            ]
        ),
    ),
    (6, " ".join(BENCHMARK_WORDS[10:15] + BENCHMARK_WORDS[5:10])),
    (7, "la " * 9 + "lo " + "la " * 25),
    (7, "short item five words, and: short_item (five) words long"),
    (None, "An item without any id; someone"),
    *[(8, " ".join(BENCHMARK_WORDS[3:20]))] * 40,
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, window_words: int, min_containment: float
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        n = min(len(item := split_words(item)), window_words)
        k = min(n, 3)
        for item_window in (item[i : i + n] for i in range(len(item) - n + 1) if n):
            for start in range(len(words) - n + 1):
                doc_window = words[start : start + n]
                matches = [
                    doc_window[i : i + k] == item_window[i : i + k]
                    for i in range(n - k + 1)
                ]
                if sum(matches) >= math.ceil(min_containment * len(matches)):
                    hit_positions.update(range(start, start + n))
                    item_ids.add(item_id)
    return len(words), len(hit_positions), *sorted(item_ids - {None})


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_partitioned_df(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize(
    "window_words, min_containment, table_bits",
    [(10, 1.0, 24), (10, 1.0, 2), (10, 0.5, 24), (50, 0.75, 24), (2, 1.0, 24)],
)
def test_detected_contamination_matches_brute_force(
    spark, monkeypatch, window_words, min_containment, table_bits
):
    monkeypatch.setattr(decontamination, "MAX_TABLE_BITS", table_bits)
    result_df = detect_contamination(
        documents(spark, CORPUS), benchmark(spark), window_words, min_containment
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids)
        for row in result_df.collect()
    ) == Counter(
        (doc_id, *brute_force_contamination(text, window_words, min_containment))
        for doc_id, text in CORPUS
    )


def test_only_contaminated_rows_are_dropped(spark):
    long_contaminated_doc = (
        99,
        f"{generate_text(99, 90_000)} {' '.join(BENCHMARK_WORDS[:10])}",
    )
    corpus_df = documents(
        spark, [*CORPUS, long_contaminated_doc, (99, "clean under the same id")]
    )
    clean_df = drop_contaminated(corpus_df, benchmark(spark))
    clean_rows = [
        row for row in CORPUS if not brute_force_contamination(row[1], 10, 1.0)[1]
    ]
    assert clean_df.columns == corpus_df.columns
    assert bag(clean_df, "doc_id", "text") == Counter(
        [*clean_rows, (99, "clean under the same id")]
    )


def test_handles_empty_tables(spark):
    assert detect_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = detect_contamination(documents(spark, CORPUS), benchmark(spark, []))
    assert bag(result_df, "n_hit") == {(0,): len(CORPUS)}
