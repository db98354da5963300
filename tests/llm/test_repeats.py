"""Test external suffix sorting and repeated substring removal against brute-force references."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tillhouse.llm.induced_sort import descending_suffixes
from tillhouse.llm.repeats import ResourceLimits, remove_repeats
from tillhouse.llm.spill import Scratch


def generate_edge_case_strings() -> list[bytes]:
    rng, fibonacci = random.Random(5), [b"a", b"ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    samples = [
        bytes(rng.choices(range(1, k + 1), k=n))
        for k in (2, 3, 200)
        for n in (9, 60, 500)
    ]
    bitonic = bytes([*range(1, 90), *range(90, 0, -1)])
    runs = b"".join(bytes([rng.randint(1, 3)]) * rng.randint(1, 4) for _ in range(1200))
    return [
        b"",
        b"a",
        b"a" * 99,
        b"ab" * 90,
        bitonic * 2,
        fibonacci[-1],
        samples[4] * 6,
        runs,
        *samples,
    ]


@pytest.mark.parametrize(
    "memory_bytes, page_rows", [(1 << 20, 1 << 15), (600, 32), (100, 3)]
)
@pytest.mark.parametrize("longest", [7, 1000])
def test_suffix_and_lcp_arrays_match_in_memory_sort(
    tmp_path, memory_bytes, page_rows, longest
):
    for text in generate_edge_case_strings():
        suffix_array = sorted(
            range(len(text)), key=lambda offset: text[offset:], reverse=True
        )
        lcp_array = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(suffix_array)
        ]
        with Scratch(str(tmp_path), memory_bytes, page_rows) as scratch:
            pages = descending_suffixes(
                np.array([*text, 0], np.int16), longest, scratch
            )
            actual = [
                pair
                for offsets, lcps in pages
                for pair in zip(offsets.tolist(), lcps.tolist())
            ]
        assert actual == list(
            zip(suffix_array, [0, *(min(n, longest) for n in lcp_array)])
        )
    assert not list(tmp_path.iterdir())


def test_suffix_sort_peak_memory_is_below_input_size(tmp_path):
    size, rng = 2_000_000, np.random.default_rng(1)
    with Scratch(str(tmp_path), memory_bytes=1 << 18, page_rows=4096) as scratch:
        text = scratch.array(
            [np.tile(rng.integers(1, 9, size // 2), 2), [0]], np.dtype(np.int16)
        )
        tracemalloc.start()
        n_repeats = sum(
            (lcps == 50).sum() for _, lcps in descending_suffixes(text, 50, scratch)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert n_repeats == size // 2 - 49
    assert peak_bytes < text.nbytes < scratch.bytes_written


def brute_force_remove_repeats(records: list[tuple], n: int) -> Counter:
    texts = [(text or "").encode() for _, text in records]
    window_counts = Counter(
        hash(text[i : i + n]) for text in texts for i in range(len(text) - n + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(records, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - n + 1):
            if window_counts[hash(text[i : i + n])] > 1:
                repeat_mask[i : i + n] = True
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeat
        )
        deduped_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results[
            doc_id, len(text), deduped_bytes, *((run[0], run[-1] + 1) for run in runs)
        ] += 1
    return results


PASSAGE = generate_text(1, 120)
EXACT = "".join(random.Random(2).choices("abcdef", k=800))
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (n, f"{generate_text(100 + n, n)}{PASSAGE}{generate_text(200 + n, 40 - n)}")
        for n in range(40)
    ),
    *(
        (n, generate_text(3, 200)[:n] + "_" + generate_text(3, 200)[n + 1 :])
        for n in range(50, 1300, 60)
    ),
    *[(300, generate_text(4, 100))] * 30,
    (301, f"<{EXACT[:400]}> <{EXACT[400:799]}>"),
    (302, f"[{EXACT[:400]}] [{EXACT[400:799]}]"),
    (303, f"{generate_text(5, 90)} and again {generate_text(5, 90)}"),
    (304, "y" * 400),
    (305, "z" * 401),
    (306, "é1" * 300),
    (307, PASSAGE[:200]),
    (308, PASSAGE[200:400]),
    (309, generate_text(909, 90_000)[200_000:240_000]),
]


@pytest.mark.parametrize(
    "min_bytes, limits",
    [
        (400, ResourceLimits()),
        (400, ResourceLimits(20_000, 30_000, anchor_occurrences=3)),
        (24, ResourceLimits()),
    ],
)
def test_removed_bytes_match_brute_force(spark, min_bytes, limits):
    actual = remove_repeats(documents(spark, CORPUS), min_bytes, limits).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, bytes(row.kept), *map(tuple, row.spans))
        for row in actual
    ) == brute_force_remove_repeats(CORPUS, min_bytes)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
