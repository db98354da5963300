"""Detect credentials in text using three regexes for simple cases and a trained tagger for the rest.

The tagger is a conditional random field (CRF) that assigns each token a BIO (begin, inside,
outside) tag. It finds keys with no identifying name, keys containing punctuation and PEM blocks.
"""

import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sample_by_hash, to_utf8_bytes, with_text
from tillhouse.llm.crf import BEGIN, INSIDE, OUTSIDE, CrfModel, fit_crf
from tillhouse.llm.secret_examples import Example, SyntheticExampleGenerator
from tillhouse.llm.secret_tokens import Tokens
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.texts import Texts

TAGGED = "tagged"
REDACTED = "[REDACTED]"
# Maps each kind to its regex and minimum secret length. The last group captures the secret.
PATTERNS = {
    "assign": (
        rb"(?i)(password|passwd|secret|token|api_?key)"
        rb"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 20),
    "hex": (rb"([0-9a-f]{24,})", 24),
}
KINDS = [*PATTERNS, TAGGED]
WORDS_BETWEEN_INJECTED_LINES = 30
PLANTED_FILES, LINES_PER_PLANTED_FILE = 200, 8

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretTagger(NamedTuple):
    vocabulary: np.ndarray
    field: CrfModel


def fit_tagger(
    documents: DataFrame,
    max_documents: int = 200,
    max_document_bytes: int = 2000,
    seed: int = 0,
) -> SecretTagger:
    """Train on synthetic secrets and hard negatives, injected into a corpus sample and mock files.

    Samples by hash at most ``max_documents`` texts of up to ``max_document_bytes`` each. The
    original text is labelled non-secret, except where a regex matches. The corpus may be empty.
    """
    eligible_df = documents.filter(
        F.length(to_utf8_bytes()).between(1, max_document_bytes)
    )
    eligible_df = eligible_df.select("doc_id", to_utf8_bytes().alias("data"))
    sample = sample_by_hash(eligible_df, eligible_df.columns, max_documents).collect()
    texts = [
        text.split(" ")
        for text in sorted({r.data.decode(errors="replace") for r in sample})
    ]

    generator = SyntheticExampleGenerator(
        [word for words in texts for word in words if word.isalpha()], seed
    )
    passages_by_text = (
        list(map(" ".join, batched(words, WORDS_BETWEEN_INJECTED_LINES)))
        for words in texts
    )
    examples = [generator.plant(passages, " ") for passages in passages_by_text]
    examples += [
        generator.plant([""] * LINES_PER_PLANTED_FILE, "\n")
        for _ in range(PLANTED_FILES)
    ]
    return fit_tagger_to(examples)


def fit_tagger_to(
    examples: list[Example], penalty: float = 0.5, iterations: int = 35
) -> SecretTagger:
    """Train the tagger on texts labelled with the byte ranges of their secrets."""
    tokens = Tokens(Texts.of(pa.array([text for text, _ in examples], pa.binary())))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for offset, (text, secret_ranges) in zip(tokens.texts.offsets, examples):
        matches = (
            match
            for kind in PATTERNS
            for match in _find_pattern_matches(kind, text.encode())
        )
        for start, end in secret_ranges + [
            match.span(match.lastindex) for match in matches
        ]:
            first_token = np.searchsorted(tokens.stops, offset + start, "right")
            span_tags = tags[first_token : np.searchsorted(tokens.starts, offset + end)]
            if not span_tags.any():
                span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    vocabulary = tokens.vocabulary()
    sequences, n_features = tokens.chains(vocabulary)
    return SecretTagger(
        vocabulary, fit_crf(sequences, tags, n_features, penalty, iterations)
    )


def secret_spans(spark: SparkSession, tagger: SecretTagger) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points. Spans are sorted by start, then in ``KINDS`` order. A regex span
    covers the whole match. Only spans of different kinds can overlap. An empty or null text has
    no spans.
    """

    def find_code_point_spans(texts: Texts) -> pa.Array:
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
        spans = []
        for offset, byte_spans in zip(texts.offsets, _find_byte_spans(texts, tagger)):
            spans.append([])
            for start, kind_idx, end in byte_spans:
                byte_offsets = offset + np.array([0, start, end])
                text_start, start, end = (
                    byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
                ).tolist()
                spans[-1].append(
                    (KINDS[kind_idx], start - text_start, end - text_start)
                )
        return pa.array(spans, _SPANS_TYPE)

    result_type = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"
    return make_text_udf(spark, find_code_point_spans, result_type)(to_utf8_bytes())


def redact_secrets(
    documents: DataFrame, tagger: SecretTagger, marker: str = REDACTED
) -> DataFrame:
    """Replace each run of overlapping or adjacent ``secret_spans`` with ``marker``.

    All rows are returned, and null texts stay null.
    """

    def redact_text(text: np.ndarray, spans: list[tuple[int, int, int]]) -> bytes:
        segments, cursor = [], 0
        for start, _, end in spans:
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.encode().join([*segments, text[cursor:]])

    def redact_batch(texts: Texts) -> pa.Array:
        texts_with_spans = zip(
            np.split(texts.data, texts.offsets[1:-1]), _find_byte_spans(texts, tagger)
        )
        return pa.array(
            [redact_text(*pair) if pair[1] else None for pair in texts_with_spans],
            pa.binary(),
        )

    redacted = make_text_udf(documents.sparkSession, redact_batch, "BINARY")(
        to_utf8_bytes()
    )
    return with_text(documents, F.coalesce(redacted.cast("STRING"), "text"))


def _find_pattern_matches(kind: str, text: bytes) -> Iterator[re.Match]:
    pattern, min_length = PATTERNS[kind]
    return (
        match
        for match in re.finditer(pattern, text)
        if len(match.groups()[-1]) >= min_length
    )


def _find_byte_spans(
    texts: Texts, tagger: SecretTagger
) -> list[list[tuple[int, int, int]]]:
    """Return each text's secret byte spans as sorted (start, index in ``KINDS``, end) tuples."""
    spans = [[] for _ in range(texts.size)]
    text_array = texts.to_arrow()
    for kind_idx, (kind, (pattern, _)) in enumerate(PATTERNS.items()):
        is_candidate = pc.match_substring_regex(text_array, pattern)
        for text_idx in pc.indices_nonzero(is_candidate).to_pylist():
            for match in _find_pattern_matches(kind, text_array[text_idx].as_py()):
                spans[text_idx].append((match.start(), kind_idx, match.end()))

    tokens = Tokens(texts)
    offsets = tokens.texts.offsets
    tags = tagger.field.viterbi(tokens.chains(tagger.vocabulary)[0])
    starts = tokens.starts[tags == BEGIN]
    ends = tokens.stops[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
    for text_idx, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends
    ):
        spans[text_idx].append(
            (start - offsets[text_idx], len(PATTERNS), end - offsets[text_idx])
        )
    return list(map(sorted, spans))
