"""Test the conditional random field (CRF) and secret scanning. All credentials are fake."""

import itertools
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, generate_text
from tillhouse.llm.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    TAGS,
    TokenSequences,
    CrfModel,
    fit_crf,
)
from tillhouse.llm.secret_scan import TAGGED, fit_tagger, redact_secrets, secret_spans

HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def tagger(spark):
    corpus = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(doc_id, 120)) for doc_id in range(200)
    ]
    return fit_tagger(documents(spark, corpus))


def collect_secret_spans(spark, tagger, texts: list) -> list[list[tuple]]:
    spans_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", secret_spans(spark, tagger)
    )
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    n_tokens = 1 + seed % 7
    model = CrfModel(
        rng.normal(size=(2, n_tokens)).round(3), rng.normal(size=(3, 3)).round(3)
    )
    model = CrfModel(*(np.round(weights * 1024) / 1024 for weights in model))
    sequences = TokenSequences(np.arange(n_tokens)[None], np.unique([0, n_tokens // 2]))

    def score(path) -> float:
        total = 0
        for token, tag in enumerate(path):
            prev_tag = OUTSIDE if token in sequences.firsts else path[token - 1]
            if (prev_tag, tag) == (OUTSIDE, INSIDE):
                return -np.inf
            total += model.transitions[prev_tag, tag] + (
                tag and model.emissions[tag - 1, token]
            )
        return total

    assert score(model.viterbi(sequences)) == max(
        map(score, itertools.product(TAGS, repeat=n_tokens))
    )


def test_crf_learns_tag_transitions():
    features = np.tile([0, 0, 1, 0, 0, 2], 50)
    tags = np.tile([OUTSIDE, OUTSIDE, BEGIN, INSIDE, INSIDE, OUTSIDE], 50)
    sequences = TokenSequences(features[None], np.array([0, 150]))
    assert np.array_equal(fit_crf(sequences, tags, 3, 0.1, 50).viterbi(sequences), tags)


def test_pattern_spans_use_code_point_offsets(spark, tagger):
    expected = {
        f'é😀 ToKen = "{HEX}"': [("assign", 3, 36), ("hex", 12, 36)],
        "my_apikey':abc.def api_key=short": [("assign", 3, 18)],
        "token: token: abcdefgh": [],
        "to\u212aen=abcdefgh \u017fecret=abcdefgh password\t=abcdefgh": [],
        f"xAKIA{'Z' * 16}y AKIA{'Z' * 15} g{HEX[1:]}g": [("access", 1, 21)],
        f"{'word ' * 100_000}{HEX}": [("hex", 500_000, 500_024)],
        "": [],
        None: [],
    }
    actual = collect_secret_spans(spark, tagger, list(expected))
    pattern_matches = [
        [span for span in spans if span[0] != TAGGED] for spans in actual
    ]
    assert pattern_matches == list(expected.values())


def test_tagger_detects_unseen_secrets_missed_by_patterns(spark, tagger):
    rng, cases = random.Random(1), []
    # None of these contexts or prefixes appear in the training data.
    templates = [
        ("use", "zq_"),
        ("X-Service-Key:", ""),
        ("connect with", "pat-"),
        ("", ""),
    ]
    for i, (context, prefix) in enumerate(templates * 25):
        secret = prefix + "".join(
            rng.choices(string.ascii_letters + string.digits, k=32)
        )
        leading_text = f"{generate_text(1000 + i, 40)} {context} "
        cases.append(
            (
                f"{leading_text}{secret} {generate_text(-i, 40)}",
                len(leading_text),
                len(leading_text + secret),
            )
        )
    actual = collect_secret_spans(spark, tagger, [text for text, _, _ in cases])
    n_exact_matches = sum(
        spans == [(TAGGED, start, end)] for spans, (_, start, end) in zip(actual, cases)
    )
    assert n_exact_matches >= 90


def test_benign_text_has_no_false_positives(spark, tagger):
    benign_texts = [
        "Write to jo.doe7@mail.example.net or call +44 20 7946 0958 before 2031-05-17.",
        "Release 3.14.2 is on 10.0.0.12, see https://www.example.org/notes/2031/index.html",
        "It is no secret that the password policy changed; a token gesture, really.",
    ]
    texts = [
        f"{generate_text(2000 + n, 60)} {benign_texts[n % 3]} {generate_text(-n, 60)}"
        for n in range(150)
    ]
    assert not any(collect_secret_spans(spark, tagger, texts))


def test_redaction_changes_only_secrets_and_lengths(spark, tagger):
    docs_with_secrets = [(1, f'añ token = "{HEX}" and {HEX}'), (2, f"{HEX} first")]
    corpus_df = documents(spark, EDGE_CASE_DOCUMENTS + docs_with_secrets).withColumn(
        "n_chars", F.length("text")
    )
    expected = [
        *EDGE_CASE_DOCUMENTS,
        (1, 'añ [REDACTED]" and [REDACTED]'),
        (2, "[REDACTED] first"),
    ]
    redacted_df = redact_secrets(corpus_df, tagger)
    assert redacted_df.dtypes == corpus_df.dtypes
    assert bag(redacted_df, "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )


def test_fit_tagger_handles_empty_corpus(spark):
    tagger = fit_tagger(documents(spark, []))
    assert redact_secrets(documents(spark, []), tagger).isEmpty()
    assert collect_secret_spans(spark, tagger, [None]) == [[]]
