"""Linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning (ACL 2012). Spark counts the n-grams of the labelled texts by class to
compute their ratios and select the most discriminative ones. Each feature is the ratio times the
square root of the n-gram's density, so that neither text length nor one repeated word dominates.
A logistic regression over those features produces the score.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sample_by_hash, to_utf8_bytes
from tillhouse.llm.lbfgs import minimize
from tillhouse.llm.tasks import Batches, map_batches, make_text_udf
from tillhouse.llm.texts import (
    SPACE,
    SpanHashes,
    Texts,
    Words,
    build_translation_table,
    build_struct_lists,
    iter_text_slices,
    top_bits,
)
from tillhouse.session import materialize, scratch_scope

THRESHOLD = 0.5
GRAM_LENGTHS = (3, 4, 5, 6)
SLOT_BITS = 22
PRIOR_DOCUMENTS = 2
# Densities are per 1,000 characters, and are damped for texts much shorter than 100 characters.
DENSITY_UNIT, DENSITY_DAMPING = 1000, 100

_SEPARATORS = build_translation_table((string.whitespace + string.punctuation).encode())


class ToxicityModel(NamedTuple):
    """Hash ``slots`` of the selected n-grams in ascending order, each with a ratio and a weight."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


@scratch_scope()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 2048,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored. Each id is
    deduplicated to one example: the text that sorts first, marked toxic if any of its labels is.
    Training needs examples of both classes; otherwise the model scores every text 0.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labelled = labels_by_id.agg(F.max(F.col("toxic").cast("BOOLEAN")).alias("toxic"))
    sampled = sample_by_hash(labelled, ["doc_id"], max_examples)
    texts = documents.select("doc_id", to_utf8_bytes().alias("data")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("data").alias("data"))
    examples = materialize(deduplicated, "examples")

    slots, ratios = _select_ngram_features(examples, n_features)
    if not len(slots):
        return ToxicityModel(slots, ratios, ratios, -np.inf)
    weights = _fit_logistic_regression(examples, slots, ratios, penalty)
    return ToxicityModel(slots, ratios, weights[:-1], weights[-1])


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Empty or null text uses only the bias."""
    slot_mask = spark.sparkContext.broadcast(_build_slot_mask(model.slots))

    def score_texts(texts: Texts) -> pa.Array:
        text_idx, feature_idx, values = _extract_features(
            texts, slot_mask.value, model.slots, model.ratios
        )
        log_odds = (
            np.bincount(text_idx, values * model.weights[feature_idx], texts.size)
            + model.bias
        )
        return pa.array(_sigmoid(log_odds))

    return make_text_udf(spark, score_texts, "DOUBLE")(to_utf8_bytes())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return documents.filter(toxicity_score(documents.sparkSession, model) < threshold)


def _select_ngram_features(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top slots by a G-test of class independence, and their log-count ratios."""

    def count_by_class(batches: Batches) -> Batches:
        counts = np.zeros((2, 1 << SLOT_BITS), np.int32)
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for row_slice, texts in iter_text_slices(batch["data"]):
                text_idx, slots, _, _ = _count_hashed_ngrams(texts)
                np.add.at(
                    counts.ravel(),
                    toxic[row_slice][text_idx] << SLOT_BITS | slots,
                    np.int32(1),
                )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"slot": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    classes = ("clean", "toxic")
    schema = "slot BIGINT, clean INT, toxic INT"
    partial_counts = map_batches(
        examples.select("data", "toxic"), count_by_class, schema
    )
    sums = [F.sum(name).alias(name) for name in classes]
    counts = materialize(partial_counts.groupBy("slot").agg(*sums), "gram-counts")
    totals = counts.agg(*sums).first()
    if not all(totals):
        return np.empty(0, np.int64), np.empty(0)

    rates, g_score = {}, F.lit(0.0)
    for name in classes:
        class_fraction = totals[name] / sum(totals)
        observed = F.col(name)
        rates[name] = observed / class_fraction + PRIOR_DOCUMENTS
        expected = (F.col("clean") + F.col("toxic")) * class_fraction
        g_score += F.when(
            observed > 0, observed * F.log(observed / expected)
        ).otherwise(0)
    top_features = counts.orderBy(g_score.desc(), "slot").limit(n_features)
    ratios = top_features.select(
        "slot", F.log(rates["toxic"] / rates["clean"])
    ).collect()
    return tuple(map(np.array, zip(*sorted(ratios))))


def _fit_logistic_regression(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the fitted weights followed by the bias.

    The minority class is upweighted by the square root of the class imbalance ratio.
    """
    spark = examples.sparkSession
    slot_mask = spark.sparkContext.broadcast(_build_slot_mask(slots))

    def featurize(texts: Texts) -> pa.Array:
        text_idx, feature_idx, values = _extract_features(
            texts, slot_mask.value, slots, ratios
        )
        return build_struct_lists(
            text_idx, texts.size, at=np.int32(feature_idx), value=np.float32(values)
        )

    features_col = make_text_udf(
        spark, featurize, "ARRAY<STRUCT<at INT, value FLOAT>>"
    )(F.col("data"))
    table = examples.select("doc_id", "toxic", features_col.alias("features")).toArrow()
    _, toxic, features = (
        column.combine_chunks() for column in table.sort_by("doc_id").columns
    )
    toxic = toxic.to_numpy(zero_copy_only=False)
    example_idx = features.value_parent_indices().to_numpy()
    feature_idx, values = (field.to_numpy() for field in features.flatten().flatten())
    sample_weights = np.where(toxic, np.sqrt((~toxic).sum() / toxic.sum()), 1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        log_odds = (
            np.bincount(example_idx, values * weights[feature_idx], len(toxic)) + bias
        )
        loss = sample_weights @ (np.logaddexp(0, log_odds) - toxic * log_odds)
        error = sample_weights * (_sigmoid(log_odds) - toxic)
        gradient = (
            np.bincount(feature_idx, values * error[example_idx], len(weights))
            + penalty * weights
        )
        return loss + penalty / 2 * weights @ weights, np.append(gradient, error.sum())

    return minimize(objective, len(slots) + 1, iterations=100)


def _extract_features(
    texts: Texts, slot_mask: np.ndarray, slots: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, index into ``slots`` and value of each nonzero feature."""
    text_idx, ngram_slots, counts, n_characters = _count_hashed_ngrams(texts, slot_mask)
    feature_idx = np.searchsorted(slots, ngram_slots)
    density = counts * DENSITY_UNIT / (n_characters[text_idx] + DENSITY_DAMPING)
    return text_idx, feature_idx, ratios[feature_idx] * np.sqrt(density)


def _count_hashed_ngrams(
    texts: Texts, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, slot and count of each text's distinct n-grams, plus text lengths.

    Texts are normalised first: A-Z is lowercased, with one space between words and at both ends.
    """
    words = Words.of(texts, _SEPARATORS)
    data = np.append(np.uint8(SPACE), words.data)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    text_boundaries = np.searchsorted(char_offsets, words.starts[words.firsts])
    find_text_index = partial(np.searchsorted, text_boundaries[1:], side="right")
    hashes, packed_keys = SpanHashes(data), []
    for length in GRAM_LENGTHS:
        slots = top_bits(
            hashes(char_offsets[:-length], char_offsets[length:]), SLOT_BITS
        )
        starts = (
            np.arange(len(slots))
            if slot_mask is None
            else np.flatnonzero(slot_mask[slots])
        )
        text_idx = find_text_index(starts)
        is_within_text = starts + length - 1 <= text_boundaries[text_idx + 1]
        packed_keys.append((text_idx << SLOT_BITS | slots[starts])[is_within_text])
    keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return (
        keys >> SLOT_BITS,
        keys & (1 << SLOT_BITS) - 1,
        counts,
        np.diff(text_boundaries),
    )


def _build_slot_mask(slots: np.ndarray) -> np.ndarray:
    slot_mask = np.zeros(1 << SLOT_BITS, bool)
    slot_mask[slots] = True
    return slot_mask


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
