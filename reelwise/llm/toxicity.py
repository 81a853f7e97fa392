"""Toxicity classification by multiple-instance learning: sentence scores are learned from document labels.

Each sentence is scored by a logistic model over its words and their affixes. The document score is
the noisy-OR of the sentence probabilities and a small leak term. Weights are sparse and non-negative,
so benign words cannot offset toxic ones. Sentences with no weighted features contribute nothing, so
length alone never makes a text toxic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import (
    Incidence,
    minimize_adam,
    expand_runs,
    build_list_array,
    run_offsets,
    build_struct_array,
)
from reelwise.llm.columns import map_texts, private_name
from reelwise.llm.sampling import labelled_sample
from reelwise.llm.words import Features, Vocabulary, Words, concat_features

THRESHOLD = 0.3
_RESULT_TYPE = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"

_AFFIX_SIZES = (3, 4, 5, 6)
_BASELINE_LOG_ODDS = -6.0
_LEAK = 0.005
_PENALTY = 0.5

# Probability that a toxic sentence makes its document toxic. It is below 1 so that no single sentence
# fully explains a label, and the model also learns from the document's other toxic sentences.
_STRENGTH = 0.6

# A feature is selected if it recurs in toxic text and is at least this many times as frequent as in clean text.
_MIN_LIFT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The feature `keys` that raise a sentence's toxicity score, and their `weights` in log odds."""

    keys: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array, threshold: float) -> pa.Array:
        words = Words.of(texts.to_pylist())
        features = Incidence.of_keys(
            *_extract_features(words.vocabulary), len(words.vocabulary), self.keys
        )
        offsets = run_offsets(words.sentence)
        first, last = offsets[:-1], offsets[1:] - 1
        probs = _toxicity_probability(
            np.add.reduceat((features @ self.weights)[words.entry], first)
        )
        doc_scores = _noisy_or(probs, words.text[first], len(texts))
        first, last, probs = (
            values[probs >= threshold] for values in (first, last, probs)
        )
        toxic_spans = build_list_array(
            words.text[first],
            len(texts),
            start=words.start[first],
            end=words.end[last],
            score=probs,
        )
        return build_struct_array(score=doc_scores, sentences=toxic_spans)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_bytes: int = 10_000_000,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a model on up to `sample_bytes` of whole documents, with half the budget for each binary `label`.

    `key` is used only to join documents to their `labels`. Rows with nulls are ignored, and duplicate
    rows count once. If either class has no examples, the model classifies no text as toxic.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    binary_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("boolean").alias("label")
    )
    sample, is_toxic = labelled_sample(texts, sample_bytes, binary_labels)
    return _train(sample, np.array(is_toxic, bool), steps)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    name: str = "toxicity",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the struct column `name` with toxicity results. Other columns are unchanged.

    Rows are scored independently, so duplicates get equal scores and empty input gives empty output.
    `score` is the probability that the full, untruncated text is toxic. `sentences` lists the sentences
    that score at least `threshold`, as code point ranges from first to last word, end exclusive.
    A null or empty text has no sentences and the minimum score, 0.005.
    """
    return docs.withColumn(
        name,
        map_texts(docs, text, partial(model.score, threshold=threshold), _RESULT_TYPE),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Null and empty texts are kept."""
    tmp_col = private_name("toxicity")
    return (
        with_toxicity(docs, model, text, tmp_col, threshold)
        .filter(F.col(tmp_col)["score"] < threshold)
        .drop(tmp_col)
    )


def _extract_features(vocabulary: Vocabulary) -> Features:
    affixes = [
        *map(vocabulary.prefixes, _AFFIX_SIZES),
        *map(vocabulary.suffixes, _AFFIX_SIZES),
    ]
    return concat_features([vocabulary.whole(), *affixes])


def _toxicity_probability(weighted_sum: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-_BASELINE_LOG_ODDS - weighted_sum))


def _noisy_or(
    sentence_probs: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> np.ndarray:
    log_clean_probs = np.log1p(-_STRENGTH * sentence_probs) - np.log1p(
        -_STRENGTH * _toxicity_probability(0.0)
    )
    return 1 - (1 - _LEAK) * np.exp(np.bincount(doc_idx, log_clean_probs, num_docs))


def _train(texts: list[str], is_toxic: np.ndarray, steps: int) -> ToxicityModel:
    """Maximize the likelihood of the document labels under an L1 penalty."""
    words = Words.of(texts)
    vocab_idx, all_keys = _extract_features(words.vocabulary)
    keys = _select_features_by_lift(words, is_toxic, vocab_idx, all_keys)
    features = Incidence.of_keys(vocab_idx, all_keys, len(words.vocabulary), keys)

    matched_idx = np.flatnonzero(np.isin(words.entry, features.rows))
    offsets = run_offsets(words.sentence[matched_idx])
    doc_idx = words.text[matched_idx[offsets[:-1]]]
    sentences = Incidence(
        expand_runs(np.diff(offsets))[0],
        words.entry[matched_idx],
        (len(doc_idx), len(words.vocabulary)),
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        probs = _toxicity_probability(sentences @ (features @ weights))
        doc_grad = 1 - is_toxic / _noisy_or(probs, doc_idx, len(texts))
        logit_grad = (
            doc_grad[doc_idx]
            * _STRENGTH
            * probs
            * (1 - probs)
            / (1 - _STRENGTH * probs)
        )
        return features.transposed @ (sentences.transposed @ logit_grad) + _PENALTY

    weights = minimize_adam(
        compute_gradient, np.zeros(len(keys)), steps, rate=0.2, floor=0
    )
    return ToxicityModel(keys[weights > 0], weights[weights > 0])


def _select_features_by_lift(
    words: Words, is_toxic: np.ndarray, vocab_idx: np.ndarray, all_keys: np.ndarray
) -> np.ndarray:
    keys, feature_idx = np.unique(all_keys, return_inverse=True)
    feature_matrix = Incidence(
        feature_idx, vocab_idx, (len(keys), len(words.vocabulary))
    )
    toxic_words = words.entry[is_toxic[words.text]]
    clean_words = words.entry[~is_toxic[words.text]]
    toxic_counts, clean_counts = (
        feature_matrix @ np.bincount(ids, minlength=len(words.vocabulary))
        for ids in (toxic_words, clean_words)
    )
    return keys[
        (toxic_counts > 1)
        & (
            toxic_counts * len(clean_words)
            >= _MIN_LIFT * (clean_counts + 0.5) * len(toxic_words)
        )
    ]
