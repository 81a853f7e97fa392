"""PII detection with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Labelers vote on every span matched by a rule. Expectation-maximization estimates each labeler's
accuracy from the vote pattern counts over the whole corpus. The resulting soft labels train a
logistic classifier, which also uses a span's shape, words and context as features and makes the
final decision on candidate spans. Spans matched by the base rules are always kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.arrays import Incidence, minimize_adam, expand_runs
from reelwise.llm.columns import map_texts, text_batch_slices
from reelwise.llm.pii_labelers import LABELERS, apply_labelers, extract_words
from reelwise.llm.pii_spans import BASE_RULES, CANDIDATE_RULES, KINDS, Span, find_spans
from reelwise.session import ship_package
from reelwise.sources.scratch import materialize

_SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, base: boolean, score: double>>"
)

# Labeler accuracy has a prior of 17 correct votes out of 20, and is clipped to stay above chance.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_TOLERANCE = 1e-7

# The rules are permissive, so a span on which every labeler abstains is rarely PII.
_NO_VOTE_PROBABILITY = 0.05
_PENALTY = 0.1


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII detector, with `reliabilities` by labeler name and classifier `weights` by feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    threshold: float

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's PII spans sorted by start and kind, skipping candidates that are already fully covered."""
        spans_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
        covered: dict[int, bytearray] = defaultdict(bytearray)
        scored_spans = [(span, True, 1.0) for span in find_spans(texts, BASE_RULES)]
        scored_spans += [
            (span, False, self._score(span))
            for span in find_spans(texts, CANDIDATE_RULES)
        ]
        for (row, kind, start, end, *_), is_base, score in scored_spans:
            if (
                is_base
                or score >= self.threshold
                and covered[row].count(1, start, end) < end - start
            ):
                covered[row].extend(bytes(max(end - len(covered[row]), 0)))
                covered[row][start:end] = b"\x01" * (end - start)
                spans_by_row[row].append(
                    {
                        "kind": kind,
                        "start": start,
                        "end": end,
                        "base": is_base,
                        "score": score,
                    }
                )
        return [
            sorted(spans, key=lambda span: (span["start"], KINDS.index(span["kind"])))
            for spans in spans_by_row
        ]

    def redact(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(_masked, texts.to_pylist(), self.find(texts)), pa.string())

    def _score(self, span: Span) -> float:
        return float(
            _logistic(
                sum(
                    self.weights.get(name, 0.0)
                    for name in _extract_features(span, apply_labelers(span))
                )
            )
        )


def fit_pii(
    docs: DataFrame,
    text: str = "text",
    spans_per_pattern: int = 200,
    threshold: float = 0.6,
) -> PiiModel:
    """Fit a PII model on unlabeled text. The model accepts candidates that score at least `threshold`.

    Reliabilities are estimated from all spans in the corpus. The classifier is trained on at most
    `spans_per_pattern` distinct spans per vote pattern; the labelers can produce fewer than a thousand
    patterns. If the corpus has no spans, all labelers get the same reliability.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text")).dropna()
    span_counts = texts.mapInArrow(
        _voted_spans, "votes array<int>, features array<string>, spans long"
    )
    span_counts = materialize(
        span_counts.groupBy("votes", "features").agg(F.sum("spans").alias("spans"))
    )
    pattern_counts = sorted(span_counts.groupBy("votes").agg(F.sum("spans")).collect())
    reliability = estimate_reliabilities(
        _vote_matrix(pattern_counts), np.array([count for _, count in pattern_counts])
    )

    sample_rank = F.row_number().over(
        Window.partitionBy("votes").orderBy(F.xxhash64("features"))
    )
    sample = sorted(
        span_counts.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= spans_per_pattern)
        .collect()
    )
    labels = soft_labels(_vote_matrix(sample), reliability)
    reliability_by_name = {
        labeler.__name__: float(accuracy)
        for labeler, accuracy in zip(LABELERS, reliability, strict=True)
    }
    return PiiModel(
        reliability_by_name,
        _train_classifier(
            [row.features for row in sample], labels, reliability_by_name
        ),
        threshold,
    )


def with_pii(
    docs: DataFrame, model: PiiModel, text: str = "text", name: str = "pii"
) -> DataFrame:
    """Add or replace the array column `name` with the PII spans detected in each text.

    Each span has a `kind`, code point offsets (`end` is exclusive), a `base` flag for base rule matches,
    and a `score`. Spans of different kinds may overlap; those with the same start follow the order of
    `KINDS`. Texts are scanned in full regardless of length, and null or empty texts have no spans.
    Duplicate rows get identical spans, other columns are unchanged, and empty input produces empty output.
    """
    return docs.withColumn(
        name,
        map_texts(docs, text, lambda texts: pa.array(model.find(texts)), _SPANS_TYPE),
    )


def redact_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged under the first span's placeholder. All rows, other characters and
    other columns are preserved, and null texts stay null.
    """
    return docs.withColumn(
        text,
        F.when(F.col(text).isNotNull(), map_texts(docs, text, model.redact, "string")),
    )


def soft_labels(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, assuming a uniform prior and independent labeler errors."""
    log_odds = votes @ np.log(reliability / (1 - reliability))
    return np.where(votes.any(axis=1), _logistic(log_odds), _NO_VOTE_PROBABILITY)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by EM over the patterns in `votes` and their `counts`."""
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        pii_probability = soft_labels(votes, reliability)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        updated = (
            (expected_correct + _PRIOR_RIGHT) / (counts @ np.abs(votes) + _PRIOR_VOTES)
        ).clip(*_RELIABILITY_RANGE)
        if np.abs(updated - reliability).max() < _TOLERANCE:
            return updated
        reliability = updated


def _voted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "votes": pa.list_(pa.int32()),
            "features": pa.list_(pa.string()),
            "spans": pa.int64(),
        }
    )
    for texts in (
        batch["text"][batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["text"])
    ):
        span_votes = (
            (span, apply_labelers(span))
            for span in find_spans(texts, BASE_RULES + CANDIDATE_RULES)
        )
        counts = Counter(
            (tuple(votes), tuple(_extract_features(span, votes)))
            for span, votes in span_votes
        )
        rows = [
            {"votes": votes, "features": features, "spans": count}
            for (votes, features), count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_features(span: Span, votes: Sequence[int]) -> list[str]:
    shape = span.value
    for pattern, replacement in (
        ("[a-zß-ÿ]+", "a"),
        ("[A-ZÀ-Þ]+", "A"),
        ("[0-9]+", "9"),
    ):
        shape = re.sub(pattern, replacement, shape)
    vote_features = [
        f"{labeler.__name__}:{vote}"
        for labeler, vote in zip(LABELERS, votes, strict=True)
        if vote
    ]
    return [
        f"kind:{span.kind}",
        f"shape:{shape[:12]}",
        *(vote_features or ["no votes"]),
        *(
            f"word:{word}"
            for word in extract_words(span.value)
            if span.kind in ("person", "address")
        ),
        *(f"before:{word}" for word in extract_words(span.before)[-1:]),
        *(f"after:{word}" for word in extract_words(span.after)[:1]),
    ]


def _vote_matrix(rows: Sequence) -> np.ndarray:
    return np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))


def _train_classifier(
    spans: Sequence[list[str]], labels: np.ndarray, reliabilities: dict[str, float]
) -> dict[str, float]:
    """Fit a logistic regression by minimizing the expected log loss under the soft `labels`.

    L2 regularization shrinks each vote's weight toward its labeler's log odds, and all other weights
    toward 0, so the classifier falls back on the weighted vote for spans unlike any in the corpus.
    """
    labeler_log_odds = {
        name: math.log(accuracy / (1 - accuracy))
        for name, accuracy in reliabilities.items()
    }
    prior = dict.fromkeys((name for features in spans for name in features), 0.0)
    prior |= {
        f"{name}:{vote}": vote * log_odds
        for name, log_odds in labeler_log_odds.items()
        for vote in (-1, 1)
    }
    feature_index = {name: idx for idx, name in enumerate(prior)}
    prior_weights = np.array(list(prior.values()))
    rows, _ = expand_runs(np.array([len(features) for features in spans], int))
    columns = np.array(
        [feature_index[name] for features in spans for name in features], int
    )
    design_matrix = Incidence(rows, columns, (len(spans), len(prior)))

    def gradient(weights: np.ndarray) -> np.ndarray:
        return design_matrix.transposed @ (
            _logistic(design_matrix @ weights) - labels
        ) + _PENALTY * (weights - prior_weights)

    return dict(
        zip(
            prior,
            minimize_adam(gradient, prior_weights, steps=400, rate=0.1).tolist(),
            strict=True,
        )
    )


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _masked(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
