"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are affixes, character n-grams and lexicon membership. Corpora have only
document-level labels, so the CRF learns its transitions from synthetic code-switched text
spliced from runs of their words. Inference is a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import (
    Incidence,
    minimize_adam,
    build_list_array,
    run_offsets,
    build_struct_array,
)
from reelwise.llm.chains import forward_backward
from reelwise.llm.columns import map_texts
from reelwise.llm.sampling import labelled_sample
from reelwise.llm.words import Features, Vocabulary, Words, concat_features

UNDETERMINED = "und"
_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"

_AFFIX_SIZES = (1, 2, 3, 4)
_GRAM_SIZES = (1, 2, 3)
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS, _CHAIN_WORDS = 12, 48
_PENALTY = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. `weights` has one row per feature in `keys` and one column per language in `languages`."""

    languages: list[str]
    lexicons: list[np.ndarray]
    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts.to_pylist())
        features = Incidence.of_keys(
            *_extract_features(words.vocabulary, self.lexicons),
            len(words.vocabulary),
            self.keys,
        )
        lengths = np.bincount(words.text, minlength=len(texts))
        posterior, _ = forward_backward(
            (features @ self.weights)[words.entry], lengths, self.transitions
        )

        text_word_matrix = Incidence(
            words.text, np.arange(len(posterior)), (len(texts), len(posterior))
        )
        mean_posterior = text_word_matrix @ posterior / np.maximum(lengths, 1)[:, None]
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predictions = posterior.argmax(axis=1)
        span_offsets = run_offsets(words.text, predictions)
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        spans = {
            "start": words.start[first],
            "end": words.end[last],
            "lang": lang_names.take(predictions[first]),
        }
        return build_struct_array(
            lang=lang_names.take(
                np.where(
                    lengths > 0, mean_posterior.argmax(axis=1), len(self.languages)
                )
            ),
            score=(
                mean_posterior.max(axis=1).clip(0, 1)
                if len(self.keys)
                else np.zeros(len(texts))
            ),
            spans=build_list_array(words.text[first], len(texts), **spans),
        )


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_bytes: int = 1_500_000,
    excerpt_chars: int = 1_000,
    steps: int = 40,
) -> LanguageModel:
    """Fit the CRF on at most `sample_bytes` of text, split equally across languages.

    Each document contributes at most `excerpt_chars` characters, starting at an offset derived from
    its content hash. Rows with a null text or language are ignored. If the sample contains no words,
    the model labels every text 'und', with score 0.
    """
    start = (
        F.pmod(
            F.xxhash64(text_col),
            F.greatest(F.length(text_col) - excerpt_chars + 1, F.lit(1)),
        )
        + 1
    )
    excerpt = F.substring(text_col, start.cast("int"), excerpt_chars)
    labelled_df = docs.select(
        excerpt.alias("text"), F.col(lang_col).cast("string").alias("label")
    )
    return _train(*labelled_sample(labelled_df, sample_bytes), steps)


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add or replace the struct column `output_col` with language predictions. Other columns are unchanged.

    Rows are labelled independently, so duplicates get identical labels and empty input stays empty.
    Each text is one chain, regardless of length. `lang` is the language with the highest expected
    fraction of words, with ties broken alphabetically, and `score` is that fraction. `spans` lists
    runs of same-language words as code point ranges, end exclusive. A text that is null or
    has no letters is labelled 'und', with score 0 and no spans.
    """
    return docs.withColumn(
        output_col, map_texts(docs, text_col, model.label, _RESULT_TYPE)
    )


def _extract_features(
    vocabulary: Vocabulary, lexicons: Sequence[np.ndarray]
) -> Features:
    vocab_ids, word_keys = vocabulary.whole()
    lexicon_matches = [vocab_ids[np.isin(word_keys, lexicon)] for lexicon in lexicons]
    return concat_features(
        [
            *map(vocabulary.prefixes, _AFFIX_SIZES),
            *map(vocabulary.suffixes, _AFFIX_SIZES),
            *map(vocabulary.grams, _GRAM_SIZES),
            *(
                (ids, np.full(len(ids), lexicon_idx, np.uint64))
                for lexicon_idx, ids in enumerate(lexicon_matches)
            ),
        ]
    )


def _train(texts: list[str], labels: list[str], steps: int) -> LanguageModel:
    """Maximize the L2-regularized conditional log-likelihood of the spliced chains."""
    words = Words.of(texts)
    if not len(words.entry):
        return LanguageModel(
            [UNDETERMINED],
            [],
            np.zeros(0, np.uint64),
            np.zeros((0, 1)),
            np.zeros((1, 1)),
        )
    languages, text_language = np.unique(labels, return_inverse=True)
    num_langs = len(languages)
    order = _splice_word_order(words.text)
    vocab_ids = words.entry[order]
    targets = np.eye(num_langs)[text_language[words.text[order]]]
    chain, position = np.divmod(np.arange(len(order)), _CHAIN_WORDS)
    lengths = np.bincount(chain)
    next_idx = np.flatnonzero(position)
    observed_transitions = targets[next_idx - 1].T @ targets[next_idx]

    occurrences = Incidence(
        vocab_ids, np.arange(len(vocab_ids)), (len(words.vocabulary), len(vocab_ids))
    )
    _, word_keys = words.vocabulary.whole()
    lexicons = [
        word_keys[counts >= _LEXICON_MIN_COUNT] for counts in (occurrences @ targets).T
    ]
    feature_rows, all_keys = _extract_features(words.vocabulary, lexicons)
    keys = np.unique(all_keys)
    features = Incidence.of_keys(feature_rows, all_keys, len(words.vocabulary), keys)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        posterior, expected_transitions = forward_backward(
            (features @ params[num_langs:])[vocab_ids], lengths, params[:num_langs]
        )
        weight_gradient = features.transposed @ (occurrences @ (posterior - targets))
        return (
            np.vstack([expected_transitions - observed_transitions, weight_gradient])
            + _PENALTY * params
        )

    fitted_params = minimize_adam(
        compute_gradient, np.zeros((num_langs + len(keys), num_langs)), steps, rate=0.2
    )
    return LanguageModel(
        languages.tolist(),
        lexicons,
        keys,
        fitted_params[num_langs:],
        fitted_params[:num_langs],
    )


def _splice_word_order(text_ids: np.ndarray) -> np.ndarray:
    """Return a permutation of the words that interleaves short runs from different texts."""
    rng = np.random.default_rng(0)
    is_run_start = (rng.random(len(text_ids)) < 1 / _MEAN_RUN_WORDS) | (
        np.diff(text_ids, prepend=0) > 0
    )
    run_ids = np.cumsum(is_run_start)
    return np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
