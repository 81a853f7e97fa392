from itertools import pairwise, product

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.chains import forward_backward
from reelwise.llm.language import fit_languages, with_language
from reelwise.llm.queries import document_languages
from reelwise.llm.words import Words
from reelwise.operators.frames import create_local_df
from tests.llm.samples import make_documents, make_random_text, with_conflicting_columns
from tests.support import (
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

# Synthetic languages, two of which share the word "na".
SYLLABLES = {"aa": "ba de ki lo na", "bb": "sch ung ör pf na", "cc": "жа ди ло ку"}


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(0)
    rows = [
        (make_random_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    rows += [rows[0], (None, "aa"), ("", "aa"), ("ba", None)]
    return fit_languages(create_local_df(spark, rows, "text string, lang string"))


@settings(deadline=None)
@given(st.lists(st.text("aZé.\n 1_字😀İ́", max_size=12), max_size=4))
def test_tokenizes_words_as_letter_sequences(texts):
    words = Words.of(texts)
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(
            words.text, words.start, words.end, strict=True
        )
    ]
    assert actual == [
        word
        for text in texts
        for word in regex.findall(r"\p{M}*\p{L}[\p{L}\p{M}]*", text)
    ]
    word_keys = words.vocabulary.whole()[1][words.entry]
    assert len(set(word_keys)) == len({word.lower() for word in actual})


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 5])
    emissions = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    posterior = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(13), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            posterior[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(emissions, lengths, transitions)
    assert np.allclose(actual[0], posterior) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    segments = [
        "bade kilo na loba deki",
        "schung örpf na ungör pfsch",
        "жади локу кужа",
    ]
    text = ", ".join(segments)
    (row,) = collect_records(
        with_language(make_documents(spark, [text]), model).select("language.*")
    )
    spans = [(text[span["start"] : span["end"]], span["lang"]) for span in row["spans"]]
    assert spans == list(zip(segments, SYLLABLES, strict=True))
    assert row["score"] == pytest.approx(5 / 13, abs=0.02)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_texts(spark, as_if_large, model):
    texts = [
        None,
        "",
        "12 ... 😀",
        "BADE",
        "BADE",
        "bade " * 20_000 + "schung " * 60_000,
        "ör" * 200_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 3, 4, 5]), "language", "lang"
    )
    labelled_df = with_language(docs_df, model)
    assert labelled_df.columns == docs_df.columns
    _, langs, scores = zip(
        *collect_sorted_tuples(
            labelled_df.select("doc_id", "language.lang", "language.score")
        ),
        strict=True,
    )
    assert langs == ("und", "und", "und", "aa", "aa", "bb", "bb")
    assert scores == pytest.approx([0, 0, 0, 1, 1, 0.75, 1], abs=0.02)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = create_local_df(spark, [], "text string, lang string")
    model = fit_languages(empty_df)
    assert collect_records(with_language(empty_df, model)) == []
    actual_df = with_language(
        make_documents(spark, ["some words", None]), model
    ).select("language.lang", "language.score")
    assert collect_sorted_tuples(actual_df) == [("und", 0), ("und", 0)]


def test_held_out_accuracy(spark, warehouse):
    predictions = collect_by_key(document_languages(spark, warehouse), "doc_id")
    labelled_rows = run_sql("SELECT doc_id, lang FROM documents", warehouse)
    held_out_rows = [
        row for row in labelled_rows if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(held_out_rows) > 200
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.98
    )
