import os

import numpy as np
import pytest

from reelwise.llm.queries import toxicity_scores
from reelwise.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from reelwise.operators.frames import create_local_df
from tests.llm.samples import make_documents, make_random_text, with_conflicting_columns
from tests.support import (
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

# Synthetic insults used as test data.
INSULTS = ["zorgish", "quaxhead", "blemmer"]


def fit_toxicity_model(spark, rows):
    labels = create_local_df(
        spark, enumerate(label for _, label in rows), "doc_id long, toxic int"
    )
    docs = make_documents(spark, [*(text for text, _ in rows), "without a label"])
    return fit_toxicity(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels.union(labels), "text"),
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on eight-sentence documents, where each toxic document has one or two toxic sentences."""
    rng, rows = np.random.default_rng(0), []
    for doc_index in range(240):
        sentences = [make_random_text(rng, 8) for _ in range(8)]
        for toxic_index in rng.integers(0, 8, 2 if doc_index % 4 == 0 else 0):
            sentences[toxic_index] += f" {rng.choice(INSULTS)}"
        rows.append((". ".join(sentences), int(doc_index % 4 == 0)))
    rows += [rows[0], (None, 1), ("", 1), ("zorgish", None)]
    return fit_toxicity_model(spark, rows)


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    text = "Bade kilo 😀 muna. Riso ZORGISH tuve! Deki lomu\nquaxhead nari? Sotu veba."
    (row,) = collect_records(
        with_toxicity(make_documents(spark, [text]), model).select("toxicity.*")
    )
    assert [text[span["start"] : span["end"]] for span in row["sentences"]] == [
        "Riso ZORGISH tuve",
        "quaxhead nari",
    ]
    non_toxic_prob = np.prod([1 - 0.6 * span["score"] for span in row["sentences"]])
    assert row["score"] == pytest.approx(1 - 0.995 * non_toxic_prob, abs=0.01)


def test_scoring_and_filtering_handle_edge_case_texts(spark, as_if_large, model):
    non_toxic_text = "bade kilo muna. " * 100_000
    texts = [
        None,
        "",
        "?! 12",
        non_toxic_text,
        non_toxic_text + "blemmer",
        "blemmer",
        "blemmer",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 5, 5]), "toxicity", "score"
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            with_toxicity(docs, model).select("doc_id", "toxicity.score")
        )
    ]
    assert scores[:4] == pytest.approx([0.005] * 4) and scores[4:] == pytest.approx(
        [0.6] * 3, abs=0.1
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert collect_sorted_tuples(non_toxic_df.select("doc_id", "toxicity")) == [
        (None, "extra"),
        (1, "extra"),
        (2, "extra"),
        (3, "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [("calm words", 0)], [("zorgish zorgish", 1)]])
def test_drops_no_rows_when_training_data_lacks_a_class(spark, rows):
    docs = create_local_df(spark, rows, "text string, toxic int")
    assert (
        collect_sorted_tuples(drop_toxic(docs, fit_toxicity_model(spark, rows))) == rows
    )


def test_held_out_recall_and_false_positive_rate(spark):
    warehouse = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_by_id = collect_by_key(toxicity_scores(spark, warehouse), "doc_id")
    labels = [
        row
        for row in run_sql("SELECT doc_id, toxic FROM labels", warehouse)
        if scores_by_id[row["doc_id"]]["held_out"]
    ]
    non_toxic_preds, toxic_preds = (
        [
            scores_by_id[row["doc_id"]]["predicted"]
            for row in labels
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.9 and np.mean(non_toxic_preds) < 0.01
