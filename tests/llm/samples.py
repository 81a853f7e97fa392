"""Sample DataFrames and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.queries import TOKENIZER_FILE
from reelwise.operators.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id node root bucket label key row piece length partition weight lane block total size base".split()


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id long, text string")


def make_embeddings(
    spark: SparkSession, vectors: Sequence, ids: Sequence[int | None] | None = None
) -> DataFrame:
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    rows = zip(range(len(embeddings)) if ids is None else ids, embeddings, strict=True)
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns named after the operators' internal columns and `names`, plus one that needs quoting."""
    extra_columns = [
        name
        for name in (*CONFLICTING_COLUMNS, *names, "a.b c")
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def make_random_text(
    rng: np.random.Generator,
    num_words: int,
    syllables: str = "ba de ki lo mu na ri so tu ve",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(num_words)
    )


def brute_force_components(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum id in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while (
        (
            new_labels := np.where(adjacency, labels, labels[:, None])
            .min(axis=1)
            .clip(max=labels)
        )
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
