"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.columns import with_offset
from reelwise.operators.joins import skew_join
from reelwise.sources.scratch import materialize

# Fixed per-row overhead, so that the byte limit also bounds the row count.
_ROW_BYTES = 64


def labelled_sample(
    texts: DataFrame, max_bytes: int, labels: DataFrame | None = None
) -> tuple[list[str], list]:
    """Sample distinct (`text`, `label`) pairs with at most `max_bytes` of text in total, as two lists.

    `label` comes from `labels`, joined on `id`, if given, and otherwise from `texts`.
    Each label gets an equal byte budget, filled in text hash order, so the sample is independent
    of ids and partitioning. Rows with nulls and texts that exceed the budget on their own are
    excluded. Only hashes and sizes are shuffled to select the sample.
    """
    hashed_df = texts.dropna(subset="text").withColumn("key", F.xxhash64("text"))
    metadata_df = hashed_df.withColumn(
        "bytes", F.octet_length("text") + _ROW_BYTES
    ).drop("text")
    if labels is not None:
        metadata_df = skew_join(metadata_df, labels.dropna(), "id", keys_like=texts)
    sizes_df = materialize(
        metadata_df.select("key", "label", "bytes").dropna().distinct()
    )
    label_budget = max_bytes // max(sizes_df.select("label").distinct().count(), 1)
    offsets_df = with_offset(
        sizes_df.filter(F.col("bytes") <= label_budget),
        "label",
        "key",
        F.col("bytes"),
        "before",
    )
    selected_keys = offsets_df.filter(
        F.col("before") + F.col("bytes") <= label_budget
    ).select("key", "label")
    sample_df = (
        hashed_df.select("key", "text")
        .join(F.broadcast(selected_keys), "key")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    return sample["text"].to_pylist(), sample["label"].to_pylist()
