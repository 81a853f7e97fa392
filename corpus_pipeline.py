"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir`
is the warehouse directory containing the `documents` and `labels` tables. Every stage except the
last preserves its input columns. Null and empty texts are treated as documents with no words, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.mixing import mixed_stream, tempered_weights
from reelwise.llm.packing import pack
from reelwise.llm.pii import fit_pii, redact_pii
from reelwise.llm.queries import SEQUENCE_TOKENS, document_pieces, toxicity_model
from reelwise.llm.simhash import drop_near_duplicates
from reelwise.llm.toxicity import drop_toxic
from reelwise.operators.frames import repartition_if_small
from reelwise.session import build_session
from reelwise.sources.scratch import IterationCheckpoint
from reelwise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the warehouse labels."""
    return drop_toxic(repartition_if_small(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL] and recompute `n_chars`. No rows are dropped."""
    return redact_pii(repartition_if_small(docs), fit_pii(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, downsampling the large ones.

    Documents without a source are treated as one additional source.
    """
    return mixed_stream(docs, tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack(document_pieces(docs), SEQUENCE_TOKENS).pieces.withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a warehouse into packed training sequences."
    )
    parser.add_argument(
        "warehouse", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the placed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.warehouse).write.parquet(args.output)


if __name__ == "__main__":
    main()
