"""Queries that apply each corpus operator to a full warehouse table with its production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.embedding_dedup import embedding_groups
from reelwise.llm.language import fit_languages, with_language
from reelwise.llm.mixing import pfair_mix, tempered_weights
from reelwise.llm.packing import pack, token_pieces
from reelwise.llm.pii import fit_pii, with_pii
from reelwise.llm.pii_spans import BASE_RULES
from reelwise.llm.sharding import assign_shards, compute_shard
from reelwise.llm.simhash import simhash_groups
from reelwise.llm.top_k import top_k_search
from reelwise.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, with_toxicity
from reelwise.llm.warc import read_warc, write_warc
from reelwise.operators.frames import repartition_if_small
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, read_tables

SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

_ID_BYTES = 8
_QUERY_EVERY = 50


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9 and flag the smallest id in each as `kept`."""
    groups = embedding_groups(read_table(spark, folder, "embeddings"), cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling to 25."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(
        sizes_df.withColumn(
            "grown_shard", compute_shard(sizes_df, "doc_id", SHARDS + 1)
        ),
        SHARDS,
    ).select(*sizes_df.columns, "shard", "slot", "grown_shard")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches by quantized inner product for every 50th embedding, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % _QUERY_EVERY == 0)
    return top_k_search(queries, embeddings, k=5, scale=256).withColumnRenamed(
        "match_id", "vec_id"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its language switches. Training excludes the holdout set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~_is_holdout()))
    return with_language(repartition_if_small(docs.drop("lang")), model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.greatest(F.size("language.spans") - 1, F.lit(0)).alias("switches"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentence spans. Training excludes the holdout set."""
    docs = repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return with_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("toxicity.sentences"), "start", "end").alias("sentences"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_path, revisit_bytes=100)
    return read_warc(spark, archive_path).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's slot in a mixed stream that weights sources by the square root of their size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return pfair_mix(docs, tempered_weights(docs)).select("doc_id", "source", "mix.*")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = document_pieces(read_table(spark, folder, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of three-word shingles, linking at Hamming distance <= 2."""
    groups = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the base rule matches."""
    docs = repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    pii_df = with_pii(docs, fit_pii(docs)).withColumn(
        "base", F.expr("filter(pii, span -> span.base)")
    )
    count_template = "bigint(size(filter(base, span -> span.kind = '{0}'))) AS n_{0}"
    return pii_df.select(
        "doc_id",
        *(F.expr(count_template.format(rule.kind)) for rule in BASE_RULES),
        F.sha2(_format_spans(F.col("base"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("pii"), "kind", "start", "end").alias("spans"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the warehouse's labelled documents, excluding the holdout set."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    return fit_toxicity(docs, labels.filter(~_is_holdout()))


def document_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_folder` defaults to the TOKENIZER_DIR environment variable."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _is_holdout() -> Column:
    """Flag a deterministic 25% of the documents as the holdout set for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
