import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwise.llm import queries, queries_sql
from reelwise.llm.__main__ import main
from reelwise.operators.frames import create_local_df
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import read_table, read_tables, table_path
from tests.llm.samples import make_random_text, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    collect_records,
    collect_sorted_tuples,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_GROUPS),
        (queries.best_matches, queries_sql.BEST_MATCHES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql(spark, warehouse, query, sql):
    assert_matches_sql(query(spark, warehouse), sql, warehouse)


def test_held_out_labels_and_sources_do_not_leak_into_models(
    spark, small_warehouse, tmp_path
):
    docs, labels = read_tables(spark, small_warehouse, "documents", "labels")
    is_held_out = F.col("doc_id").isin(
        [n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2]
    )
    overrides = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    docs.withColumns(overrides).write.parquet(table_path(str(tmp_path), "documents"))
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    for query in (queries.document_languages, queries.toxicity_scores):
        results = (query(spark, folder) for folder in (small_warehouse, str(tmp_path)))
        baseline_df, modified_df = (
            result.withColumn("score", F.round("score", 9)) for result in results
        )
        assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(modified_df)
        assert baseline_df.filter(F.col("held_out") != is_held_out).isEmpty()


def test_each_stage_handles_injected_and_edge_case_rows(spark, warehouse):
    # The injected texts, including the insults and the email address, are synthetic test data.
    rng = np.random.default_rng(0)
    base_text = make_random_text(rng, 3_000)
    injected_texts = {
        -1: base_text,
        -2: base_text,
        -3: base_text + " more",
        -4: f"{make_random_text(rng, 50)}. You stupid idiot. Worthless trash.",
        -5: f"{make_random_text(rng, 50)} someone@example.org",
        -6: None,
        -7: "",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    rows += [
        (n, make_random_text(rng, 40), "en", "flood", 0) for n in range(10_000, 10_600)
    ]
    injected_df = create_local_df(spark, [*rows, rows[4]], DOCUMENTS_SCHEMA)
    docs = with_conflicting_columns(
        read_table(spark, warehouse, "documents").union(injected_df)
    )
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, warehouse)))
    assert all(output.columns == columns for output in outputs[:-1])

    assert sorted(
        row["doc_id"] for row in collect_records(outputs[0].filter("doc_id < 0"))
    ) == [-7, -6, -5, -5, -3, -2, -1]
    deduplicated, masked, mixed = (
        collect_by_key(output, "doc_id") for output in outputs[1:4]
    )
    assert {doc_id for doc_id in deduplicated if doc_id < 0} == {-7, -5, -3}
    assert masked.keys() == deduplicated.keys() and masked[-5]["text"].endswith(
        " [EMAIL]"
    )
    pii_texts = [
        row["text"]
        for doc_id, row in deduplicated.items()
        if masked[doc_id]["text"] != row["text"]
    ]
    assert all(re.search("[0-9@]|AKIA", text) for text in pii_texts)
    assert all(row["n_chars"] == len(row["text"]) for row in masked.values())
    dropped_by_source = Counter(
        row["source"] for doc_id, row in masked.items() if mixed.get(doc_id) != row
    )
    assert (
        list(dropped_by_source) == ["flood"] and 300 < dropped_by_source["flood"] < 450
    )
    assert {row["doc_id"] for row in collect_records(outputs[4])} == mixed.keys()


def test_pipeline_runs_on_populated_and_empty_warehouses(
    spark, small_warehouse, tmp_path
):
    assert (
        100
        < corpus_pipeline.run(spark, small_warehouse)
        .select("doc_id")
        .distinct()
        .count()
        < 200
    )
    for name in ("documents", "labels"):
        read_table(spark, small_warehouse, name).limit(0).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_query_output(spark, small_warehouse, tmp_path):
    main(["document_shards", small_warehouse, f"{tmp_path}/shards"])
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 200
