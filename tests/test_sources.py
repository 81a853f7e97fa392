"""Tests that file formats round-trip losslessly and that failed writes leave stored tables intact."""

import gzip
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelwise.sources import files, filesystem, scratch
from reelwise.sources.schemas import (
    CATALOG_SCHEMA,
    LABELS_SCHEMA,
    LONG,
    make_struct_type,
)
from reelwise.sources.versioned import VersionedTable
from tests.support import make_df, collect_sorted_tuples

# Synthetic strings that exercise edge cases in quoting and null encoding.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "null",
        "NaN",
        "N/A",
        "0417",
        "#hash",
        "label",
        "wikidata_id",
    ),
    *(
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        "\\N",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "end\r",
        "\ttab\t",
    ),
    *("é", "é 😀", "﻿mark", "nul\x00", "long " * 5000),
]


@pytest.fixture
def awkward_catalog(spark):
    rows = [
        {"wikidata_id": text, "label": text, "genre": [text, "x", text]}
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        {"publication_date": day, "made_profit": False}
        for day in (date(1894, 1, 1), date(1582, 10, 10))
    ]
    return make_df(
        spark,
        CATALOG_SCHEMA,
        *rows,
        {"publication_date": date(1, 1, 1), "made_profit": True},
        {},
    )


@pytest.mark.parametrize("write", [files.write_jsonl, files.write_csv])
def test_text_formats_round_trip_losslessly(awkward_catalog, write, tmp_path):
    loaded_df = write(awkward_catalog, str(tmp_path), files=3)
    assert loaded_df.schema == CATALOG_SCHEMA
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(awkward_catalog)
    assert collect_sorted_tuples(loaded_df.select("label")) == collect_sorted_tuples(
        awkward_catalog.select("label")
    )
    assert loaded_df.count() == awkward_catalog.count()
    assert len(list(tmp_path.glob("part-*"))) == 3


@pytest.mark.parametrize(
    "write", [files.write_jsonl, files.write_csv, files.write_parquet]
)
def test_write_overwrites_existing_output(awkward_catalog, write, tmp_path):
    assert collect_sorted_tuples(
        write(awkward_catalog, str(tmp_path))
    ) == collect_sorted_tuples(awkward_catalog)
    assert (
        collect_sorted_tuples(write(awkward_catalog.filter("false"), str(tmp_path)))
        == []
    )


def test_read_jsonl_accepts_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(
        gzip.compress(b'{"wikidata_id": "Q1", "label": "0417"}\n')
    )
    (tmp_path / "b.json").write_text(
        '{"wikidata_id": "Q2", "label": null, "extra": 1}\n'
    )
    assert collect_sorted_tuples(
        files.read_jsonl(spark, str(tmp_path), LABELS_SCHEMA)
    ) == [("Q1", "0417"), ("Q2", None)]
    assert collect_sorted_tuples(
        files.read_jsonl(spark, f"{tmp_path}/*.gz", LABELS_SCHEMA)
    ) == [("Q1", "0417")]
    assert collect_sorted_tuples(
        files.read_jsonl(spark, f"{tmp_path}/b.json", LABELS_SCHEMA)
    ) == [("Q2", None)]


def test_read_jsonl_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"wikidata_id": "Q1", "lab\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.read_jsonl(spark, str(tmp_path), LABELS_SCHEMA).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,share\nx,1.5\ny,\n")
    assert collect_sorted_tuples(files.read_csv(spark, str(tmp_path))) == [
        ("x", 1.5),
        ("y", None),
    ]


def test_read_features_derives_schema_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,audience_average,genre_new\n7,3,1\n")
    loaded_df = files.read_features(spark, str(tmp_path))
    assert loaded_df.dtypes == [
        ("row_id", "bigint"),
        ("audience_average", "double"),
        ("genre_new", "int"),
    ]
    assert collect_sorted_tuples(loaded_df) == [(7, 3.0, 1)]


def test_versioned_table_supports_append_and_replace(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), make_struct_type(id=LONG))
    assert (
        collect_sorted_tuples(table.read()),
        table.next_version,
        table.last_note(),
    ) == ([], 0, None)
    table.append(spark.range(1), note={"at": 1})
    table.append(spark.range(1, 2))
    assert (collect_sorted_tuples(table.read()), table.last_note()) == (
        [(0,), (1,)],
        {"at": 1},
    )
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert (collect_sorted_tuples(table.read()), table.next_version) == (
        [(5,), (6,)],
        3,
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), make_struct_type(id=LONG))
    table.append(spark.range(1))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).withColumn(
                "id", F.when(F.col("id") == 8, F.raise_error("disk on fire"))
            )
        )
    spark.range(50).write.parquet(f"{tmp_path}/v00000001", mode="overwrite")
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def make_stub_session(master, checkpoint_dir=None):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        scratch.get_checkpoint_root(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_root(make_stub_session("local[2]"))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_root(make_stub_session(master))


def test_materialize_writes_under_checkpoint_root(spark):
    materialized_df = scratch.materialize(
        spark.range(3).withColumn("draw", F.expr("uuid()"))
    )
    assert all(
        scratch.get_checkpoint_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.union(materialized_df).distinct().count() == 3


def test_iteration_checkpoint_deletes_previous_files(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df = checkpoint.replace(spark.range(3))
    second_df = checkpoint.replace(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(second_df) == [(1,), (2,), (3,)]
    assert not any(filesystem.exists(spark, path) for path in first_df.inputFiles())


def test_materialize_with_settings_leaves_original_session_unchanged(spark, configure):
    configure({"spark.sql.shuffle.partitions": 3})
    df = scratch.materialize_with_settings(
        spark.range(4), {"spark.sql.adaptive.enabled": "false"}
    )
    assert collect_sorted_tuples(df) == [(0,), (1,), (2,), (3,)]
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (df.sparkSession, spark)
    ] == ["false", "true"]
