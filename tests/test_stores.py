"""Tests that jobs can read the stores written by other jobs. All dump lines and API responses are synthetic."""

import pytest

from reelwise.jobs import catalog, dump, enrichment, watch
from reelwise.sources.files import write_jsonl, write_parquet
from reelwise.sources.schemas import (
    CACHE_SCHEMA,
    CATALOG_SCHEMA,
    ENTITIES_SCHEMA,
    RESPONSES_SCHEMA,
)
from tests.dumps import (
    NOT_FOUND_BODY,
    RATE_LIMITED_BODY,
    make_ok_body,
    make_entity_line,
    make_film_line,
    make_response,
    write_shard,
)
from tests.support import make_df, collect_sorted_tuples

HOURS_TO_APRIL = 31 * 24


def read_file_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def corrupt_parquet_files(folder):
    """Deliberately corrupt the Parquet files in a folder."""
    for path in folder.rglob("part-*.parquet"):
        path.write_bytes(path.read_bytes()[:-9])


@pytest.fixture
def entities(spark, tmp_path):
    film = {
        "imdb_id": ["tt0"],
        "genre": ["G1"],
        "enwiki_title": "Page",
        "rotten_tomatoes_id": ["m/0"],
    }
    rows = [{"id": entity_id} | film for entity_id in ("Q0", "Q1", "Q2")] + [
        {"id": "G1", "label": "Drama"}
    ]
    write_parquet(make_df(spark, ENTITIES_SCHEMA, *rows), f"{tmp_path}/start")
    return f"{tmp_path}/start"


@pytest.fixture
def service(spark, tmp_path):
    """Write a catalog, an initial cache and raw API responses, and return their paths."""
    write_jsonl(
        make_df(spark, CATALOG_SCHEMA, *({"imdb_id": f"tt{n}"} for n in range(5))),
        f"{tmp_path}/catalog",
    )
    write_parquet(
        make_df(spark, CACHE_SCHEMA, {"imdb_id": "tt0", "status": "not_found"}),
        f"{tmp_path}/start",
    )
    responses = [
        make_response(1, "tt1", 5, make_ok_body(Plot="first")),
        make_response(2, "tt2", 6, RATE_LIMITED_BODY),
    ]
    responses += [
        make_response(3, "tt1", HOURS_TO_APRIL, make_ok_body(Plot="second")),
        make_response(4, "tt3", HOURS_TO_APRIL, NOT_FOUND_BODY),
    ]
    write_parquet(make_df(spark, RESPONSES_SCHEMA, *responses), f"{tmp_path}/responses")
    return [f"{tmp_path}/{name}" for name in ("catalog", "start", "responses")]


def test_catalog_and_map_jobs_read_upserted_store(spark, entities, tmp_path):
    dump_path = write_shard(
        tmp_path / "dump",
        "a.json",
        make_film_line("Q3", P136=[{"id": "G2"}]),
        make_entity_line("G2", "Fable"),
    )
    dump.upsert_dump(spark, dump_path, entities, f"{tmp_path}/store")
    for store_path in (f"{tmp_path}/store", f"{tmp_path}/store/entities"):
        assert catalog.write_catalog(spark, store_path, f"{tmp_path}/out").count() == 4
        assert collect_sorted_tuples(
            catalog.write_genre_map(spark, store_path, f"{tmp_path}/out")
        ) == [("G1", "Drama"), ("G2", "Fable")]
    assert catalog.write_label_map(spark, store_path, f"{tmp_path}/out").count() == 3


def test_refresh_catalog_reports_changes_and_is_idempotent(spark, entities, tmp_path):
    dump_path = write_shard(
        tmp_path / "dump",
        "a.json",
        make_film_line("Q1"),
        make_entity_line("Q2"),
        make_film_line("Q3"),
        "cut",
    )

    def refresh(store_path):
        changes_df = catalog.refresh_catalog(
            spark, dump_path, store_path, f"{tmp_path}/out"
        )
        return dict(collect_sorted_tuples(changes_df.select("wikidata_id", "change")))

    assert refresh(entities) == {
        "Q0": "unchanged",
        "Q1": "changed",
        "Q2": "removed",
        "Q3": "added",
    }
    assert (
        refresh(entities)
        == refresh(f"{tmp_path}/out/entities")
        == dict.fromkeys(("Q0", "Q1", "Q3"), "unchanged")
    )

    corrupt_parquet_files(tmp_path / "out" / "entities")
    output_before = read_file_contents(tmp_path / "out")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh(entities)
    assert read_file_contents(tmp_path / "out") == output_before


def test_invalid_entity_table_fails_before_writing_output(spark, entities, tmp_path):
    catalog.write_catalog(spark, entities, f"{tmp_path}/out")
    output_before = read_file_contents(tmp_path / "out")
    (tmp_path / "empty").mkdir()
    spark.range(1).toDF("other").write.parquet(f"{tmp_path}/other")
    for name in ("empty", "other", "absent", "out/catalog"):
        with pytest.raises(
            Exception, match="(?i)infer|expected table|not.found|footer"
        ):
            catalog.write_catalog(spark, f"{tmp_path}/{name}", f"{tmp_path}/out")
    assert read_file_contents(tmp_path / "out") == output_before


@pytest.mark.parametrize(
    "keep_answers", [enrichment.store_answers, watch.watch_answers]
)
def test_cached_titles_are_not_requeued(spark, service, tmp_path, keep_answers):
    (catalog_path, initial_cache_path, responses_path), store_path, output_path = (
        service,
        f"{tmp_path}/store",
        f"{tmp_path}/out",
    )
    keep_answers(spark, initial_cache_path, responses_path, store_path)
    make_df(
        spark, RESPONSES_SCHEMA, make_response(5, "tt1", 9, make_ok_body(Plot="third"))
    ).write.parquet(responses_path, mode="append")
    keep_answers(spark, initial_cache_path, responses_path, store_path)
    assert collect_sorted_tuples(
        enrichment.write_fetch_queue(
            spark, catalog_path, store_path, output_path
        ).select("imdb_id")
    ) == [("tt2",), ("tt4",)]

    make_df(
        spark, RESPONSES_SCHEMA, make_response(6, "tt2", 9, make_ok_body(Plot="new"))
    ).write.parquet(responses_path, mode="overwrite")
    details_df = enrichment.write_details(
        spark, catalog_path, store_path, responses_path, output_path
    )
    assert collect_sorted_tuples(details_df.select("imdb_id", "omdb_plot")) == [
        ("tt1", "first"),
        ("tt2", "new"),
    ]
    assert collect_sorted_tuples(
        enrichment.write_fetch_queue(
            spark, catalog_path, store_path, output_path
        ).select("imdb_id")
    ) == [("tt4",)]


def test_enrichment_runs_update_cache_incrementally(spark, service, tmp_path):
    def run_enrichment(month):
        queue_df, details_df = enrichment.enrich(
            spark, *service, f"{tmp_path}/out", month
        )
        return [
            imdb_id
            for _, imdb_id in collect_sorted_tuples(queue_df.select("place", "imdb_id"))
        ], collect_sorted_tuples(details_df.select("omdb_plot"))

    assert run_enrichment("2024-03") == (["tt1", "tt2", "tt3", "tt4"], [("first",)])
    assert run_enrichment("2024-04") == (["tt2", "tt3", "tt4"], [("first",)])
    cache_before = read_file_contents(tmp_path / "out" / "cache")
    assert run_enrichment("2024-04") == (["tt2", "tt4"], [("first",)])
    assert read_file_contents(tmp_path / "out" / "cache") == cache_before

    corrupt_parquet_files(tmp_path / "out" / "cache")
    output_before = read_file_contents(tmp_path / "out")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_enrichment("2024-04")
    assert read_file_contents(tmp_path / "out") == output_before
