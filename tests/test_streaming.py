"""Streaming tests covering multiple micro-batches, restarts and batch replays on synthetic input."""

from datetime import date

from reelwise.jobs import watch
from reelwise.plans.models import build_rating_examples
from reelwise.sources.files import write_jsonl, write_parquet
from reelwise.sources.schemas import (
    CACHE_SCHEMA,
    CATALOG_SCHEMA,
    RATINGS_SCHEMA,
    RESPONSES_SCHEMA,
)
from reelwise.streaming import catalog, ratings, responses
from reelwise.streaming.arrivals import read_file_stream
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


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after the write, so Spark replays the batch."""
    last_commit = max(
        (output_dir / "_progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def append_responses(spark, folder, *rows):
    make_df(spark, RESPONSES_SCHEMA, *rows).coalesce(1).write.parquet(
        str(folder), mode="append"
    )


def test_catalog_rows_are_appended_exactly_once(spark, tmp_path):
    output_dir = tmp_path / "out"
    source_path = write_shard(
        tmp_path / "in",
        "a.json.gz",
        "[",
        make_film_line("Q1"),
        '{"id":"Q',
        make_entity_line("Q9"),
    )
    watch.watch_dump(spark, source_path, str(output_dir))
    delete_last_commit(output_dir)
    write_shard(
        tmp_path / "in",
        "b.json",
        make_film_line("Q1"),
        make_film_line("Q2", P57=[{"latitude": 1}, {"id": "Q9"}]),
    )
    watch.watch_dump(spark, source_path, str(output_dir))
    films_df = catalog.read_catalog(spark, str(output_dir)).select(
        "wikidata_id", "director"
    )
    assert collect_sorted_tuples(films_df) == [
        ("Q1", None),
        ("Q1", None),
        ("Q2", ["Q9"]),
    ]
    quarantine_df = catalog.read_quarantine(spark, str(output_dir)).select(
        "reason", "id"
    )
    assert collect_sorted_tuples(quarantine_df) == [
        ("malformed", None),
        ("misfit_value", "Q2"),
    ]


def test_cache_keeps_earliest_response_despite_late_arrival(spark, tmp_path):
    write_parquet(
        make_df(spark, CACHE_SCHEMA, {"imdb_id": "tt0", "status": "not_found"}),
        f"{tmp_path}/cache",
    )
    source_path = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_stream():
        stream_df = read_file_stream(
            spark, str(source_path), RESPONSES_SCHEMA, files_per_batch=1
        )
        responses.start_cache_stream(
            stream_df, f"{tmp_path}/cache", str(output_dir), batches_per_rewrite=2
        ).awaitTermination()
        return collect_sorted_tuples(
            responses.read_cache(spark, str(output_dir)).select(
                "imdb_id", "status", "body", "response_id"
            )
        )

    append_responses(
        spark,
        source_path,
        make_response(5, "tt1", 900, make_ok_body()),
        make_response(6, "tt0", 0, make_ok_body()),
    )
    append_responses(
        spark,
        source_path,
        make_response(5, "tt1", 900, make_ok_body()),
        make_response(7, "tt2", 0, RATE_LIMITED_BODY),
    )
    assert run_stream() == [
        ("tt0", "not_found", None, None),
        ("tt1", "ok", make_ok_body(), 5),
    ]
    delete_last_commit(output_dir)
    append_responses(
        spark,
        source_path,
        make_response(9, "tt1", 1, make_ok_body()),
        make_response(8, "tt1", 1, NOT_FOUND_BODY),
    )
    assert run_stream() == [
        ("tt0", "not_found", None, None),
        ("tt1", "not_found", None, 8),
    ]


def test_daily_quota_usage_counts_each_response_once(spark, tmp_path):
    source_path = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_responses(
        spark,
        source_path,
        make_response(1, "tt1", 23, RATE_LIMITED_BODY),
        make_response(2, "tt1", 24 * 30, make_ok_body()),
    )
    watch.watch_quota(spark, str(source_path), str(output_dir))
    delete_last_commit(output_dir)
    append_responses(
        spark,
        source_path,
        make_response(1, "tt1", 23, RATE_LIMITED_BODY),
        make_response(3, "tt1", 0, None),
        make_response(4, "tt1", 24, NOT_FOUND_BODY),
    )
    watch.watch_quota(spark, str(source_path), str(output_dir))
    assert collect_sorted_tuples(
        responses.read_daily_quota_usage(spark, str(output_dir))
    ) == [
        (date(2024, 3, 1), 0, 0, 1, 1),
        (date(2024, 3, 2), 0, 1, 0, 0),
        (date(2024, 3, 31), 1, 0, 0, 0),
    ]


def test_genre_means_aggregate_each_batch_once(spark, tmp_path):
    date_field = {"publication_date": date(2000, 1, 1)}
    films = [
        {"rotten_tomatoes_id": "m/1", "genre": ["a", "b", "a"]} | date_field,
        {"rotten_tomatoes_id": "m/2", "genre": ["b"]} | date_field,
        {"rotten_tomatoes_id": "m/1", "genre": ["undated"]},
    ]
    write_jsonl(make_df(spark, CATALOG_SCHEMA, *films), f"{tmp_path}/catalog")
    output_dir = tmp_path / "out"

    def run_stream(*scores):
        rows = (
            {"rotten_tomatoes_id": film_id, "audience_average": score}
            for film_id, score in scores
        )
        make_df(spark, RATINGS_SCHEMA, *rows).write.json(
            f"{tmp_path}/in", mode="append"
        )
        watch.watch_ratings(
            spark, f"{tmp_path}/catalog", f"{tmp_path}/in", str(output_dir)
        )
        return collect_sorted_tuples(ratings.read_genre_means(spark, str(output_dir)))

    assert run_stream(("m/unknown", 1.0), (None, 1.0), ("m/2", float("nan"))) == []
    assert run_stream(("m/1", 4.0), ("m/2", None)) == [
        ("a", 1, 0, 4, None, None),
        ("b", 1, 0, 4, None, None),
    ]
    delete_last_commit(output_dir)
    assert run_stream(("m/1", 4.0), ("m/2", 1.0)) == [
        ("a", 2, 1, 4, 1, 3),
        ("b", 3, 0, 3, None, None),
    ]
