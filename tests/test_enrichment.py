"""Tests for the response cache and film details, using synthetic API responses."""

import pytest

from reelwise.jobs.enrichment import store_answers, write_details
from reelwise.jobs.stages import DataQualityError
from reelwise.plans import enrichment
from reelwise.sources.files import write_jsonl, write_parquet
from reelwise.sources.schemas import CACHE_SCHEMA, CATALOG_SCHEMA, RESPONSES_SCHEMA
from tests.dumps import NOT_FOUND_BODY, RATE_LIMITED_BODY, make_ok_body, make_response
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def cache(spark, tmp_path):
    entries = [
        {"imdb_id": "tt-absent", "status": "not_found"},
        {"imdb_id": "tt-cut", "status": "ok", "body": '{"Plot":"cut'},
    ]
    write_parquet(make_df(spark, CACHE_SCHEMA, *entries), f"{tmp_path}/cache")
    return f"{tmp_path}/cache"


def write_responses(spark, tmp_path, *responses):
    make_df(spark, RESPONSES_SCHEMA, *responses).write.parquet(
        f"{tmp_path}/responses", mode="append"
    )
    return f"{tmp_path}/responses"


def test_classification_requires_exact_messages_and_well_formed_bodies(spark):
    expected = {
        make_ok_body(Error="ignored"): ("ok", None),
        '{"Response":"false"}': ("ok", None),
        NOT_FOUND_BODY: ("not_found", "Error getting data."),
        RATE_LIMITED_BODY: ("rate_limited", "Request limit reached!"),
        '{"Response":"False","Error":"request limit reached!"}': (
            "error",
            "request limit reached!",
        ),
    }
    malformed_bodies = [
        RATE_LIMITED_BODY[:-1],
        RATE_LIMITED_BODY + "x",
        '{"Response":true}',
        '{"Error":"Error getting data."}',
        "<html>",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*malformed_bodies, '{"Response":"False"}', f"[{make_ok_body()}]"],
        ("error", None),
    )
    responses = make_df(spark, RESPONSES_SCHEMA, *({"body": body} for body in expected))
    classified_df = enrichment.classify_responses(responses).select(
        "body", "status", "error"
    )
    assert {
        body: (status, error)
        for body, status, error in collect_sorted_tuples(classified_df)
    } == expected


def test_runs_stop_at_each_rate_limit_and_never_overwrite_cached_responses(
    spark, cache, tmp_path
):
    responses_path = write_responses(
        spark,
        tmp_path,
        make_response(9, "tt1", 0, make_ok_body(Plot="first")),
        make_response(1, "tt1", 1, make_ok_body(Plot="second")),
        make_response(2, "tt-absent", 1, make_ok_body()),
        make_response(3, "tt2", 2, RATE_LIMITED_BODY),
        make_response(4, "tt2", 2, NOT_FOUND_BODY),
        make_response(4, "tt2", 2, NOT_FOUND_BODY),
        make_response(5, "tt3", 3, RATE_LIMITED_BODY),
        make_response(6, "tt3", 4, make_ok_body()),
        make_response(7, "tt4", 5, "<html>"),
    )

    def run_job():
        stored_df = store_answers(
            spark, cache, responses_path, f"{tmp_path}/store", stop_at_quota=True
        )
        return collect_sorted_tuples(
            stored_df.filter("run > 0").select("run", "imdb_id", "status", "body")
        )

    expected = [
        (1, "tt1", "ok", make_ok_body(Plot="first")),
        (2, "tt2", "not_found", None),
        (3, "tt3", "ok", make_ok_body()),
    ]
    assert [run_job(), run_job(), run_job()] == [expected[:1], expected[:2], expected]
    write_responses(
        spark, tmp_path, make_response(10, "tt1", -1, make_ok_body(Plot="landed late"))
    )
    assert run_job() == expected


def test_write_details_reports_problems_and_fails_in_strict_mode(
    spark, cache, tmp_path
):
    imdb_ids = ["tt1", "tt1", "tt2", "tt-absent", "tt-cut", "nm1"]
    write_jsonl(
        make_df(spark, CATALOG_SCHEMA, *({"imdb_id": imdb_id} for imdb_id in imdb_ids)),
        f"{tmp_path}/catalog",
        files=2,
    )
    responses_path = write_responses(
        spark,
        tmp_path,
        make_response(1, "tt1", 0, make_ok_body(Genre="A, , B,C", Awards="N/A")),
        make_response(2, "tt2", 0, RATE_LIMITED_BODY),
        make_response(3, "tt2", 1, '{"Response":"False","Error":"Oops"}'),
        make_response(4, "tt-absent", 1, make_ok_body(Plot="too late")),
    )
    job_args = (spark, f"{tmp_path}/catalog", cache, responses_path, f"{tmp_path}/out")
    with pytest.raises(DataQualityError):
        write_details(*job_args, strict=True)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["problems"]

    expected_details = [
        ("tt-cut", None, None, None),
        *[("tt1", ["A", "", "B,C"], None, "N/A")] * 2,
    ]
    assert collect_sorted_tuples(write_details(*job_args)) == expected_details
    problems = spark.read.json(f"{tmp_path}/out/problems").select(
        "reason", "imdb_id", "error"
    )
    assert collect_sorted_tuples(problems) == [
        ("not_a_title", "nm1", None),
        ("unknown_error", "tt2", "Oops"),
    ]
    with pytest.raises(ValueError, match="another output folder"):
        write_details(
            spark,
            f"{tmp_path}/catalog",
            f"file://{tmp_path}/out/cache/",
            responses_path,
            f"{tmp_path}/out",
        )
    merged_cache = spark.read.parquet(f"{tmp_path}/out/cache").select(
        "imdb_id", "status"
    )
    assert collect_sorted_tuples(merged_cache) == [
        ("tt-absent", "not_found"),
        ("tt-cut", "ok"),
        ("tt1", "ok"),
    ]


def test_fetch_queue_prioritizes_most_complete_uncached_titles(spark, cache):
    labels = [
        ("tt3", "x"),
        ("tt3", "xxxxxx"),
        ("tt2", "xxxxx"),
        ("tt1", "xxxxx"),
        ("tt0", "x"),
    ]
    labels += [("nm1", "x" * 50), ("tt-absent", "x" * 50)]
    films = make_df(
        spark,
        CATALOG_SCHEMA,
        *({"imdb_id": imdb_id, "label": label} for imdb_id, label in labels),
    )
    queue = enrichment.build_fetch_queue(films, spark.read.parquet(cache), budget=3)
    assert collect_sorted_tuples(queue.select("place", "imdb_id")) == [
        (1, "tt3"),
        (2, "tt1"),
        (3, "tt2"),
    ]
