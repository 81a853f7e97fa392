"""Tests for the analysis steps on synthetic films, and for jobs chained through their output files."""

from datetime import date

import pytest

from reelwise import cli
from reelwise.jobs.end_to_end import report_from_dump
from reelwise.operators.frames import create_local_df
from reelwise.plans import analysis, reports
from reelwise.sources.files import write_jsonl, write_parquet
from reelwise.sources.schemas import (
    CACHE_SCHEMA,
    CATALOG_SCHEMA,
    DETAILS_SCHEMA,
    GENRES_SCHEMA,
    RATINGS_SCHEMA,
    RESPONSES_SCHEMA,
    SCORE_COLUMNS,
)
from tests.dumps import (
    make_ok_body,
    make_entity_line,
    make_film_line,
    make_response,
    write_shard,
)
from tests.support import collect_by_key, make_df, collect_sorted_tuples


@pytest.fixture
def analysed(spark):
    def make_film(film_id, **overrides):
        ids = {
            "wikidata_id": f"Q{film_id}",
            "imdb_id": f"tt{film_id}",
            "rotten_tomatoes_id": f"m/{film_id}",
        }
        return (
            ids
            | {"genre": ["G1"] * 20, "publication_date": date(1969, 12, 31)}
            | overrides
        )

    def make_rating(film_id, **overrides):
        return (
            {"rotten_tomatoes_id": f"m/{film_id}", "imdb_id": "tt1"}
            | dict.fromkeys(SCORE_COLUMNS, 3)
            | overrides
        )

    films = [
        make_film(
            1,
            genre=["unnamed", "rare", "G1", "unnamed"],
            cast_member=["Z", "A"],
            country_of_origin="Q9",
        ),
        make_film(2),
        make_film(3, genre=["other"]),
        make_film(4, publication_date=None),
        make_film(5),
        make_film(6),
    ]
    ratings = [
        make_rating(1),
        make_rating(2, critic_average=None),
        make_rating(2, critic_percent=float("nan")),
    ]
    ratings += [
        make_rating(3),
        make_rating(4),
        make_rating(5, audience_average=float("nan")),
    ]
    details = make_df(
        spark,
        DETAILS_SCHEMA,
        {"imdb_id": "tt1", "omdb_awards": "3 wins & 5 nominations."},
    )
    rated_films = analysis.get_rated_films(
        make_df(spark, CATALOG_SCHEMA, *films),
        make_df(spark, RATINGS_SCHEMA, *ratings),
        details,
    )
    return analysis.build_analysis_table(
        rated_films,
        make_df(spark, GENRES_SCHEMA, {"wikidata_id": "G1", "genre_label": "Drama"}),
    )


def test_analysis_table_has_expected_rows(analysed):
    columns = (
        "wikidata_id",
        "genre_label",
        "cast_member",
        "num_actors",
        "country_of_origin",
        "oscars",
        "awards",
    )
    assert collect_sorted_tuples(analysed.select(*columns)) == [
        ("Q1", ["unnamed", "Drama", "unnamed"], ["Z", "A"], 2, "Q9", 3, 5),
        *[("Q2", ["Drama"] * 20, ["QNULL"], 1, "Q30", 0, 0)] * 2,
    ]


def test_credit_effects_only_compare_films_with_frequently_credited_people(spark):
    rows = [
        (5.0, ["A", "A", "rare"]),
        (1.0, ["QNULL"]),
        (1.0, ["QNULL"]),
        (3.0, ["once"]),
    ]
    films = create_local_df(
        spark, rows, "audience_average double, director array<string>"
    )
    columns = ("tag", "n_with", "n_without", "difference")
    assert collect_sorted_tuples(
        reports.compute_credit_effects(films, "director", 2).select(*columns)
    ) == [("A", 1, 2, 4), ("QNULL", 2, 1, -4)]
    assert collect_sorted_tuples(
        reports.compute_credit_effects(films, "director", 2, exclude=["QNULL"]).select(
            *columns
        )
    ) == [("A", 1, 0, None)]


def test_new_ratings_do_not_rerun_extraction(spark, tmp_path):
    lines = [
        make_film_line("Q1"),
        make_film_line("Q2", P136=[{"id": "G2"}]),
        make_entity_line("G1", "Drama"),
        "broken",
    ]
    source = write_shard(tmp_path / "dump", "a.json.gz", *lines)
    write_parquet(make_df(spark, CACHE_SCHEMA), f"{tmp_path}/cache")
    write_parquet(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            make_response(1, "ttQ1", 0, make_ok_body(Awards="2 wins")),
        ),
        f"{tmp_path}/responses",
    )

    def run_report(*scores):
        rows = (
            {"rotten_tomatoes_id": f"m/Q{n}", "audience_average": score}
            for n, score in enumerate(scores, 1)
        )
        write_jsonl(make_df(spark, RATINGS_SCHEMA, *rows), f"{tmp_path}/ratings")
        paths = (
            f"{tmp_path}/{name}" for name in ("ratings", "cache", "responses", "out")
        )
        report = collect_by_key(report_from_dump(spark, source, *paths), "tag")
        return {tag: row["difference"] for tag, row in report.items()}, sorted(
            tmp_path.glob("out/entities/part-*")
        )

    differences, entity_files = run_report(4.0, 3.0)
    assert differences == {"Drama": 1, "G2": -1}
    awards = spark.read.parquet(f"{tmp_path}/out/analysis").select(
        "wikidata_id", "oscars"
    )
    assert collect_sorted_tuples(awards) == [("Q1", 2), ("Q2", 0)]
    assert run_report(1.0, 3.0) == ({"Drama": -2, "G2": 2}, entity_files)


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    source = write_shard(tmp_path / "dump", "a.json", "broken")
    with pytest.raises(SystemExit, match="1"):
        cli.main(["ingest", source, f"{tmp_path}/out", "--strict"], spark)
    assert "malformed" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "no_such_query", str(tmp_path)], spark)
    assert "genre_effects" in capsys.readouterr().err


def test_cli_runs_query(spark, small_warehouse, capsys):
    cli.main(["query", "catalog_funnel", small_warehouse], spark)
    assert "no_imdb_id" in capsys.readouterr().out
