"""Tests for the jobs that extract entities and the catalog from a dump, using synthetic dump lines."""

import gzip
import random
from collections import Counter
from datetime import date

import pytest

from reelwise.jobs import catalog as catalog_jobs
from reelwise.jobs import dump as dump_jobs
from reelwise.jobs.stages import DataQualityError
from reelwise.operators.frames import create_local_df
from reelwise.plans import catalog, dump
from reelwise.queries.dump import reshard_dump
from reelwise.sources.files import read_jsonl, write_parquet
from reelwise.sources.schemas import ENTITIES_SCHEMA
from tests.dumps import make_entity_line, make_film_line, write_shard
from tests.support import collect_by_key, run_sql, make_df, collect_sorted_tuples

AMOUNT = {"amount": "+100", "unit": "http://example.org/entity/Q7"}
MIXED_TYPES_LINE = make_entity_line(
    "Q1",
    "Name",
    P161=[
        "plain",
        None,
        {"text": "second", "id": "first"},
        {"time": "then"},
        {"latitude": 1},
        AMOUNT,
        "plain",
    ],
    P2142=[AMOUNT, "free", {"amount": "5", "unit": "1"}],
    P57=[None],
    P999=[{"latitude": 2}],
)


def make_numbered_lines_df(spark, *lines):
    return create_local_df(spark, enumerate(lines), "line_no long, line string")


def assert_valid_shard_packing(shards, lines, max_bytes):
    total_bytes = sum(len(line.encode()) + 1 for line in lines)
    assert Counter(line for shard in shards for line in shard) == Counter(lines)
    assert all(
        len(shard) == 1
        or 0 < sum(len(line.encode()) + 1 for line in shard) <= max_bytes
        for shard in shards
    )
    assert len(shards) <= 4 * total_bytes / max_bytes


def test_shards_respect_size_limit(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    lines = [
        "x" * 3000,
        "[",
        "",
        "",
        "]",
        *["copy"] * 900,
        *("é" * rng.choice([1, 9, 300, 600]) for _ in range(90)),
    ]
    write_shard(tmp_path / "dump", "a.json.gz", *lines[:500])
    source = write_shard(tmp_path / "dump", "b.json", *lines[500:])
    dump_jobs.reshard_dump(spark, source, f"{tmp_path}/shards", cap=1000)
    texts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in (tmp_path / "shards").glob("*.gz")
    ]
    assert_valid_shard_packing([text.splitlines() for text in texts], lines, 1000)
    with pytest.raises(FileExistsError, match="already exists"):
        dump_jobs.reshard_dump(spark, source, f"{tmp_path}/shards")


def test_resharding_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    source = write_shard(tmp_path / "dump", "a.json.gz", *map(str, range(100)))
    target = tmp_path / "shards"
    (target / "_temporary").mkdir(parents=True)
    first_result = collect_sorted_tuples(
        dump_jobs.reshard_dump(spark, source, str(target))
    )
    assert sorted(int(line) for _, line in first_result) == list(range(100))
    assert (
        collect_sorted_tuples(dump_jobs.reshard_dump(spark, source, str(target)))
        == first_result
    )


def test_small_dump_caps_shards_at_one_eighth_of_total_size(spark, warehouse):
    lines = [row["line"] for row in run_sql("SELECT line FROM dump_lines", warehouse)]
    shards = {}
    for shard, line in collect_sorted_tuples(reshard_dump(spark, warehouse)):
        shards.setdefault(shard, []).append(line)
    assert_valid_shard_packing(
        shards.values(), lines, sum(len(line.encode()) + 1 for line in lines) / 8
    )


def test_audit_classifies_lines(spark):
    lines = ["[", "", "é", "  ", "null,", '{"id":"Q1"},,', '{"id":1}', "{},"]
    lines += ['{"id":"Q1"},', '{"id":"Q1"}', '{"id": "Q1"}']
    expected = [("filler", None, None, None)] * 3 + [
        ("malformed", None, None, None)
    ] * 3
    expected += [("no_id", None, None, None)] * 2 + [("entity", "Q1", 3, 2)] * 3
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            dump.audit_lines(make_numbered_lines_df(spark, *lines))
        )
    ] == expected


@pytest.mark.parametrize("variants_allow_repeats", ["true", "false"])
def test_duplicate_json_keys_use_last_value(spark, configure, variants_allow_repeats):
    configure({"spark.sql.variant.allowDuplicateKeys": variants_allow_repeats})
    claims = '{"P31":[{"rank":"a","rank":"b","mainsnak":{"datavalue":{"value":{"id":"x","id":"y\\u00e9<"}}}}]}'
    labelled_line = (
        '{"id":"Q0","id":"Q2","labels":{"de":1,"de":2,"en":{"value":"Name"}}}'
    )
    malformed_lines = [labelled_line + "x", labelled_line.replace('"', "'")]
    lines = make_numbered_lines_df(
        spark, f'{{"id":"Q1","claims":{claims}}},', labelled_line, *malformed_lines
    )
    parsed_df = dump.parse_dump(lines)
    columns = ("line_no", "verdict", "id")
    assert collect_sorted_tuples(parsed_df.select(*columns)) == collect_sorted_tuples(
        dump.audit_lines(lines).select(*columns)
    )
    entities = dump.extract_entities(parsed_df).select("id", "label", "instance_of")
    assert collect_sorted_tuples(entities) == [
        ("Q1", None, ["yé<"]),
        ("Q2", "Name", None),
    ]


def test_non_string_fields_are_type_mismatches(spark):
    line = make_entity_line(
        "Q1", {"nested": 1}, P31=[{"id": {"a": 1}}, {"id": 7}, {"id": "Q5"}]
    )
    parsed_df = dump.parse_dump(make_numbered_lines_df(spark, line))
    assert collect_sorted_tuples(
        dump.extract_entities(parsed_df).select("label", "instance_of")
    ) == [(None, ["Q5"])]
    assert collect_sorted_tuples(dump.extract_problems(parsed_df).select("text")) == [
        ('{"id":7}',),
        ('{"id":{"a":1}}',),
    ]


def test_extracts_statements_of_every_value_type(spark):
    statements = dump.extract_statements(
        make_numbered_lines_df(
            spark, MIXED_TYPES_LINE, make_entity_line("Q2"), MIXED_TYPES_LINE[:-9]
        )
    )
    assert collect_sorted_tuples(statements.drop("line_no", "id")) == [
        ("P161", 0, "string", "plain", None),
        ("P161", 1, "none", None, None),
        ("P161", 2, "id", "first", None),
        ("P161", 3, "time", "then", None),
        ("P161", 4, "other", None, None),
        ("P161", 5, "amount", "+100", "Q7"),
        ("P161", 6, "string", "plain", None),
        ("P2142", 0, "amount", "+100", "Q7"),
        ("P2142", 1, "string", "free", None),
        ("P2142", 2, "amount", "5", "1"),
        ("P57", 0, "none", None, None),
        ("P999", 0, "other", None, None),
    ]


def test_ingestion_quarantines_invalid_lines_and_values(spark, tmp_path):
    source = write_shard(
        tmp_path / "dump",
        "a.json.gz",
        "[",
        MIXED_TYPES_LINE,
        '{"id":"Q',
        '{"ref":"Q2"},',
        "]",
    )
    entities = dump_jobs.ingest_dump(spark, source, f"{tmp_path}/out")
    assert entities.schema == ENTITIES_SCHEMA
    assert {
        name: value
        for name, value in collect_by_key(entities, "id")["Q1"].items()
        if value is not None
    } == {
        "id": "Q1",
        "label": "Name",
        "cast_member": ["plain", "first", "then", "plain"],
        "box_office": [{"amount": "+100", "unit": "Q7"}, {"amount": "5", "unit": "1"}],
    }
    assert collect_sorted_tuples(
        read_jsonl(spark, f"{tmp_path}/out/entities_json", ENTITIES_SCHEMA)
    ) == collect_sorted_tuples(entities)
    assert collect_sorted_tuples(
        read_jsonl(spark, f"{tmp_path}/out/quarantine", dump.PROBLEMS_SCHEMA)
    ) == [
        ("malformed", None, None, '{"id":"Q'),
        (
            "misfit_value",
            "Q1",
            "P161",
            '{"amount":"+100","unit":"http://example.org/entity/Q7"}',
        ),
        ("misfit_value", "Q1", "P161", '{"latitude":1}'),
        ("misfit_value", "Q1", "P2142", '"free"'),
        ("no_id", None, None, '{"ref":"Q2"},'),
    ]


@pytest.mark.parametrize(
    ("line", "reason"), [(MIXED_TYPES_LINE, "misfit_value"), ("<html>", "malformed")]
)
def test_strict_ingestion_fails_before_writing(spark, tmp_path, line, reason):
    source = write_shard(tmp_path / "dump", "a.json", make_film_line("Q1"), line)
    with pytest.raises(DataQualityError, match=reason):
        dump_jobs.ingest_dump(spark, source, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out" / "entities").exists()


def test_keeps_latest_revision_and_breaks_ties_by_greatest_line(spark, as_if_large):
    versions = [
        ("Q1", "old", 9),
        ("Q1", "new", 10),
        ("Q1", "zero", None),
        ("Q2", "negative", -5),
        ("Q2", "zero", None),
    ]
    versions += [("Q3", label, 4) for label in ("a", "😀", "￮", "a")] + [
        ("Q3", "😎", 3)
    ]
    versions += [("Q4", label, None) for label in "bca"]
    lines = make_numbered_lines_df(
        spark,
        *(make_entity_line(*version) for version in versions),
        *[make_entity_line("Q5", "copy", 1)] * 20,
    )
    latest_df = dump.get_latest_entities(dump.parse_once(lines), lines).select(
        "id", "label"
    )
    assert collect_sorted_tuples(latest_df) == [
        ("Q1", "new"),
        ("Q2", "negative"),
        ("Q3", "😀"),
        ("Q4", "c"),
        ("Q5", "copy"),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    existing_df = make_df(
        spark,
        ENTITIES_SCHEMA,
        {"id": "Q1", "label": "Old", "genre": ["G1"]},
        {"id": "Q2", "label": "Kept"},
    )
    write_parquet(existing_df, f"{tmp_path}/entities")
    source = write_shard(
        tmp_path / "dump",
        "a.json",
        make_entity_line("Q1", "New"),
        make_entity_line("Q3", "Added"),
        "cut",
    )

    def run_upsert():
        merged_df = dump_jobs.upsert_dump(
            spark, source, f"{tmp_path}/entities", f"{tmp_path}/store"
        )
        return collect_sorted_tuples(merged_df.select("id", "label", "genre")), [
            row[1] for row in collect_sorted_tuples(merged_df.select("id", "outcome"))
        ]

    expected_entities = [
        ("Q1", "New", None),
        ("Q2", "Kept", None),
        ("Q3", "Added", None),
    ]
    assert run_upsert() == (expected_entities, ["replaced", "kept", "inserted"])
    assert run_upsert() == (expected_entities, ["replaced", "kept", "replaced"])


def test_extraction_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    lines = [
        make_film_line("Q1"),
        make_film_line("Q2"),
        make_entity_line("Q2", "No film now", 2),
        make_entity_line("G1", "Drama"),
    ]
    source = write_shard(tmp_path / "dump", "a.json.gz", *lines)
    output = tmp_path / "out"

    def run_extraction():
        films, genres = catalog_jobs.extract_catalog(
            spark, source, str(output), strict=True
        )
        assert collect_sorted_tuples(genres) == [("G1", "Drama")]
        files_by_stage = {
            stage.name: sorted(stage.glob("part-*")) for stage in output.iterdir()
        }
        return (
            collect_sorted_tuples(films.select("wikidata_id", "publication_date")),
            files_by_stage,
        )

    films, files_before = run_extraction()
    assert films == [("Q1", date(1999, 3, 1))]
    # Simulate an interrupted catalog write: no completion marker and a truncated part file.
    next((output / "catalog").glob("_FINISHED_*")).unlink()
    (output / "catalog" / "part-cut.json").write_text('{"wikidata_id": "Q')
    rerun_films, files_after = run_extraction()
    assert rerun_films == films
    assert [
        stage for stage in files_before if files_before[stage] != files_after[stage]
    ] == ["catalog"]

    write_shard(tmp_path / "dump", "b.json", make_film_line("Q3"))
    assert [film_id for film_id, _ in run_extraction()[0]] == ["Q1", "Q3"]


FILM = {
    "imdb_id": ["tt1"],
    "genre": ["G1"],
    "enwiki_title": "Page",
    "rotten_tomatoes_id": ["m/1", "m/2"],
}


def test_funnel_reports_first_failed_condition(spark):
    overrides = [
        {},
        {"imdb_id": None, "genre": None},
        {"imdb_id": ["nm1", "tt2"]},
        {"imdb_id": ["TT1"]},
    ]
    overrides += [
        {"genre": None, "enwiki_title": None},
        {"enwiki_title": None},
        {"rotten_tomatoes_id": None},
        {},
    ]
    entities = make_df(
        spark, ENTITIES_SCHEMA, *(FILM | override for override in overrides)
    )
    assert collect_sorted_tuples(catalog.catalog_funnel(entities)) == [
        ("kept", 2, 25),
        ("no_enwiki_title", 1, 12.5),
        ("no_genre", 1, 12.5),
        ("no_imdb_id", 1, 12.5),
        ("no_ratings_id", 1, 12.5),
        ("not_a_title", 2, 25),
    ]
    assert (
        collect_sorted_tuples(
            catalog.build_catalog(entities).select("rotten_tomatoes_id", "made_profit")
        )
        == [("m/1", None)] * 2
    )


def test_unrepairable_dates_are_reported_or_fail_in_strict_mode(spark, tmp_path):
    dates = {"publication_date": ["+2001-00-00T00:00:00Z", "soon"]}
    write_parquet(
        make_df(
            spark, ENTITIES_SCHEMA, {"id": "Q1"} | FILM | dates, {"id": "Q2"} | dates
        ),
        f"{tmp_path}/entities",
    )
    with pytest.raises(DataQualityError, match="soon"):
        catalog_jobs.write_catalog(
            spark, f"{tmp_path}/entities", f"{tmp_path}/out", strict=True
        )
    assert not (tmp_path / "out" / "catalog").exists()
    films = catalog_jobs.write_catalog(spark, f"{tmp_path}/entities", f"{tmp_path}/out")
    assert collect_sorted_tuples(films.select("publication_date")) == [
        (date(2001, 1, 1),)
    ]
    assert collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/out/unrepairable_dates")
    ) == [("Q1", 1, "soon")]


def test_genre_and_label_maps_have_expected_file_counts(spark, warehouse, tmp_path):
    catalog_jobs.write_genre_map(spark, f"{warehouse}/entities.parquet", str(tmp_path))
    catalog_jobs.write_label_map(spark, f"{warehouse}/entities.parquet", str(tmp_path))
    assert [
        len(list((tmp_path / name).glob("*.json.gz"))) for name in ("genres", "labels")
    ] == [1, 10]
