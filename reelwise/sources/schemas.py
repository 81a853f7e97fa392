"""Explicit schemas for all file inputs, used instead of schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def make_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT_ARRAY = ArrayType(TEXT)
AMOUNT_ARRAY = ArrayType(make_struct_type(amount=TEXT, unit=TEXT))

# Wikidata properties to extract, mapped to column names in entity table order.
PROPERTY_COLUMNS = {
    "P31": "instance_of",
    "P279": "subclass_of",
    "P1476": "title",
    "P921": "main_subject",
    "P136": "genre",
    "P495": "country_of_origin",
    "P577": "publication_date",
    "P57": "director",
    "P58": "screenwriter",
    "P161": "cast_member",
    "P2142": "box_office",
    "P2130": "cost",
    "P345": "imdb_id",
    "P1258": "rotten_tomatoes_id",
    "P1712": "metacritic_id",
    "P3302": "omdb_id",
    "P144": "based_on",
    "P364": "original_language",
    "P840": "narrative_location",
    "P344": "director_of_photography",
    "P1040": "film_editor",
    "P915": "filming_location",
    "P179": "series",
    "P725": "voice_actor",
    "P1431": "executive_producer",
    "P86": "composer",
    "P272": "production_company",
    "P750": "distributor",
}
MONEY_COLUMNS = ("box_office", "cost")

DUMP_LINES_SCHEMA = make_struct_type(line_no=LONG, line=TEXT)

ENTITIES_SCHEMA = make_struct_type(
    id=TEXT,
    label=TEXT,
    enwiki_title=TEXT,
    **{
        name: AMOUNT_ARRAY if name in MONEY_COLUMNS else TEXT_ARRAY
        for name in PROPERTY_COLUMNS.values()
    },
)

CATALOG_SCHEMA = make_struct_type(
    wikidata_id=TEXT,
    label=TEXT,
    imdb_id=TEXT,
    rotten_tomatoes_id=TEXT,
    metacritic_id=TEXT,
    enwiki_title=TEXT,
    genre=TEXT_ARRAY,
    main_subject=TEXT_ARRAY,
    filming_location=TEXT_ARRAY,
    director=TEXT_ARRAY,
    cast_member=TEXT_ARRAY,
    series=TEXT,
    publication_date=DateType(),
    based_on=TEXT,
    country_of_origin=TEXT,
    original_language=TEXT,
    made_profit=BooleanType(),
)

_SCORE_TYPES = {
    "audience_average": DOUBLE,
    "audience_percent": DOUBLE,
    "audience_ratings": LONG,
    "critic_average": DOUBLE,
    "critic_percent": DOUBLE,
}
SCORE_COLUMNS = tuple(_SCORE_TYPES)

RATINGS_SCHEMA = make_struct_type(rotten_tomatoes_id=TEXT, imdb_id=TEXT, **_SCORE_TYPES)
DETAILS_SCHEMA = make_struct_type(
    imdb_id=TEXT, omdb_genres=TEXT_ARRAY, omdb_plot=TEXT, omdb_awards=TEXT
)
GENRES_SCHEMA = make_struct_type(wikidata_id=TEXT, genre_label=TEXT)
LABELS_SCHEMA = make_struct_type(wikidata_id=TEXT, label=TEXT)
CACHE_SCHEMA = make_struct_type(imdb_id=TEXT, status=TEXT, body=TEXT)
RESPONSES_SCHEMA = make_struct_type(
    response_id=LONG, imdb_id=TEXT, fetched_at=TimestampNTZType(), body=TEXT
)

EFFECT_REPORT_SCHEMA = make_struct_type(
    tag=TEXT,
    n_with=LONG,
    n_without=LONG,
    **dict.fromkeys(("mean_with", "mean_without", "difference"), DOUBLE),
    **dict.fromkeys(("u", "z", "pvalue", "pvalue_two_sided"), DOUBLE),
)

NULL_PROFILE_SCHEMA = make_struct_type(columns=TEXT, percent_nan=DOUBLE, n=LONG)
GENRE_COLUMNS_SCHEMA = make_struct_type(column=TEXT, label=TEXT)

# The fixed columns of a feature file. Every other column is a 0/1 genre indicator.
FEATURE_TYPES = {
    "row_id": LONG,
    "wikidata_id": TEXT,
    **dict.fromkeys(
        ("cast_member", "director", "country_of_origin", "original_language"), LONG
    ),
    "publication_date": LONG,
    **_SCORE_TYPES,
    **dict.fromkeys(("oscars", "awards", "nominations"), LONG),
    **dict.fromkeys(("year", "month", "day", "dayofweek", "num_actors"), INT),
}

# The feature table is omitted because its genre indicator columns vary by catalog.
TABLE_SCHEMAS = {
    "dump_lines": DUMP_LINES_SCHEMA,
    "entities": ENTITIES_SCHEMA,
    "movies": CATALOG_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movie_details": DETAILS_SCHEMA,
    "genres": GENRES_SCHEMA,
    "api_cache": CACHE_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
}
