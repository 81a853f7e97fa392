"""DuckDB reference SQL for the analysis queries."""

from reelwise.queries.shared_sql import (
    CLEAN_RATINGS,
    MOVIE_RATINGS,
    SCORE_COLUMNS,
    rank_tests_sql,
    union_all,
)

_SCORE_LIST = ", ".join(SCORE_COLUMNS)

ENRICHED_CATALOG = f"""
SELECT wikidata_id, enwiki_title, m.imdb_id, m.rotten_tomatoes_id, publication_date, {_SCORE_LIST},
       omdb_genres, omdb_plot, omdb_awards
FROM movies m
LEFT JOIN {CLEAN_RATINGS} r ON r.rotten_tomatoes_id = m.rotten_tomatoes_id
LEFT JOIN movie_details d ON d.imdb_id = m.imdb_id
"""


def _join_key_audit_sql(source_name: str, source_sql: str, join_key: str) -> str:
    return f"""
    SELECT '{source_name}' AS source, {join_key} AS join_key, coalesce(films, 0) AS n_movies,
           coalesce(copies, 0) AS n_rows, coalesce(versions, 0) AS n_versions
    FROM (SELECT {join_key}, count(*) AS films FROM movies GROUP BY ALL)
    FULL JOIN (SELECT {join_key}, count(*) AS copies, count(DISTINCT s) AS versions
               FROM {source_sql} s WHERE {join_key} IS NOT NULL GROUP BY {join_key}) USING ({join_key})
    WHERE n_movies != 1 OR n_rows != 1"""


UNCLEAN_JOIN_KEYS = f"""
{_join_key_audit_sql("ratings", CLEAN_RATINGS, "rotten_tomatoes_id")}
UNION ALL {_join_key_audit_sql("movie_details", "movie_details", "imdb_id")}
"""

RATED_FILMS = f"""(
    SELECT p.*, omdb_awards FROM {MOVIE_RATINGS} p LEFT JOIN movie_details USING (imdb_id)
    WHERE audience_average IS NOT NULL AND publication_date IS NOT NULL)"""

_PROFILED_COLUMNS = """wikidata_id imdb_id enwiki_title genre main_subject filming_location director
               cast_member series publication_date country_of_origin original_language omdb_awards"""

NULL_PROFILE = f"WITH rated AS {RATED_FILMS}\n" + union_all(
    """SELECT '$name' AS "columns", 100 * avg(($name IS NULL)::INTEGER) AS percent_nan FROM rated""",
    (*_PROFILED_COLUMNS.split(), *SCORE_COLUMNS),
)

ANALYSIS_TABLE = rf"""
WITH rated AS (SELECT *, row_number() OVER () AS row_no FROM {RATED_FILMS}),
entries AS (SELECT row_no, unnest(genre) AS tag, generate_subscripts(genre, 1) AS pos FROM rated),
common AS (SELECT tag FROM entries GROUP BY tag HAVING 1000 * count(*) >= 34 * (SELECT count(*) FROM entries)),
labelled AS (
    SELECT row_no, list(coalesce(genre_label, tag) ORDER BY pos) AS genre_label
    FROM entries JOIN common USING (tag) LEFT JOIN genres ON wikidata_id = tag GROUP BY row_no),
numbered AS (
    SELECT *, list_filter(regexp_split_to_array(omdb_awards, '[ \t\n\v\f\r]'),
                          lambda word: regexp_full_match(word, '[0-9]{{1,18}}'))::BIGINT[] AS numbers
    FROM rated JOIN labelled USING (row_no))
SELECT wikidata_id, enwiki_title, coalesce(cast_member, ['QNULL']) AS cast_member,
       coalesce(director, ['QNULL']) AS director, genre, genre_label,
       coalesce(country_of_origin, 'Q30') AS country_of_origin,
       coalesce(original_language, 'Q1860') AS original_language, publication_date, {_SCORE_LIST},
       coalesce(numbers[1], 0) AS oscars, coalesce(numbers[2], 0) AS awards,
       coalesce(numbers[3], 0) AS nominations, year(publication_date)::INTEGER AS year,
       month(publication_date)::INTEGER AS month, day(publication_date)::INTEGER AS day,
       (isodow(publication_date) - 1)::INTEGER AS dayofweek,
       coalesce(len(numbered.cast_member), 1)::INTEGER AS num_actors
FROM numbered
"""

FEATURE_TABLE = f"""
WITH analysis AS ({ANALYSIS_TABLE}),
labels AS (SELECT list(DISTINCT tag ORDER BY tag) AS vocabulary
           FROM (SELECT unnest(genre_label) AS tag FROM analysis))
SELECT * FROM (
    SELECT wikidata_id,
           dense_rank() OVER (ORDER BY array_to_string(cast_member, ', ')) - 1 AS cast_member,
           dense_rank() OVER (ORDER BY array_to_string(director, ', ')) - 1 AS director,
           dense_rank() OVER (ORDER BY country_of_origin) - 1 AS country_of_origin,
           dense_rank() OVER (ORDER BY original_language) - 1 AS original_language,
           epoch(publication_date)::BIGINT AS publication_date, {_SCORE_LIST},
           oscars, awards, nominations, year, month, day, dayofweek, num_actors,
           list_transform(vocabulary, lambda tag: list_contains(genre_label, tag)::INTEGER) AS genre_flags
    FROM (SELECT *, (SELECT vocabulary FROM labels) AS vocabulary FROM analysis))
WHERE {" + ".join(SCORE_COLUMNS)} IS NOT NULL
"""


def _effects_sql(column: str, min_count: int) -> str:
    population_sql = f"""
        SELECT '' AS field, any_value(value) AS value, list(tag) AS tags
        FROM (SELECT * FROM (SELECT row_no, audience_average AS value, unnest({column}) AS tag
                             FROM (SELECT *, row_number() OVER () AS row_no FROM ({ANALYSIS_TABLE})))
              QUALIFY count(*) OVER (PARTITION BY tag) >= {min_count})
        GROUP BY row_no"""
    return f"SELECT * EXCLUDE (field) FROM ({rank_tests_sql(population_sql)})"


GENRE_EFFECTS = _effects_sql("genre_label", 1)
ACTOR_EFFECTS = _effects_sql("cast_member", 30)
DIRECTOR_EFFECTS = _effects_sql("director", 30)

EFFECT_REPORTS = f"""
SELECT 'genre' AS report, * FROM ({GENRE_EFFECTS})
UNION ALL SELECT 'actor', * FROM ({ACTOR_EFFECTS})
UNION ALL SELECT 'director', * FROM ({DIRECTOR_EFFECTS})
"""
