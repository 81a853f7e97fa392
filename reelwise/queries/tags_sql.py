"""DuckDB reference SQL for the tag queries."""

from reelwise.queries.shared_sql import union_all

_ENTRIES = union_all(
    """SELECT wikidata_id, '$name' AS field, (generate_subscripts($name, 1) - 1)::INTEGER AS pos,
              unnest($name) AS tag FROM movies""",
    ("genre", "main_subject", "filming_location", "director", "cast_member"),
)

TAG_ENTRIES = f"""
SELECT *, pos = min(pos) OVER (PARTITION BY wikidata_id, field, tag) AS is_first FROM ({_ENTRIES})
"""

TAG_FREQUENCIES = f"""
SELECT field, tag, count(*) AS n_entries, count(DISTINCT wikidata_id) AS n_movies,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS percent
FROM ({_ENTRIES}) GROUP BY field, tag
"""

COMMON_GENRE_LISTS = f"""
SELECT wikidata_id, list(tag ORDER BY pos) FILTER (common) AS genre,
       count(*) FILTER (NOT common)::INTEGER AS n_removed
FROM (SELECT *, 1000 * count(*) OVER (PARTITION BY tag) >= 34 * count(*) OVER () AS common
      FROM ({_ENTRIES}) WHERE field = 'genre')
GROUP BY wikidata_id HAVING bool_or(common)
"""

_CAST_ENTRIES = """(
    SELECT wikidata_id, unnest(people) AS tag, generate_subscripts(people, 1) AS pos
    FROM (SELECT wikidata_id, coalesce(cast_member, ['QNULL']) AS people FROM movies))"""

FREQUENT_CAST_LISTS = f"""
SELECT wikidata_id, list(tag ORDER BY pos) FILTER (frequent) AS cast_member, count(*)::INTEGER AS num_actors
FROM (SELECT *, count(*) OVER (PARTITION BY tag) >= 30 AS frequent FROM {_CAST_ENTRIES})
GROUP BY wikidata_id HAVING bool_or(frequent)
"""

CATEGORY_CODES = """
SELECT wikidata_id,
       dense_rank() OVER (ORDER BY coalesce(array_to_string(cast_member, ', '), 'QNULL')) - 1 AS cast_code,
       dense_rank() OVER (ORDER BY coalesce(array_to_string(director, ', '), 'QNULL')) - 1 AS director_code,
       dense_rank() OVER (ORDER BY coalesce(country_of_origin, 'Q30')) - 1 AS country_code,
       dense_rank() OVER (ORDER BY coalesce(original_language, 'Q1860')) - 1 AS language_code
FROM movies
"""

CAST_VOCABULARY = f"""
SELECT tag, row_number() OVER (ORDER BY tag) - 1 AS "index" FROM {_CAST_ENTRIES} GROUP BY tag
"""

CAST_INDICATORS = f"""
WITH vocabulary AS ({CAST_VOCABULARY})
SELECT wikidata_id, list_sort(list(DISTINCT "index")) AS indices, (SELECT count(*) FROM vocabulary) AS width
FROM {_CAST_ENTRIES} JOIN vocabulary USING (tag) GROUP BY wikidata_id
"""
