"""DuckDB reference SQL for the catalog queries."""

from reelwise.queries.shared_sql import union_all
from reelwise.sources.schemas import PROPERTY_COLUMNS

DATE_REPAIRS = r"""
SELECT id, pos, raw,
       CASE WHEN whole IS NOT NULL THEN 'none' WHEN in_month IS NOT NULL THEN 'day'
            WHEN in_year IS NOT NULL THEN 'month' ELSE 'failed' END AS repair,
       coalesce(whole, in_month, in_year) AS repaired,
       min(coalesce(whole, in_month, in_year)) OVER (PARTITION BY id) AS earliest
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(raw, '\+\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                     AND raw[2:5] != '0000' THEN raw END AS usable,
           try_cast(usable[2:11] AS DATE) AS whole,
           try_cast(usable[2:8] || '-01' AS DATE) AS in_month,
           try_cast(usable[2:5] || '-01-01' AS DATE) AS in_year
    FROM (SELECT id, unnest(publication_date) AS raw,
                 (generate_subscripts(publication_date, 1) - 1)::INTEGER AS pos
          FROM entities))
"""

PROFIT_FLAGS = r"""
SELECT id,
       try_cast(regexp_extract(box_office[1].amount, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(38, 6)) AS revenue,
       try_cast(regexp_extract(cost[1].amount, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(38, 6)) AS outlay,
       revenue > outlay AS made_profit, box_office[1].unit = cost[1].unit AS same_unit
FROM entities WHERE box_office IS NOT NULL OR cost IS NOT NULL
"""

CATALOG = f"""
SELECT id AS wikidata_id, label, imdb_id[1] AS imdb_id, rotten_tomatoes_id[1] AS rotten_tomatoes_id,
       metacritic_id[1] AS metacritic_id, enwiki_title, genre, main_subject, filming_location,
       director, cast_member, series[1] AS series, earliest AS publication_date,
       based_on[1] AS based_on, country_of_origin[1] AS country_of_origin,
       original_language[1] AS original_language, made_profit
FROM entities e
LEFT JOIN (SELECT DISTINCT id, earliest FROM ({DATE_REPAIRS})) USING (id)
LEFT JOIN ({PROFIT_FLAGS}) USING (id)
WHERE starts_with(e.imdb_id[1], 'tt') AND genre IS NOT NULL AND enwiki_title IS NOT NULL
      AND e.rotten_tomatoes_id IS NOT NULL
"""

LABEL_MAP = "SELECT id AS wikidata_id, label FROM entities WHERE label IS NOT NULL"

GENRE_MAP = """
SELECT id AS wikidata_id, label AS genre_label FROM entities
WHERE label IS NOT NULL AND id IN (SELECT unnest(genre) FROM entities)
"""

CATALOG_FUNNEL = """
SELECT CASE WHEN imdb_id IS NULL THEN 'no_imdb_id'
            WHEN NOT starts_with(imdb_id[1], 'tt') THEN 'not_a_title'
            WHEN genre IS NULL THEN 'no_genre'
            WHEN enwiki_title IS NULL THEN 'no_enwiki_title'
            WHEN rotten_tomatoes_id IS NULL THEN 'no_ratings_id'
            ELSE 'kept' END AS outcome,
       count(*) AS n, 100 * count(*) / (SELECT count(*) FROM entities) AS percent
FROM entities GROUP BY outcome
"""

PROPERTY_COVERAGE = union_all(
    """
    SELECT '$name' AS field, count($name) AS n_entities,
           100 * (count(*) - count($name)) / nullif(count(*), 0) AS percent_null,
           coalesce(sum(len($name)), 0)::BIGINT AS n_entries,
           (SELECT count(DISTINCT entry) FROM (SELECT unnest($name) AS entry FROM entities)) AS n_distinct,
           coalesce(max(len($name)), 0)::INTEGER AS longest
    FROM entities""",
    list(PROPERTY_COLUMNS.values()),
)

SUBCLASS_CLOSURE = """
WITH RECURSIVE links AS (SELECT DISTINCT id, unnest(subclass_of) AS parent FROM entities),
paths(id, ancestor, depth) USING KEY (id, ancestor) AS (
    SELECT id, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.id, l.parent, p.depth + 1
    FROM paths p JOIN links l ON l.id = p.ancestor
    ANTI JOIN recurring.paths known ON known.id = p.id AND known.ancestor = l.parent)
SELECT * FROM paths WHERE id != ancestor
"""

FULL_CATALOG = "SELECT * FROM movies"

_REFERENCED_IDS = "\nUNION ALL\n".join(
    [
        union_all(
            "SELECT wikidata_id, '$name' AS field, unnest($name) AS ref_id FROM movies",
            ("main_subject", "filming_location", "director", "cast_member"),
        ),
        union_all(
            "SELECT wikidata_id, '$name', $name FROM movies WHERE $name IS NOT NULL",
            ("series", "based_on", "country_of_origin", "original_language"),
        ),
    ]
)

TRIMMED_LABEL_MAP = f"""
SELECT id AS wikidata_id, label, count(DISTINCT named.wikidata_id) AS n_movies
FROM ({_REFERENCED_IDS}) named JOIN entities ON id = ref_id
WHERE label IS NOT NULL GROUP BY id, label
"""

UNRESOLVED_REFERENCES = f"""
SELECT field, ref_id, if(id IS NULL, 'no_entity', 'no_label') AS reason, count(*) AS n_entries
FROM ({_REFERENCED_IDS}) LEFT JOIN entities ON id = ref_id
WHERE label IS NULL GROUP BY ALL
"""

_CREDIT_NAMES = """(
    SELECT wikidata_id, list(coalesce(label, person) ORDER BY pos) AS names
    FROM (SELECT wikidata_id, unnest($name) AS person, generate_subscripts($name, 1) AS pos FROM movies)
    LEFT JOIN entities ON id = person GROUP BY wikidata_id)"""

LABELLED_CREDITS = f"""
SELECT wikidata_id, actors.names AS cast_names, directors.names AS director_names
FROM movies
LEFT JOIN {_CREDIT_NAMES.replace("$name", "cast_member")} actors USING (wikidata_id)
LEFT JOIN {_CREDIT_NAMES.replace("$name", "director")} directors USING (wikidata_id)
"""

PRIMARY_GENRE_LABELS = """
SELECT m.wikidata_id, genre[1] AS genre_id, genre_label
FROM movies m LEFT JOIN genres g ON g.wikidata_id = genre[1]
"""
