"""DuckDB reference SQL for the final output of the streaming queries, expressed as batch queries."""

from reelwise.queries.catalog_sql import CATALOG
from reelwise.queries.dump_sql import NUMBERED_ENTITIES
from reelwise.queries.enrichment_sql import CLASSIFIED_RESPONSES
from reelwise.queries.shared_sql import MOVIE_RATINGS
from reelwise.queries.statistics_sql import mean_comparison_sql

CATALOG_BY_LINE = f"""
WITH numbered AS MATERIALIZED ({NUMBERED_ENTITIES}),
entities AS (SELECT * REPLACE (line_no AS id) FROM numbered)
SELECT line_no, films.* REPLACE (numbered.id AS wikidata_id)
FROM ({CATALOG}) films JOIN numbered ON line_no = films.wikidata_id
"""

DAILY_QUOTA_USAGE = f"""
SELECT fetched_at::DATE AS fetch_day, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'not_found') AS n_not_found,
       count(*) FILTER (status = 'rate_limited') AS n_rate_limited,
       count(*) FILTER (status = 'error') AS n_error
FROM {CLASSIFIED_RESPONSES} GROUP BY fetch_day
"""

_GENRE_POPULATION = f"""
SELECT '' AS field, audience_average AS value, genre AS tags
FROM {MOVIE_RATINGS} WHERE audience_average IS NOT NULL AND publication_date IS NOT NULL
"""

GENRE_MEANS = (
    f"SELECT * EXCLUDE (field) FROM ({mean_comparison_sql(_GENRE_POPULATION)})"
)
