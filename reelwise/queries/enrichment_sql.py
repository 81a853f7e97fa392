"""DuckDB reference SQL for the enrichment queries."""

CLASSIFIED_RESPONSES = """(
    SELECT *, CASE WHEN answer != 'False' THEN 'ok'
                   WHEN error = 'Error getting data.' THEN 'not_found'
                   WHEN error = 'Request limit reached!' THEN 'rate_limited'
                   ELSE 'error' END AS status
    FROM (
        SELECT DISTINCT *,
               CASE WHEN json_type(try_cast(body AS JSON), '$.Response') = 'VARCHAR'
                    THEN json_extract_string(try_cast(body AS JSON), '$.Response') END AS answer,
               CASE WHEN answer = 'False'
                    THEN json_extract_string(try_cast(body AS JSON), '$.Error') END AS error
        FROM api_responses))"""

RESPONSE_STATUSES = (
    f"SELECT response_id, imdb_id, status, error FROM {CLASSIFIED_RESPONSES}"
)

CACHE_STATES = """
SELECT wikidata_id, imdb_id,
       CASE WHEN status = 'ok' THEN 'hit' WHEN status IS NULL THEN 'to_fetch' ELSE 'absent' END AS state,
       CASE WHEN status = 'ok' THEN body END AS body
FROM movies LEFT JOIN api_cache USING (imdb_id)
"""

FETCH_QUEUE = """
SELECT *, row_number() OVER (ORDER BY record_length DESC, imdb_id) AS place
FROM (SELECT imdb_id, max(length(to_json(m)::VARCHAR)) AS record_length FROM movies m GROUP BY imdb_id)
ANTI JOIN api_cache USING (imdb_id)
WHERE starts_with(imdb_id, 'tt') QUALIFY place <= 1000
"""

_NEW_ANSWERS = f"""(
    SELECT imdb_id, status, CASE WHEN status = 'ok' THEN body END AS body, response_id, fetched_at
    FROM {CLASSIFIED_RESPONSES} ANTI JOIN api_cache USING (imdb_id)
    WHERE status IN ('ok', 'not_found')
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY fetched_at, response_id) = 1)"""

MERGED_CACHE = f"""
SELECT imdb_id, status, body, response_id FROM {_NEW_ANSWERS}
UNION ALL SELECT imdb_id, status, body, NULL FROM api_cache
"""

CACHE_BY_RUN = f"""
SELECT imdb_id, status, body,
       if((fetched_at, response_id) >= (
              SELECT min((fetched_at, response_id)) FROM {CLASSIFIED_RESPONSES} WHERE status = 'rate_limited'),
          2, 1) AS run
FROM {_NEW_ANSWERS}
UNION ALL SELECT imdb_id, status, body, 0 FROM api_cache
"""

FILM_DETAILS = f"""
SELECT imdb_id,
       string_split(json_extract_string(try_cast(body AS JSON), '$.Genre'), ', ') AS omdb_genres,
       json_extract_string(try_cast(body AS JSON), '$.Plot') AS omdb_plot,
       json_extract_string(try_cast(body AS JSON), '$.Awards') AS omdb_awards
FROM movies JOIN ({MERGED_CACHE}) USING (imdb_id) WHERE status = 'ok'
"""

TITLE_HISTORIES = f"""
WITH months AS (
    SELECT month, (row_number() OVER (ORDER BY month))::INTEGER AS run
    FROM (SELECT DISTINCT date_trunc('month', fetched_at) AS month FROM api_responses)),
stored AS (
    SELECT imdb_id, status, run FROM {_NEW_ANSWERS} JOIN months ON date_trunc('month', fetched_at) = month
    UNION ALL SELECT imdb_id, status, 0 FROM api_cache),
titles AS (
    FROM (SELECT imdb_id, max(length(to_json(m)::VARCHAR)) AS record_length FROM movies m GROUP BY imdb_id)
    LEFT JOIN stored USING (imdb_id) WHERE starts_with(imdb_id, 'tt')),
queued AS (
    SELECT imdb_id, queue, row_number() OVER (PARTITION BY queue ORDER BY record_length DESC, imdb_id) AS place
    FROM titles, (SELECT unnest(range(1, count(*) + 2)) AS queue FROM months)
    WHERE coalesce(run >= queue, true))
SELECT * EXCLUDE (record_length) REPLACE (coalesce(status, 'pending') AS status)
FROM titles
LEFT JOIN (SELECT imdb_id, arg_max(place, queue) AS place FROM queued GROUP BY imdb_id) USING (imdb_id)
LEFT JOIN (SELECT DISTINCT * FROM ({FILM_DETAILS})) USING (imdb_id)
"""
