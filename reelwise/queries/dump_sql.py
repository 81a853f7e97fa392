"""DuckDB reference SQL for the dump queries."""

from reelwise.queries.analysis_sql import GENRE_EFFECTS
from reelwise.queries.catalog_sql import CATALOG, GENRE_MAP
from reelwise.queries.enrichment_sql import FILM_DETAILS
from reelwise.sources.schemas import MONEY_COLUMNS, PROPERTY_COLUMNS

_LINES = """(
    SELECT *, regexp_replace(line, ',$', '') AS text, try_cast(text AS JSON) AS doc,
           CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN json_extract_string(doc, '$.id') END AS id
    FROM dump_lines)"""

LINE_AUDIT = f"""
SELECT line_no,
       CASE WHEN length(line) <= 1 THEN 'filler' WHEN id IS NOT NULL THEN 'entity'
            WHEN json_type(doc) = 'OBJECT' THEN 'no_id' ELSE 'malformed' END AS verdict,
       id,
       CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS id_lines,
       CASE WHEN id IS NOT NULL THEN count(DISTINCT text) OVER (PARTITION BY id) END AS id_versions
FROM {_LINES}
"""

STATEMENTS = f"""
SELECT line_no, id, property, pos,
       CASE WHEN coalesce(json_type(v), 'NULL') = 'NULL' THEN 'none'
            WHEN json_type(v) = 'VARCHAR' THEN 'string'
            ELSE coalesce(list_filter(['id', 'text', 'time', 'amount'],
                                      lambda name: list_contains(json_keys(v), name))[1], 'other')
       END AS shape,
       CASE WHEN shape = 'string' THEN json_extract_string(v, '$')
            WHEN shape NOT IN ('none', 'other') THEN json_extract_string(v, shape) END AS value,
       CASE WHEN shape = 'amount' THEN string_split(json_extract_string(v, 'unit'), '/')[-1] END AS unit
FROM (
    SELECT line_no, id, property, (generate_subscripts(statements, 1) - 1)::INTEGER AS pos,
           json_extract(unnest(statements), '$.mainsnak.datavalue.value') AS v
    FROM (SELECT *, json_extract(doc, '$.claims."' || property || '"')::JSON[] AS statements
          FROM (SELECT line_no, id, doc, unnest(json_keys(doc, '$.claims')) AS property
                FROM {_LINES} WHERE id IS NOT NULL)))
"""

_MONEY_PROPERTIES = tuple(
    key for key, name in PROPERTY_COLUMNS.items() if name in MONEY_COLUMNS
)

PROBLEM_COUNTS = f"""
SELECT verdict AS reason, NULL AS property, count(*) AS n
FROM ({LINE_AUDIT}) WHERE verdict IN ('malformed', 'no_id') GROUP BY verdict
UNION ALL
SELECT 'misfit_value', property, count(*) FROM ({STATEMENTS})
WHERE property IN {tuple(PROPERTY_COLUMNS)} AND shape != 'none'
      AND (shape = 'other' OR (shape = 'amount') != (property IN {_MONEY_PROPERTIES}))
GROUP BY property
"""

_TEXT_VALUE = """CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$'
                      ELSE coalesce(v ->> 'id', v ->> 'text', v ->> 'time') END"""
_MONEY_VALUE = f"""CASE WHEN ({_TEXT_VALUE}) IS NULL AND (v ->> 'amount') IS NOT NULL
                        THEN {{'amount': v ->> 'amount', 'unit': string_split(v ->> 'unit', '/')[-1]}} END"""

_ENTITY_COLUMNS = ",\n".join(
    [
        "id, doc ->> '$.labels.en.value' AS label, doc ->> '$.sitelinks.enwiki.title' AS enwiki_title",
        *(
            f"""nullif(list_filter(
                    list_transform(json_extract(doc, '$.claims.{key}[*].mainsnak.datavalue.value'),
                                   lambda v: {_MONEY_VALUE if name in MONEY_COLUMNS else _TEXT_VALUE}),
                    lambda entry: entry IS NOT NULL), []) AS {name}"""
            for key, name in PROPERTY_COLUMNS.items()
        ),
    ]
)

ALL_ENTITIES = f"SELECT {_ENTITY_COLUMNS} FROM {_LINES} WHERE id IS NOT NULL"
NUMBERED_ENTITIES = (
    f"SELECT line_no, {_ENTITY_COLUMNS} FROM {_LINES} WHERE id IS NOT NULL"
)

_LATEST_ENTITIES = f"""{ALL_ENTITIES}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY try_cast(doc ->> 'lastrevid' AS BIGINT) DESC NULLS LAST, line DESC) = 1
"""

UPSERTED_ENTITIES = f"""
WITH incoming AS ({_LATEST_ENTITIES})
SELECT *, if(id IN (SELECT id FROM entities), 'replaced', 'inserted') AS outcome FROM incoming
UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM entities ANTI JOIN incoming USING (id)
"""

CATALOG_CHANGES = f"""
WITH earlier AS MATERIALIZED ({CATALOG}), merged AS MATERIALIZED ({UPSERTED_ENTITIES}),
newer AS MATERIALIZED (WITH entities AS (FROM merged) {CATALOG})
SELECT *, 'added' AS change FROM newer ANTI JOIN earlier USING (wikidata_id)
UNION ALL SELECT *, 'removed' FROM earlier ANTI JOIN newer USING (wikidata_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM newer INTERSECT FROM earlier)
UNION ALL SELECT *, 'changed' FROM (FROM newer EXCEPT FROM earlier) SEMI JOIN earlier USING (wikidata_id)
"""

DUMP_CATALOG = f"WITH entities AS MATERIALIZED ({_LATEST_ENTITIES}) {CATALOG}"

DUMP_GENRE_EFFECTS = f"""
WITH entities AS MATERIALIZED ({_LATEST_ENTITIES}), movies AS MATERIALIZED ({CATALOG}),
genres AS ({GENRE_MAP}), movie_details AS ({FILM_DETAILS})
{GENRE_EFFECTS}
"""
