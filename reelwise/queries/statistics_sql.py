"""DuckDB reference SQL for the statistics queries."""

from reelwise.queries.analysis_sql import (
    ANALYSIS_TABLE,
    FEATURE_TABLE,
    NULL_PROFILE,
    RATED_FILMS,
)
from reelwise.queries.catalog_sql import SUBCLASS_CLOSURE
from reelwise.queries.shared_sql import (
    CLEAN_RATINGS,
    MOVIE_RATINGS,
    SCORE_COLUMNS,
    linear_fits_sql,
    rank_tests_sql,
    union_all,
)


def mean_comparison_sql(population: str) -> str:
    """Build brute-force SQL comparing means with and without each tag, per field of `population` (field, value, tags)."""
    return f"""
    WITH population AS ({population})
    SELECT field, tag, count(*) FILTER (has) AS n_with, count(*) FILTER (NOT has) AS n_without,
           avg(value) FILTER (has) AS mean_with, avg(value) FILTER (NOT has) AS mean_without,
           mean_with - mean_without AS difference
    FROM (SELECT field, tag, value, coalesce(list_contains(tags, tag), false) AS has
          FROM (SELECT DISTINCT field, unnest(tags) AS tag FROM population) JOIN population USING (field)
          WHERE tag IS NOT NULL)
    GROUP BY field, tag"""


ORIGIN_MEANS = mean_comparison_sql(
    union_all(
        f"""SELECT '$name' AS field, audience_average AS value, [$name] AS tags
            FROM (SELECT * REPLACE (coalesce(country_of_origin, 'Q30') AS country_of_origin,
                                    coalesce(original_language, 'Q1860') AS original_language)
                  FROM {MOVIE_RATINGS} WHERE audience_average IS NOT NULL)""",
        ("country_of_origin", "original_language", "series"),
    )
)

RELEASE_CALENDAR = f"""
SELECT unit, unit_value::INTEGER AS unit_value, count(*) AS n, avg(audience_average) AS audience_mean,
       count(critic_average) AS n_critic, avg(critic_average) AS critic_mean
FROM (SELECT *, unnest(['year', 'month', 'day', 'dayofweek']) AS unit,
             unnest([year(publication_date), month(publication_date), day(publication_date),
                     isodow(publication_date) - 1]) AS unit_value
      FROM {MOVIE_RATINGS} WHERE audience_average IS NOT NULL AND publication_date IS NOT NULL)
GROUP BY ALL
"""

_PROFIT_POPULATIONS = union_all(
    f"""SELECT '$name' AS field, $name::DOUBLE AS value, [made_profit] AS tags
        FROM {MOVIE_RATINGS} WHERE $name IS NOT NULL AND made_profit IS NOT NULL""",
    SCORE_COLUMNS,
)

PROFIT_RANK_TESTS = f"""
SELECT field AS measure, * EXCLUDE (field, tag) FROM ({rank_tests_sql(_PROFIT_POPULATIONS)}) WHERE tag
"""

SUBJECT_LOCATION_EFFECTS = rank_tests_sql(
    union_all(
        f"""SELECT '$name' AS field, audience_ratings::DOUBLE AS value, $name AS tags
            FROM {MOVIE_RATINGS} WHERE audience_ratings IS NOT NULL""",
        ("main_subject", "filming_location"),
    )
)

_RATED_TITLES = f"""(
    SELECT e.*, audience_average FROM entities e
    JOIN {CLEAN_RATINGS} r ON r.rotten_tomatoes_id = e.rotten_tomatoes_id[1]
    WHERE starts_with(e.imdb_id[1], 'tt') AND audience_average IS NOT NULL)"""

CREW_EFFECTS = rank_tests_sql(
    union_all(
        f"SELECT '$name' AS field, audience_average AS value, $name AS tags FROM {_RATED_TITLES}",
        "screenwriter composer director_of_photography film_editor production_company distributor".split(),
    )
)

CREW_QVALUES = f"""
SELECT * EXCLUDE (bound), min(bound) OVER (ORDER BY pvalue_two_sided DESC NULLS FIRST) AS qvalue
FROM (SELECT field, tag, n_with, difference, pvalue_two_sided,
             pvalue_two_sided * count(pvalue_two_sided) OVER ()
                 / count(*) OVER (ORDER BY pvalue_two_sided NULLS LAST) AS bound
      FROM ({CREW_EFFECTS}))
"""

_REVIEW_POPULATIONS = union_all(
    f"""SELECT '$name' AS field, $name::DOUBLE AS value,
               [critic_average IS NOT NULL AND critic_percent IS NOT NULL] AS tags
        FROM {CLEAN_RATINGS} WHERE $name IS NOT NULL""",
    SCORE_COLUMNS[:3],
)

MISSING_CRITIC_SCORE_TESTS = f"""
SELECT field AS measure, * EXCLUDE (field, tag) FROM ({rank_tests_sql(_REVIEW_POPULATIONS)}) WHERE tag
"""

_GENRE_POINTS = f"""
SELECT unnest(list_distinct(genre)) AS tag, year(publication_date) AS x, audience_average AS y
FROM {MOVIE_RATINGS} WHERE audience_average IS NOT NULL AND publication_date IS NOT NULL
"""

GENRE_TRENDS = f"SELECT * FROM ({linear_fits_sql(_GENRE_POINTS, 'tag')}) WHERE n >= 30"

GENRE_FAMILY_RATINGS = f"""
WITH listed AS MATERIALIZED (
    SELECT row_no, audience_average, unnest(genre) AS family
    FROM (SELECT *, row_number() OVER () AS row_no FROM {_RATED_TITLES})),
members AS (
    SELECT row_no, audience_average, family, bool_or(direct) AS direct
    FROM (SELECT *, true AS direct FROM listed
          UNION ALL SELECT row_no, audience_average, ancestor, false
          FROM listed JOIN ({SUBCLASS_CLOSURE}) ON id = family)
    GROUP BY ALL)
SELECT family, label, count(*) AS n, count(*) FILTER (direct) AS n_direct,
       avg(audience_average) AS mean_rating
FROM members LEFT JOIN entities ON id = family GROUP BY family, label
"""


def _correlations_sql(source_sql: str) -> str:
    return f"""
    WITH cells AS MATERIALIZED (
        FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::DOUBLE FROM ({source_sql}))
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_no))))
    SELECT x.name AS col_x, y.name AS col_y, count(x.value + y.value) AS n,
           nullif(corr(x.value, y.value), 'NaN') AS r
    FROM cells x JOIN cells y USING (row_no) GROUP BY ALL"""


RATING_CORRELATIONS = _correlations_sql(
    f"SELECT {', '.join(SCORE_COLUMNS)} FROM {CLEAN_RATINGS}"
)
FEATURE_CORRELATIONS = _correlations_sql(
    "SELECT * EXCLUDE (row_id) FROM movie_features"
)

_SCORE_VALUES = union_all(
    f"SELECT '$name' AS measure, $name::DOUBLE AS value FROM {CLEAN_RATINGS} WHERE $name IS NOT NULL",
    SCORE_COLUMNS,
)

RATING_HISTOGRAMS = f"""
WITH scores AS ({_SCORE_VALUES}),
bins AS (
    SELECT measure, bin::INTEGER AS bin, width, start + bin * width AS low, start + (bin + 1) * width AS high
    FROM (SELECT measure, unnest(range(10)) AS bin,
                 min(value) - if(min(value) = max(value), 0.5, 0) AS start,
                 coalesce(nullif(max(value) - min(value), 0), 1) / 10 AS width
          FROM scores GROUP BY measure))
SELECT measure, bin, low, high,
       count(*) FILTER (value >= low - 1e-9 * width AND (bin = 9 OR value < high - 1e-9 * width)) AS n
FROM bins JOIN scores USING (measure) GROUP BY measure, bin, low, high
"""

NORMALITY_TESTS = f"""
WITH deviations AS (
    SELECT variable, value - avg(value) OVER (PARTITION BY variable) AS d
    FROM (SELECT unnest(['rating', 'rating_squared']) AS variable,
                 unnest([audience_average, audience_average ^ 2]) AS value FROM {CLEAN_RATINGS})),
shape AS (
    SELECT variable, count(d) AS n, n::DOUBLE AS m, if(n >= 8 AND min(d) < max(d), avg(d ^ 2), NULL) AS m2,
           avg(d ^ 3) / m2 ^ 1.5 AS skewness, avg(d ^ 4) / m2 ^ 2 - 3 AS kurtosis
    FROM deviations GROUP BY variable),
scores AS (
    SELECT *, 3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / (m - 2) / (m + 5) / (m + 7) / (m + 9) AS beta,
           sqrt(2 * (beta - 1)) - 1 AS w2,
           skewness * sqrt((m + 1) * (m + 3) / 6 / (m - 2)) / sqrt(2 / (w2 - 1)) AS y,
           ln(y + sqrt(y * y + 1)) / sqrt(0.5 * ln(w2)) AS z1,
           (kurtosis + 3 - 3 * (m - 1) / (m + 1))
               / sqrt(24 * m * (m - 2) * (m - 3) / (m + 1) / (m + 1) / (m + 3) / (m + 5)) AS x,
           6 * (m * m - 5 * m + 2) / (m + 7) / (m + 9) * sqrt(6 * (m + 3) * (m + 5) / m / (m - 2) / (m - 3)) AS s,
           6 + 8 / s * (2 / s + sqrt(1 + 4 / s / s)) AS a,
           (1 - 2 / 9 / a - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / 9 / a) AS z2
    FROM shape)
SELECT variable, n, skewness, kurtosis, z1 * z1 + z2 * z2 AS k2, exp(-k2 / 2) AS pvalue FROM scores
"""

FITTED_VALUES = """
SELECT row_id, x, y, regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x AS fitted,
       y - fitted AS residual
FROM (SELECT row_id, audience_average AS x, critic_average AS y FROM movie_features)
"""

_CHART_POINTS = """
SELECT unnest(['audience_average', 'audience_average', 'audience_average', 'year']) AS col_x,
       unnest(['audience_percent', 'critic_percent', 'critic_average', 'audience_average']) AS col_y,
       unnest([audience_average, audience_average, audience_average, year]) AS x,
       unnest([audience_percent, critic_percent, critic_average, audience_average]) AS y
FROM movie_features
"""

CHART_LINES = linear_fits_sql(_CHART_POINTS, "col_x, col_y")
SCATTER_COUNTS = f"SELECT *, count(*) AS n FROM ({_CHART_POINTS}) GROUP BY ALL"

CHART_FIGURES = f"""
WITH movie_features AS MATERIALIZED (SELECT row_number() OVER () AS film, * FROM ({FEATURE_TABLE})),
genre_names AS (
    SELECT list(DISTINCT tag ORDER BY tag) AS names FROM (SELECT unnest(genre_label) AS tag FROM ({ANALYSIS_TABLE}))),
cells AS MATERIALIZED (
    FROM (SELECT film, COLUMNS(* EXCLUDE (film, wikidata_id, genre_flags))::DOUBLE FROM movie_features)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE film)))
    UNION ALL SELECT film, 'genre:' || unnest(names), unnest(genre_flags) FROM movie_features, genre_names)
SELECT 'missing' AS chart, "columns" AS col_x, "columns" AS col_y, 'percent_nan' AS statistic,
       (SELECT count(*) FROM {RATED_FILMS}) AS n, percent_nan AS value
FROM ({NULL_PROFILE})
UNION ALL
SELECT 'correlation', x.name, y.name, 'r', count(*), nullif(corr(x.value, y.value), 'NaN')
FROM cells x JOIN cells y USING (film) GROUP BY ALL
UNION ALL
SELECT 'line', col_x, col_y, unnest(['slope', 'intercept', 'r', 'stderr', 'pvalue']), n,
       unnest([slope, intercept, r, stderr, pvalue])
FROM ({CHART_LINES})
"""
