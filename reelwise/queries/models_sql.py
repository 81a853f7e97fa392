"""DuckDB reference SQL for the model queries that have a closed-form result."""

_FEATURE_VALUES = """(
    SELECT row_id, md5(row_id::VARCHAR) < '4' AS is_validation, audience_average AS target,
           unnest(features) AS value, generate_subscripts(features, 1) AS pos
    FROM (SELECT row_id, audience_average,
                 [*COLUMNS(lambda name: name != 'row_id' AND name NOT LIKE 'audience%')]::DOUBLE[] AS features
          FROM movie_features))"""

HOLDOUT_SPLIT = """
SELECT row_id, md5(row_id::VARCHAR) < '4' AS is_validation,
       CASE WHEN NOT is_validation
            THEN (('0x' || md5(row_id::VARCHAR)[9:16])::BIGINT * 5 >> 32)::INTEGER END AS fold
FROM movie_features
"""

STANDARDIZED_FEATURES = f"""
SELECT row_id, is_validation, target, list((value - mean) / scale ORDER BY pos) AS features
FROM {_FEATURE_VALUES}
JOIN (SELECT pos, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS scale
      FROM {_FEATURE_VALUES} WHERE NOT is_validation GROUP BY pos) USING (pos)
GROUP BY row_id, is_validation, target
"""

UNIVARIATE_FITS = """
WITH cells AS (
    FROM (SELECT md5(row_id::VARCHAR) < '4' AS is_validation, audience_average AS target,
                 COLUMNS(lambda name: name != 'row_id' AND name NOT LIKE 'audience%')::DOUBLE
          FROM movie_features)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (is_validation, target))))),
lines AS (
    SELECT feature, if(min(value) < max(value), regr_slope(target, value), 0) AS slope,
           avg(target) - slope * avg(value) AS intercept
    FROM cells WHERE NOT is_validation GROUP BY feature)
SELECT feature, count(*) AS n_valid, slope, intercept,
       1 - avg((target - intercept - slope * value) ^ 2) / nullif(var_pop(target), 0) AS r2
FROM cells JOIN lines USING (feature) WHERE is_validation GROUP BY feature, slope, intercept
"""

NEAREST_NEIGHBOUR_PREDICTIONS = f"""
WITH scaled AS MATERIALIZED ({STANDARDIZED_FEATURES}),
nearest AS (
    SELECT v.row_id, v.target AS actual,
           unnest(min({{'distance': list_distance(v.features, t.features), 'id': t.row_id, 'target': t.target}}, 10),
                  recursive := true)
    FROM scaled v JOIN scaled t ON v.is_validation AND NOT t.is_validation
    GROUP BY v.row_id, v.target)
SELECT row_id, actual,
       coalesce(avg(target) FILTER (distance = 0), sum(target / distance) / sum(1 / distance)) AS prediction
FROM nearest GROUP BY row_id, actual
"""
