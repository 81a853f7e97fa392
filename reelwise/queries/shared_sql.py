"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Sequence

SCORE_COLUMNS = (
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
)

CLEAN_RATINGS = """(
    SELECT * REPLACE (
        if(isnan(audience_average), NULL, audience_average) AS audience_average,
        if(isnan(audience_percent), NULL, audience_percent) AS audience_percent,
        if(isnan(critic_average), NULL, critic_average) AS critic_average,
        if(isnan(critic_percent), NULL, critic_percent) AS critic_percent)
    FROM ratings)"""

MOVIE_RATINGS = f"""(
    SELECT m.*, {", ".join(SCORE_COLUMNS)}
    FROM movies m JOIN {CLEAN_RATINGS} r USING (rotten_tomatoes_id))"""


def union_all(template: str, names: Sequence[str]) -> str:
    """Substitute each name for `$name` in `template` and combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(template.replace("$name", name) for name in names)


def integral_sql(density: str, start: str, span: str) -> str:
    """Build SQL integrating `density`, an expression in `t`, from `start` to `start + span` by Simpson's rule."""
    points = f"list_transform(range(2001), lambda i: {start} + i * {span} / 2000)"
    weight = "CASE WHEN i IN (1, 2001) THEN 1 WHEN i % 2 = 0 THEN 4 ELSE 2 END"
    return f"list_sum(list_transform({points}, lambda t, i: {weight} * {density})) * {span} / 6000"


def rank_tests_sql(population: str) -> str:
    """Build SQL for a Mann-Whitney U test per tag in `population` (field, value, tags), ranked within each field."""
    tail_probability = integral_sql(
        "exp(-t * t / 2) / sqrt(2 * pi())",
        "abs(z)",
        "least(9, 30 / greatest(abs(z), 1))",
    )
    return f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY field, value) AS tied,
               rank() OVER (PARTITION BY field ORDER BY value) + (tied - 1) / 2 AS mid_rank
        FROM ({population})),
    totals AS (
        SELECT field, count(*) AS n, fsum(value) AS total, sum(tied * tied - 1) AS ties
        FROM ranked GROUP BY field),
    sides AS (
        SELECT field, tag, count(*) AS n_with, fsum(value) AS sum_with, sum(mid_rank) AS ranks
        FROM (SELECT field, value, mid_rank, unnest(list_distinct(tags)) AS tag FROM ranked)
        GROUP BY field, tag),
    scored AS (
        SELECT field, tag, n_with, n - n_with AS n_without, sum_with / n_with AS mean_with,
               (total - sum_with) / nullif(n_without, 0) AS mean_without,
               mean_with - mean_without AS difference, ranks - n_with * (n_with + 1) / 2 AS u,
               (abs(u - n_with * n_without / 2) - 0.5) / nullif(
                   sqrt(n_with * n_without / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0) AS z
        FROM sides JOIN totals USING (field))
    SELECT *, CASE WHEN z < 0 THEN 1 ELSE 2 * pvalue END AS pvalue_two_sided
    FROM (SELECT *, {tail_probability} AS pvalue FROM scored)"""


def linear_fits_sql(points: str, group_keys: str) -> str:
    """Build SQL for a least-squares fit of the (x, y) `points`, grouped by `group_keys`."""
    density = "exp((n - 3) * ln(greatest(cos(t), 1e-300)) + lgamma((n - 1) / 2) - lgamma((n - 2) / 2))"
    span = "least(acos(abs(r)), 9 / sqrt(n), 40 / (n * greatest(abs(r), 1e-9)))"
    return f"""
    SELECT *, CASE WHEN n > 2 AND r IS NOT NULL
                   THEN 2 / sqrt(pi()) * {integral_sql(density, "asin(abs(r))", span)} END AS pvalue
    FROM (
        SELECT {group_keys}, count(*) AS n,
               CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
               avg(y) - slope * avg(x) AS intercept,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r,
               CASE WHEN min(x) < max(x) AND count(*) > 2 THEN
                   sqrt((1 - coalesce(r * r, 1)) * var_pop(y) / var_pop(x) / (count(*) - 2))
               END AS stderr
        FROM ({points}) GROUP BY {group_keys})"""
