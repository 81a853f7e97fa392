"""Tests that compare every query expressible in SQL with its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwise.queries import (
    analysis,
    analysis_sql,
    catalog,
    catalog_sql,
    dump,
    dump_sql,
    enrichment,
    enrichment_sql,
    models,
    models_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    tags,
    tags_sql,
)
from tests.support import assert_same_rows, collect_records, run_sql

QUERIES_AND_SQL = [
    (dump.audit_dump_lines, dump_sql.LINE_AUDIT),
    (dump.extract_statements, dump_sql.STATEMENTS),
    (dump.dump_problems, dump_sql.PROBLEM_COUNTS),
    (dump.ingest_entities, dump_sql.ALL_ENTITIES),
    (dump.upsert_entities, dump_sql.UPSERTED_ENTITIES),
    (dump.refresh_catalog, dump_sql.CATALOG_CHANGES),
    (dump.dump_to_catalog, dump_sql.DUMP_CATALOG),
    (dump.dump_to_genre_effects, dump_sql.DUMP_GENRE_EFFECTS),
    (catalog.build_catalog, catalog_sql.CATALOG),
    (catalog.build_genre_map, catalog_sql.GENRE_MAP),
    (catalog.build_label_map, catalog_sql.LABEL_MAP),
    (catalog.catalog_funnel, catalog_sql.CATALOG_FUNNEL),
    (catalog.repair_dates, catalog_sql.DATE_REPAIRS),
    (catalog.profit_flags, catalog_sql.PROFIT_FLAGS),
    (catalog.property_coverage, catalog_sql.PROPERTY_COVERAGE),
    (catalog.subclass_closure, catalog_sql.SUBCLASS_CLOSURE),
    (catalog.catalog_jsonl_roundtrip, catalog_sql.FULL_CATALOG),
    (catalog.catalog_csv_roundtrip, catalog_sql.FULL_CATALOG),
    (catalog.trimmed_label_map, catalog_sql.TRIMMED_LABEL_MAP),
    (catalog.unresolved_references, catalog_sql.UNRESOLVED_REFERENCES),
    (catalog.labelled_credits, catalog_sql.LABELLED_CREDITS),
    (catalog.primary_genre_label, catalog_sql.PRIMARY_GENRE_LABELS),
    (enrichment.classify_responses, enrichment_sql.RESPONSE_STATUSES),
    (enrichment.cache_lookup, enrichment_sql.CACHE_STATES),
    (enrichment.fetch_queue, enrichment_sql.FETCH_QUEUE),
    (enrichment.cache_merge, enrichment_sql.MERGED_CACHE),
    (enrichment.resume_enrichment, enrichment_sql.CACHE_BY_RUN),
    (enrichment.build_details, enrichment_sql.FILM_DETAILS),
    (enrichment.enrichment_cycle, enrichment_sql.TITLE_HISTORIES),
    (tags.explode_tags, tags_sql.TAG_ENTRIES),
    (tags.tag_frequencies, tags_sql.TAG_FREQUENCIES),
    (tags.prune_genres_by_share, tags_sql.COMMON_GENRE_LISTS),
    (tags.prune_cast_by_count, tags_sql.FREQUENT_CAST_LISTS),
    (tags.label_encode, tags_sql.CATEGORY_CODES),
    (tags.cast_vocabulary, tags_sql.CAST_VOCABULARY),
    (tags.multi_hot_cast, tags_sql.CAST_INDICATORS),
    (analysis.left_enrich, analysis_sql.ENRICHED_CATALOG),
    (analysis.join_key_audit, analysis_sql.UNCLEAN_JOIN_KEYS),
    (analysis.null_profile, analysis_sql.NULL_PROFILE),
    (analysis.build_analysis_table, analysis_sql.ANALYSIS_TABLE),
    (analysis.build_feature_table, analysis_sql.FEATURE_TABLE),
    (analysis.effect_reports, analysis_sql.EFFECT_REPORTS),
    (analysis.genre_effects, analysis_sql.GENRE_EFFECTS),
    (analysis.actor_effects, analysis_sql.ACTOR_EFFECTS),
    (analysis.director_effects, analysis_sql.DIRECTOR_EFFECTS),
    (statistics.complement_means, statistics_sql.ORIGIN_MEANS),
    (statistics.release_calendar, statistics_sql.RELEASE_CALENDAR),
    (statistics.profit_rank_test, statistics_sql.PROFIT_RANK_TESTS),
    (statistics.subject_location_effects, statistics_sql.SUBJECT_LOCATION_EFFECTS),
    (statistics.crew_effects, statistics_sql.CREW_EFFECTS),
    (statistics.crew_discoveries, statistics_sql.CREW_QVALUES),
    (statistics.critic_gap_test, statistics_sql.MISSING_CRITIC_SCORE_TESTS),
    (statistics.genre_trends, statistics_sql.GENRE_TRENDS),
    (statistics.genre_family_ratings, statistics_sql.GENRE_FAMILY_RATINGS),
    (statistics.rating_correlations, statistics_sql.RATING_CORRELATIONS),
    (statistics.rating_histograms, statistics_sql.RATING_HISTOGRAMS),
    (statistics.normality_test, statistics_sql.NORMALITY_TESTS),
    (statistics.feature_correlations, statistics_sql.FEATURE_CORRELATIONS),
    (statistics.fitted_values, statistics_sql.FITTED_VALUES),
    (statistics.scatter_counts, statistics_sql.SCATTER_COUNTS),
    (statistics.chart_statistics, statistics_sql.CHART_LINES),
    (analysis.inputs_to_charts, statistics_sql.CHART_FIGURES),
    (models.holdout_split, models_sql.HOLDOUT_SPLIT),
    (models.standardize_features, models_sql.STANDARDIZED_FEATURES),
    (models.baseline_r2, models_sql.UNIVARIATE_FITS),
    (models.knn_regress, models_sql.NEAREST_NEIGHBOUR_PREDICTIONS),
    (streams.stream_catalog, streams_sql.CATALOG_BY_LINE),
    (streams.stream_cache_merge, enrichment_sql.MERGED_CACHE),
    (streams.stream_quota_days, streams_sql.DAILY_QUOTA_USAGE),
    (streams.stream_genre_means, streams_sql.GENRE_MEANS),
]


@pytest.fixture(scope="module")
def results(request, spark, warehouse):
    """Yield a future per selected query. Queries run concurrently because each leaves most cores idle on small tables."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query=query: collect_records(query(spark, warehouse)))
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_sql(results, warehouse, query, sql):
    assert_same_rows(results[query].result(), run_sql(sql, warehouse))
