"""Tests that evaluate the model queries against simple baselines on the validation set."""

from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from reelwise.plans.models import (
    build_candidate_models,
    get_feature_names,
    grid_search,
    build_pca_boosting_pipeline,
    build_rating_examples,
    predict_validation_set,
)
from reelwise.queries import models, models_sql
from tests.examples import collect_column, r2
from tests.support import collect_records, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def scaled(warehouse):
    features_pdf = pd.DataFrame(
        run_sql(models_sql.STANDARDIZED_FEATURES, warehouse)
    ).sort_values("row_id")
    return (
        features_pdf.row_id.to_numpy(),
        np.stack(features_pdf.features),
        features_pdf.is_validation.to_numpy(),
    )


@pytest.fixture(scope="module")
def training_rows(warehouse):
    return pd.DataFrame(
        run_sql("FROM movie_features WHERE md5(row_id::VARCHAR) >= '4'", warehouse)
    )


@pytest.fixture(scope="module")
def critic_line_r2(warehouse):
    return {
        row["feature"]: row["r2"]
        for row in run_sql(models_sql.UNIVARIATE_FITS, warehouse)
    }["critic_average"]


REGRESSORS = [
    models.gbt_regress,
    models.absolute_gbt_regress,
    models.huber_gbt_regress,
    models.pca_boosted_model,
]
REGRESSORS += [models.svr_regress, models.mlp_regress]


def test_fully_grown_tree_overfits(spark, warehouse):
    pdf = pd.DataFrame(collect_records(models.tree_regress(spark, warehouse)))
    train = pdf[~pdf.is_validation]
    validation = pdf[pdf.is_validation]
    assert pdf.prediction.to_numpy() == pytest.approx(
        pdf.leaf.map(train.groupby("leaf").actual.mean()).to_numpy()
    )
    assert (
        r2(train.actual, train.prediction)
        > 0.999
        > r2(validation.actual, validation.prediction)
    )


def test_pca_projects_onto_leading_eigenvectors(spark, warehouse, scaled):
    _, features, is_validation = scaled
    components = np.linalg.eigh(np.cov(features[~is_validation].T))[1][:, ::-1][:, :17]
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(17)])
    assert np.allclose(
        collect_column(models.pca_project(spark, warehouse), "scores"),
        features @ components,
        atol=1e-9,
    )


def test_approx_neighbours_have_high_recall(spark, warehouse, scaled):
    ids, features, is_validation = scaled
    actual = np.array(
        collect_sorted_tuples(models.approx_neighbours(spark, warehouse))
    ).reshape(is_validation.sum(), 10, 4)
    distances = np.array(
        [
            np.linalg.norm(features[~is_validation] - point, axis=1)
            for point in features[is_validation]
        ]
    )
    neighbour_indices = np.searchsorted(ids[~is_validation], actual[:, :, 2])
    assert np.allclose(
        actual[:, :, 3], np.take_along_axis(distances, neighbour_indices, axis=1)
    )
    assert (np.diff(actual[:, :, 3]) >= 0).all() and (
        np.diff(np.sort(neighbour_indices)) > 0
    ).all()
    assert (actual[:, :, 3] <= np.sort(distances)[:, 9:10] + 1e-9).mean() > 0.95


def best_guaranteed_gain(values, residual, order, rank_error):
    """Return the best worst-case split gain when a threshold can shift by up to `rank_error` rows of the full training set."""
    in_node = ~np.isnan(residual[order])
    run_ends = np.flatnonzero(np.diff(values[order], append=np.inf))
    left_counts = in_node.cumsum()[run_ends]
    left_sums = np.nancumsum(residual[order] - np.nanmean(residual))[run_ends]
    gains = np.full(len(values) + 1, np.inf)
    gains[0], gains[run_ends + 1] = 0, left_sums**2 * in_node.sum() / np.maximum(
        left_counts * (in_node.sum() - left_counts), 1
    )
    return (
        pd.Series(gains)
        .rolling(2 * rank_error + 1, center=True, min_periods=1)
        .min()[run_ends + 1]
        .max()
    )


@pytest.mark.parametrize(
    "query", [models.predict_unrated_movies, models.sparse_credit_model]
)
def test_predictions_outperform_primary_genre_mean_baseline(spark, warehouse, query):
    sql = """SELECT wikidata_id, genre[1] AS genre, avg(audience_average) FILTER (NOT isnan(audience_average)) AS mean
             FROM movies LEFT JOIN ratings USING (rotten_tomatoes_id) GROUP BY ALL"""
    films_pdf = pd.DataFrame(run_sql(sql, warehouse)).merge(
        pd.DataFrame(collect_records(query(spark, warehouse))),
        how="outer",
        on="wikidata_id",
        validate="1:1",
    )
    is_validation = films_pdf.wikidata_id.map(
        lambda key: md5(key.encode()).hexdigest() < "4"
    )
    assert (
        films_pdf.role
        == np.select(
            [films_pdf["mean"].isna(), is_validation],
            ["unrated", "validation"],
            "train",
        )
    ).all()
    assert (
        np.allclose(films_pdf.actual, films_pdf["mean"], equal_nan=True)
        and np.isfinite(films_pdf.prediction).all()
    )
    train = films_pdf[films_pdf.role == "train"]
    validation = films_pdf[films_pdf.role == "validation"]
    baseline = validation.genre.map(train.groupby("genre").actual.mean()).fillna(
        train.actual.mean()
    )
    assert (
        r2(validation.actual, validation.prediction)
        > r2(validation.actual, baseline) + 0.05
    )
