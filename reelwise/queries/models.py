"""Queries that predict the audience rating. Validation rows are never used for fitting or model selection."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs.studies import (
    export_rating_model,
    run_model_study,
    study_from_inputs,
)
from reelwise.ml import split
from reelwise.ml.boosting import BoostedTrees, BoostingSetting
from reelwise.ml.metrics import single_feature_lines
from reelwise.ml.neighbours import APPROXIMATE_REACH, NearestNeighbours
from reelwise.ml.scaling import PrincipalComponents, Standardizer
from reelwise.ml.tree import RegressionTree
from reelwise.plans import forecasts, models
from reelwise.queries.exports import export, export_input_folder
from reelwise.sources.files import write_csv
from reelwise.sources.scratch import materialize, new_scratch_path
from reelwise.sources.tables import read_table, read_tables, table_path


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row to the validation set or to a training fold."""
    return split.holdout_split(
        read_table(spark, folder, "movie_features").select("row_id"), "row_id"
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's target and its features standardized with the training mean and standard deviation."""
    scaled = _fit_and_predict_all(Standardizer(), _load_examples(spark, folder))
    return scaled.withColumnRenamed("label", "target")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project each row's scaled features onto the leading principal components."""
    pipeline = models.build_scaled_pipeline(PrincipalComponents(models.PCA_COMPONENTS))
    projected = _fit_and_predict_all(pipeline, _load_examples(spark, folder))
    return projected.selectExpr("row_id", "is_validation", "features AS scores")


def baseline_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a univariate linear regression baseline for each feature."""
    features = read_table(spark, folder, "movie_features")
    return single_feature_lines(
        models.build_rating_examples(features), models.get_feature_names(features)
    )


def knn_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with k-nearest neighbours regression (k=10)."""
    return models.predict_validation_set(
        models.build_candidate_models()["knn_model"], _load_examples(spark, folder)
    )


def approx_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each validation film's ten approximate nearest neighbours in the training set."""
    train, validation = split.split_train_validation(
        _fit_and_predict_all(Standardizer(), _load_examples(spark, folder))
    )
    index = NearestNeighbours(k=10, reach=APPROXIMATE_REACH).fit(train)
    return index.neighbours(validation).select(
        "row_id", "place", "neighbour_id", "distance"
    )


def svr_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with support vector regression."""
    return models.predict_validation_set(
        models.build_candidate_models()["svr_model"], _load_examples(spark, folder)
    )


def mlp_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with a small multilayer perceptron."""
    return models.predict_validation_set(
        models.build_candidate_models()["mlp_model"], _load_examples(spark, folder)
    )


def gbt_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with gradient-boosted trees using squared error loss."""
    return models.predict_validation_set(
        BoostedTrees(BoostingSetting("ls")), _load_examples(spark, folder)
    )


def absolute_gbt_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with gradient-boosted trees using absolute error loss."""
    return models.predict_validation_set(
        BoostedTrees(BoostingSetting("lad")), _load_examples(spark, folder)
    )


def huber_gbt_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with gradient-boosted trees using Huber loss, which is robust to outliers."""
    return models.predict_validation_set(
        BoostedTrees(BoostingSetting("huber")), _load_examples(spark, folder)
    )


def pca_boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with tuned gradient-boosted trees trained on principal components."""
    return models.predict_validation_set(
        models.build_pca_boosting_pipeline(), _load_examples(spark, folder)
    )


def tree_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's leaf and prediction from a fully grown regression tree to show how much it overfits."""
    predictions = _fit_and_predict_all(RegressionTree(), _load_examples(spark, folder))
    return predictions.selectExpr(
        "row_id", "is_validation", "label AS actual", "leaf", "prediction"
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five regression models by validation R-squared."""
    return models.compare_models(
        materialize(_load_examples(spark, folder)), models.build_candidate_models()
    )


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-validated R-squared for 48 gradient boosting hyperparameter combinations."""
    return models.grid_search(_load_examples(spark, folder))


def model_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the validation R-squared of the five regressors, the tuned trees and the PCA boosting pipeline."""
    features_path = export(spark, folder, "movie_features", write_csv)
    return run_model_study(
        spark, features_path, new_scratch_path(spark, "model-study")
    ).scores


def inputs_to_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature file from the four raw inputs, run the model study and return its scores."""
    return study_from_inputs(
        spark,
        export_input_folder(spark, folder),
        new_scratch_path(spark, "model-study"),
    ).scores


def export_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Export each split and leaf of the squared-loss boosted trees with its row count, value and gain."""
    nodes = export_rating_model(
        spark, table_path(folder, "movie_features"), new_scratch_path(spark, "trees")
    )
    return nodes.filter("tree > 0")


def predict_unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for every film, rated or not, using gradient-boosted trees on catalog features."""
    return forecasts.predict_with_boosted_trees(
        *read_tables(spark, folder, "movies", "ratings")
    )


def sparse_credit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for every film using one weight per genre, director and actor."""
    return forecasts.predict_from_credits(
        *read_tables(spark, folder, "movies", "ratings")
    )


def _load_examples(spark: SparkSession, folder: str) -> DataFrame:
    return models.build_rating_examples(read_table(spark, folder, "movie_features"))


def _fit_and_predict_all(estimator: Estimator, examples: DataFrame) -> DataFrame:
    train, _ = split.split_train_validation(examples)
    return estimator.fit(train).transform(examples)
