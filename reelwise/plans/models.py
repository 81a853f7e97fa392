"""Train, tune and compare candidate models that predict the audience rating from the feature table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.ml.boosting import BoostedTrees, BoostingSetting
from reelwise.ml.metrics import r2_score
from reelwise.ml.mlp import NeuralRegressor
from reelwise.ml.neighbours import NearestNeighbours
from reelwise.ml.scaling import PrincipalComponents, Standardizer
from reelwise.ml.selection import GridSearch, holdout_scores, setting_grid
from reelwise.ml.split import assemble_features, split_train_validation
from reelwise.ml.svr import SupportVectorRegressor
from reelwise.ml.tree import RegressionTree
from reelwise.operators.frames import create_local_df, repartition_if_small
from reelwise.session import run_concurrently

TARGET = "audience_average"
ID_COLUMNS = ("row_id", "wikidata_id")
PCA_COMPONENTS = 17

# The other audience scores come from the same votes as the target, so they would cause target leakage.
_NON_FEATURE_COLUMNS = (*ID_COLUMNS, TARGET, "audience_percent", "audience_ratings")

# The grid search space, and the hyperparameters used in the PCA pipeline.
PARAM_GRID = {
    "loss": ("ls", "lad", "huber"),
    "learning_rate": (0.1, 0.05),
    "max_depth": (4, 6),
    "min_leaf": (3, 10),
    "max_features": (1.0, 0.1),
}
TUNED_SETTING = BoostingSetting(
    loss="ls", learning_rate=0.1, max_depth=6, min_leaf=3, max_features=0.1
)

_GRID_REPORT_SCHEMA = """loss string, learning_rate double, max_depth int, min_leaf int, max_features double,
                  cv_r2 double, is_best boolean, holdout_r2 double"""


class StudyResult(NamedTuple):
    scores: DataFrame
    grid: DataFrame


def get_feature_names(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name not in _NON_FEATURE_COLUMNS]


def build_rating_examples(features: DataFrame) -> DataFrame:
    """Assemble the feature table into model input, split by film if `wikidata_id` is present, otherwise by row."""
    split_key = "wikidata_id" if "wikidata_id" in features.columns else None
    return assemble_features(
        repartition_if_small(features),
        "row_id",
        TARGET,
        get_feature_names(features),
        split_by=split_key,
    )


def build_scaled_pipeline(model: Estimator) -> Pipeline:
    return Pipeline(stages=[Standardizer(), model])


def build_candidate_models() -> dict[str, Estimator]:
    """Return the five candidate regressors, keyed by their names in reports. Tree models need no feature scaling."""
    return {
        "knn_model": build_scaled_pipeline(NearestNeighbours(k=10)),
        "svr_model": build_scaled_pipeline(SupportVectorRegressor(c=1.0, epsilon=0.2)),
        "boosted_model": BoostedTrees(),
        "Decision Tree": RegressionTree(),
        "mlp_model": build_scaled_pipeline(
            NeuralRegressor(hidden=(5, 2), penalty=1e-5)
        ),
    }


def build_pca_boosting_pipeline(scale_first: bool = False) -> Pipeline:
    """Build a pipeline that fits boosted trees on principal components.

    Unless `scale_first` is set, the leading components are dominated by the features with the
    largest scale: the date in seconds and the category codes.
    """
    stages = [
        PrincipalComponents(PCA_COMPONENTS),
        Standardizer(),
        BoostedTrees(TUNED_SETTING),
    ]
    return Pipeline(stages=[Standardizer(), *stages] if scale_first else stages)


def predict_validation_set(model: Estimator, examples: DataFrame) -> DataFrame:
    """Fit on the training set and return `actual` and `prediction` for each validation row."""
    train_df, validation_df = split_train_validation(examples)
    return (
        model.fit(train_df)
        .transform(validation_df)
        .selectExpr("row_id", "label AS actual", "prediction")
    )


def compare_models(examples: DataFrame, models: Mapping[str, Estimator]) -> DataFrame:
    """Return each model's validation `r2` with the training and validation row counts."""
    return _build_score_table(
        examples, holdout_scores(models, *split_train_validation(examples))
    )


def grid_search(examples: DataFrame) -> DataFrame:
    """Return the mean cross-validation R2 of each `PARAM_GRID` combination, and the holdout R2 of the best."""
    train_df, validation_df = split_train_validation(examples)
    tuned_model = GridSearch(setting_grid(**PARAM_GRID)).fit(train_df)
    holdout_r2 = {tuned_model.best: r2_score(tuned_model.transform(validation_df))}
    rows = (
        (
            *(getattr(setting, name) for name in PARAM_GRID),
            score,
            setting == tuned_model.best,
            holdout_r2.get(setting),
        )
        for setting, score in tuned_model.fold_scores.items()
    )
    return create_local_df(examples.sparkSession, rows, _GRID_REPORT_SCHEMA)


def run_model_study(examples: DataFrame) -> StudyResult:
    """Evaluate the five candidates, the tuned boosted trees and the PCA pipeline on the same split."""
    models = build_candidate_models() | {"pca_boosted": build_pca_boosting_pipeline()}
    scores, grid = run_concurrently(
        examples.sparkSession,
        [
            lambda: holdout_scores(models, *split_train_validation(examples)),
            lambda: grid_search(examples),
        ],
    )
    scores["tuned_boosted"] = grid.filter("is_best").collect()[0].holdout_r2
    return StudyResult(_build_score_table(examples, scores), grid)


def _build_score_table(
    examples: DataFrame, scores: Mapping[str, float | None]
) -> DataFrame:
    n_rows, n_valid = examples.agg(F.count("*"), F.count_if("is_validation")).collect()[
        0
    ]
    rows = [(name, n_rows - n_valid, n_valid, r2) for name, r2 in scores.items()]
    return create_local_df(
        examples.sparkSession,
        rows,
        "model string, n_train long, n_valid long, r2 double",
    )
