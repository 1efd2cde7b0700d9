"""Model training queries. Each uses the full training budget unless given a smaller one."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.boosting import BoostingParams
from holdfast.operators.scoring import CHURN_TYPE_THRESHOLD
from holdfast.plans import scoring, training, tuning
from holdfast.plans.tuning import (
    CHURN_PARAMS,
    FULL_BUDGET,
    TYPE_PARAMS,
    Budget,
    TrainingSet,
)
from holdfast.queries.warehouse import Warehouse
from holdfast.schema import CHURN_STAGE, TEST, TYPE_STAGE
from holdfast.sources.models import load_model
from holdfast.sources.scratch import materialize, new_scratch_folder


def _load_features_and_order(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[str]]:
    warehouse = Warehouse(spark, folder)
    return (
        training.build_train_features(warehouse.tables, warehouse.settings),
        warehouse.settings.feature_order,
    )


def _build_training_set(
    spark: SparkSession, folder: str, stage: str, budget: Budget
) -> TrainingSet:
    features, feature_order = _load_features_and_order(spark, folder)
    return TrainingSet.of(
        features, feature_order, [stage], max_fit_rows=budget.max_fit_rows
    )


def _fit_and_score(
    training_set: TrainingSet, stage: str, params: BoostingParams
) -> DataFrame:
    return training_set.fit(stage, params).with_score(training_set.part(stage))


def fit_churn_classifier(
    spark: SparkSession,
    folder: str,
    budget: Budget = FULL_BUDGET,
    params: BoostingParams = CHURN_PARAMS,
) -> DataFrame:
    """Fit the class-weighted churn classifier and score every labelled user."""
    training_set = _build_training_set(spark, folder, CHURN_STAGE, budget)
    return _fit_and_score(training_set, CHURN_STAGE, budget.limit(params)).selectExpr(
        "user_id", "label AS churned", "split", "weight", "score AS churn_prob"
    )


def fit_type_classifier(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Fit the involuntary vs. voluntary churn classifier and score every churned user."""
    training_set = _build_training_set(spark, folder, TYPE_STAGE, budget)
    return _fit_and_score(
        training_set, TYPE_STAGE, budget.limit(TYPE_PARAMS)
    ).selectExpr(
        "user_id",
        "label AS is_invol",
        "split",
        "weight",
        "score AS invol_prob",
        f"int(score > {CHURN_TYPE_THRESHOLD}D) AS predicted",
    )


def tune_churn_classifier(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Tune the churn model's hyperparameters for the best weighted F1 on the holdout set."""
    trials = tuning.search(
        _build_training_set(spark, folder, CHURN_STAGE, budget), budget
    )
    trials_df = tuning.trial_table(spark, trials)
    return trials_df if budget.max_split_gain else trials_df.drop("min_split_gain")


def boosting_loss_curve(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Return the churn model's training and holdout loss per iteration, to choose a tree count."""
    params = replace(CHURN_PARAMS, trees=budget.max_trees)
    return tuning.loss_curve(
        _build_training_set(spark, folder, CHURN_STAGE, budget), params
    )


def cross_validate_churn_classifier(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Return an out-of-fold churn score for every labelled user, with each fold's ROC-AUC."""
    features, feature_order = _load_features_and_order(spark, folder)
    params = budget.limit(CHURN_PARAMS)
    return tuning.cross_validate(
        features, feature_order, params, max_fit_rows=budget.max_fit_rows
    )


def train_and_evaluate(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Tune and fit the churn model, fit the type model, and evaluate each on its holdout set."""
    return training.train(*_load_features_and_order(spark, folder), budget).evaluate()


def predict_with_saved_models(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Fit and save both models without tuning, then reload them and classify the test cohort."""
    warehouse = Warehouse(spark, folder)
    model_folder = new_scratch_folder(spark, "model")
    training.train_and_save(
        warehouse.tables, warehouse.settings, model_folder, replace(budget, trials=0)
    )
    test_features = Warehouse(spark, folder, TEST).features()
    return scoring.predict(test_features, load_model(spark, model_folder)).select(
        "user_id",
        "churn_prob",
        "invol_prob",
        "churn_prior",
        "holdout_threshold",
        "threshold",
        "churn_type",
    )


def explain_fitted_model(
    spark: SparkSession, folder: str, budget: Budget = FULL_BUDGET
) -> DataFrame:
    """Fit a churn model and compute feature attributions for holdout and test users."""
    warehouse = Warehouse(spark, folder)
    return training.fit_and_explain(
        materialize(warehouse.features(), "features"),
        warehouse.settings.feature_order,
        budget.limit(CHURN_PARAMS),
        new_scratch_folder(spark, "explanations"),
        budget.max_fit_rows,
    )
