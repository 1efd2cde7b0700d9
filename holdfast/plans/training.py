"""Jobs that train both stages, evaluate them on their holdouts and explain the churn model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.totals import named_columns
from holdfast.functions.trees import Ensemble
from holdfast.operators import explain, metrics, scoring
from holdfast.operators.boosting import Booster, BoostingParams
from holdfast.operators.features import feature_table
from holdfast.plans import tuning
from holdfast.plans.tuning import FULL_BUDGET, Budget, TrainingSet
from holdfast.schema import CHURN_STAGE, STAGES, TEST, TRAIN, TYPE_STAGE, user_key
from holdfast.session import run_concurrently
from holdfast.sources.models import Calibration, ChurnModel, save_model, tree_nodes
from holdfast.sources.outputs import Outputs
from holdfast.sources.scratch import materialize
from holdfast.sources.settings import Settings
from holdfast.sources.small import materialize_small
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)

_SPLIT_COUNT_EXPRS = {
    "fit_rows": "count_if(split = 'fit')",
    "holdout_rows": "count_if(split = 'holdout')",
    "holdout_positives": "count_if(split = 'holdout' AND label = 1)",
    "positive_weight": (
        "count_if(split = 'fit' AND label = 0) / greatest(count_if(split = 'fit' AND label = 1), 1)"
    ),
}


@dataclass(frozen=True)
class TrainingResult:
    """Both fitted stages, their scored holdouts and the calibration constants for scoring."""

    training: TrainingSet
    boosters: Mapping[str, Booster]
    holdouts: DataFrame
    calibration: Calibration

    def model(self) -> ChurnModel:
        """Export the boosters as a ``ChurnModel`` for saving, scoring and explanation."""
        spark = self.training.spark
        feature_order = self.training.order
        export_tasks = (
            partial(self.boosters[stage].ensemble, spark) for stage in STAGES
        )
        ensembles = dict(
            zip(STAGES, run_concurrently(spark, export_tasks), strict=True)
        )
        return ChurnModel(ensembles, feature_order, self.calibration)

    def evaluate(self) -> DataFrame:
        """Return each stage's split sizes, threshold and holdout metrics; log per-class metrics.

        The churn holdout is also used to select the hyperparameters and the threshold, so its
        metrics are optimistically biased.
        """
        is_churn_stage = F.col("stage") == CHURN_STAGE
        churn_threshold = F.lit(self.calibration.holdout_threshold).cast("double")
        predicted = F.when(is_churn_stage, F.col("score") >= churn_threshold).otherwise(
            F.col("score") > scoring.CHURN_TYPE_THRESHOLD
        )
        confusion_counts = metrics.stage_confusion_counts(
            self.holdouts.withColumn("predicted", predicted)
        )
        split_counts = self.training.examples.groupBy("stage").agg(
            *named_columns(_SPLIT_COUNT_EXPRS)
        )
        evaluation = materialize_small(
            confusion_counts.join(split_counts, "stage", "left")
            .join(metrics.ranking_metrics(self.holdouts), "stage", "left")
            .fillna(0, list(_SPLIT_COUNT_EXPRS))
            .select(
                "stage",
                *_SPLIT_COUNT_EXPRS,
                F.when(is_churn_stage, churn_threshold)
                .otherwise(scoring.CHURN_TYPE_THRESHOLD)
                .alias("threshold"),
                *metrics.OUTCOMES.counts,
                *named_columns(metrics.SUMMARY_METRICS),
                "roc_auc",
                "average_precision",
            )
        )
        for row in (
            *evaluation.collect(),
            *metrics.classification_report_rows(evaluation).collect(),
        ):
            log.info("holdout: %s", row.asDict())
        return evaluation


def build_train_features(tables: SourceTables, settings: Settings) -> DataFrame:
    """Build the train cohort's feature table, materialized because training reads it repeatedly."""
    return materialize(feature_table(tables.cohort(TRAIN), settings.tiers), "features")


def train(
    features: DataFrame, feature_order: Sequence[str], budget: Budget = FULL_BUDGET
) -> TrainingResult:
    """Tune and refit the churn model, and concurrently fit the type model on churned users."""
    training_set = TrainingSet.of(
        features, feature_order, max_fit_rows=budget.max_fit_rows
    )
    log.info("train cohort: %s", training_set.constants.asDict())

    def fit_churn() -> Booster:
        params = budget.limit(tuning.CHURN_PARAMS)
        if budget.trials:
            params = tuning.best_trial(tuning.search(training_set, budget)).params
        return training_set.fit(CHURN_STAGE, params)

    fit_type = partial(training_set.fit, TYPE_STAGE, budget.limit(tuning.TYPE_PARAMS))
    boosters = dict(
        zip(
            STAGES,
            run_concurrently(training_set.spark, [fit_churn, fit_type]),
            strict=True,
        )
    )

    churn_holdout, type_holdout = (
        booster.with_score(training_set.part(stage, "holdout")).select(
            "stage", "label", "score"
        )
        for stage, booster in boosters.items()
    )
    holdouts = materialize(churn_holdout.union(type_holdout), "holdouts")
    churn_scores = holdouts.filter(f"stage = '{CHURN_STAGE}'").selectExpr(
        "score AS churn_prob"
    )
    prior = training_set.constants.churn_prior
    calibration = Calibration(
        churn_prior=prior,
        purchase_ceiling=training_set.constants.purchase_ceiling,
        holdout_threshold=scoring.holdout_threshold(churn_scores, prior),
    )
    return TrainingResult(training_set, boosters, holdouts, calibration)


def train_and_save(
    tables: SourceTables,
    settings: Settings,
    model_folder: str,
    budget: Budget = FULL_BUDGET,
) -> TrainingResult:
    """Train a model from the source tables and save it for later scoring runs."""
    result = train(
        build_train_features(tables, settings), settings.feature_order, budget
    )
    save_model(settings.spark, result.model(), model_folder)
    return result


def get_holdout_features(training_set: TrainingSet) -> DataFrame:
    """Return the user key and feature columns of the churn stage's holdout."""
    holdout = training_set.part(CHURN_STAGE, "holdout")
    return holdout.selectExpr(f"'{TRAIN}' AS cohort", "user_id", *training_set.order)


def fit_and_explain(
    features: DataFrame,
    feature_order: Sequence[str],
    params: BoostingParams,
    output_folder: str,
    max_fit_rows: int = FULL_BUDGET.max_fit_rows,
) -> DataFrame:
    """Fit the churn model and compute feature attributions for every holdout and test user.

    Writes the per-user rows to ``attributions``, the trees to ``tree_nodes.parquet`` and the
    holdout's feature importance ranking to ``attribution_summary``.
    """
    spark = features.sparkSession
    outputs = Outputs(output_folder)
    training_set = TrainingSet.of(
        features, feature_order, [CHURN_STAGE], max_fit_rows=max_fit_rows
    )
    churn_ensemble = training_set.fit(CHURN_STAGE, params).ensemble(spark)
    ensembles = {CHURN_STAGE: churn_ensemble, TYPE_STAGE: Ensemble([])}

    test_users = features.filter(f"cohort = '{TEST}'").selectExpr(
        *user_key(), *feature_order
    )
    scored = scoring.score_users(
        get_holdout_features(training_set).unionByName(test_users), ensembles
    )
    explained = explain.with_contributions(
        scored, churn_ensemble, feature_order
    ).selectExpr(
        *user_key(), "churn_prob", "base_value", "contributions", *feature_order
    )
    attributions = outputs.parquet("attributions", explained)
    summary = explain.attribution_summary(
        attributions.filter(f"cohort = '{TRAIN}'"), feature_order
    )
    write_tasks = [
        lambda: outputs.parquet("attribution_summary", summary),
        lambda: outputs.parquet(
            "tree_nodes.parquet", tree_nodes(spark, ensembles).coalesce(1)
        ),
    ]
    run_concurrently(spark, write_tasks)
    return attributions.drop(*feature_order)
