"""Jobs that score users with pretrained ensembles or a saved model and publish the results."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.trees import Ensemble
from holdfast.operators import explain, report, scoring
from holdfast.operators.features import feature_table, build_feature_table_with_profiles
from holdfast.operators.picks import Recommender
from holdfast.operators.population import labelled
from holdfast.schema import CHURN_STAGE, NOT_CHURNED, TEST, TRAIN, user_key
from holdfast.session import run_concurrently
from holdfast.sources.models import Calibration, ChurnModel
from holdfast.sources.outputs import Outputs
from holdfast.sources.scratch import materialize
from holdfast.sources.settings import Settings
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)

REPORT_OUTPUT = "predictions"
STATUS_OUTPUT = "churn_status"


@dataclass(frozen=True)
class ScoredUsers:
    """Materialized scores for both cohorts, from ensembles that were trained on neither.

    All labelled users can therefore serve as the holdout for computing the churn threshold.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        features: DataFrame,
        ensembles: Mapping[str, Ensemble],
        keep: Sequence[str] | None = None,
    ) -> "ScoredUsers":
        """Score a feature table and materialize the result.

        Only test users need explanations and retention actions, so the ``keep`` columns (all by
        default) are set to null for other users.
        """
        common_cols = (
            *user_key(),
            "churn_status",
            "total_purchases",
            "churn_prob",
            "invol_prob",
        )
        test_only_exprs = (
            f"if(cohort = '{TEST}', {column}, NULL) AS {column}"
            for column in (features.columns if keep is None else keep)
            if column not in common_cols
        )
        scored = scoring.score_users(features, ensembles).selectExpr(
            *common_cols, *test_only_exprs
        )
        return cls(materialize(scored, "scores"))

    @property
    def holdout(self) -> DataFrame:
        """The labelled users, including their label columns."""
        return labelled(self.rows)

    @property
    def test(self) -> DataFrame:
        """The users in the test cohort."""
        return self.rows.filter(f"cohort = '{TEST}'")

    @cached_property
    def constants(self) -> Row:
        """The train cohort's user counts, ``churn_prior`` and ``purchase_ceiling``."""
        return scoring.training_constants(self.rows).first()

    @cached_property
    def holdout_threshold(self) -> float | None:
        """The threshold that flags a ``churn_prior`` fraction of the labelled users."""
        return scoring.holdout_threshold(self.holdout, self.constants.churn_prior)

    @cached_property
    def cohort_threshold(self) -> float | None:
        """The threshold that flags a ``churn_prior`` fraction of the test users."""
        return scoring.cohort_threshold(self.test, self.constants.churn_prior)

    @cached_property
    def threshold(self) -> float | None:
        """The effective threshold: the stricter of the holdout and cohort thresholds."""
        if self.constants.churn_prior is None:
            return None
        tasks = [lambda: self.holdout_threshold, lambda: self.cohort_threshold]
        return scoring.strictest_threshold(
            *run_concurrently(self.rows.sparkSession, tasks)
        )

    @property
    def calibration(self) -> Calibration:
        """The train cohort statistics needed to score with the same ensembles in a later run."""
        prior = self.constants.churn_prior
        ceiling = self.constants.purchase_ceiling
        return Calibration(prior, ceiling, self.holdout_threshold)

    @property
    def classified(self) -> DataFrame:
        """The test users with their predicted ``churn_type``."""
        return scoring.classify(self.test, self.threshold)


def build_calibrated_model(
    tables: SourceTables, ensembles: Mapping[str, Ensemble], settings: Settings
) -> ChurnModel:
    """Build a persistable model from pretrained ensembles, calibrated on the train cohort."""
    scored = ScoredUsers.of(
        feature_table(tables.cohort(TRAIN), settings.tiers), ensembles, keep=()
    )
    return ChurnModel(ensembles, settings.feature_order, scored.calibration)


def build_user_recommendations(tables: SourceTables, settings: Settings) -> DataFrame:
    """Build the feature table with each test user's profile and recommendations."""
    recommender = Recommender(settings.model_picks, tables)
    return recommender.recommend(
        build_feature_table_with_profiles(tables, settings.tiers, recommender.models)
    )


def select_classification_columns(classified: DataFrame) -> DataFrame:
    """Select each user's probabilities and churn type; ``invol_prob`` is null for non-churners."""
    invol_prob_expr = (
        f"if(churn_type = '{NOT_CHURNED}', NULL, invol_prob) AS invol_prob"
    )
    return classified.selectExpr("user_id", "churn_prob", invol_prob_expr, "churn_type")


def with_reasons(
    users: DataFrame, churn_ensemble: Ensemble, settings: Settings
) -> DataFrame:
    """Add human-readable churn ``reasons`` based on each user's feature contributions."""
    explained = explain.with_contributions(
        users, churn_ensemble, settings.feature_order
    )
    return explain.with_reasons(explained, settings.catalog)


def predict(features: DataFrame, model: ChurnModel) -> DataFrame:
    """Score and classify users with a trained model; no training data is required.

    Adds the probabilities, ``churn_type``, ``churn_prior``, ``holdout_threshold`` and the
    effective ``threshold``.
    """
    scored = materialize(scoring.score_users(features, model.ensembles), "scores")
    prior = model.calibration.churn_prior
    holdout_threshold = model.calibration.holdout_threshold
    cohort_threshold = scoring.cohort_threshold(scored, prior)
    threshold = scoring.strictest_threshold(holdout_threshold, cohort_threshold)
    log.info(
        "thresholds: holdout %s, cohort %s, in force %s",
        holdout_threshold,
        cohort_threshold,
        threshold,
    )
    constants = {
        "churn_prior": prior,
        "holdout_threshold": holdout_threshold,
        "threshold": threshold,
    }
    return scoring.classify(scored, threshold).withColumns(
        {name: F.lit(value).cast("double") for name, value in constants.items()}
    )


def publish_status(classified: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the two-column status CSV, log its counts and a preview, and return its rows."""
    status_df = outputs.csv(STATUS_OUTPUT, report.status_rows(classified))
    count_rows, preview = run_concurrently(
        status_df.sparkSession,
        [
            status_df.groupBy("churn_status").count().collect,
            report.preview(status_df).collect,
        ],
    )
    counts = dict(sorted(count_rows, key=lambda row: (-row["count"], row.churn_status)))
    log.info(
        "wrote %d rows to %s: %s",
        sum(counts.values()),
        outputs.path(STATUS_OUTPUT),
        counts,
    )
    log.info("lowest user ids: %s", dict(preview))
    return status_df


def publish_report(
    classified: DataFrame,
    churn_ensemble: Ensemble,
    settings: Settings,
    purchase_ceiling: int,
    outputs: Outputs,
) -> DataFrame:
    """Write the nine-column report CSV from classified ``build_user_recommendations`` output."""
    explained = with_reasons(classified, churn_ensemble, settings)
    return outputs.csv(
        REPORT_OUTPUT, report.retention_report(explained, settings, purchase_ceiling)
    )


def export_status(
    tables: SourceTables,
    ensembles: Mapping[str, Ensemble],
    settings: Settings,
    output_folder: str,
) -> DataFrame:
    """Score users from the source tables with stored ensembles and write the status file."""
    scored = ScoredUsers.of(feature_table(tables, settings.tiers), ensembles, keep=())
    return publish_status(scored.classified, Outputs(output_folder))


def export_report(
    tables: SourceTables,
    ensembles: Mapping[str, Ensemble],
    settings: Settings,
    output_folder: str,
) -> DataFrame:
    """Score users from the source tables with stored ensembles and write the retention report."""
    scored = ScoredUsers.of(build_user_recommendations(tables, settings), ensembles)
    return publish_report(
        scored.classified,
        ensembles[CHURN_STAGE],
        settings,
        scored.constants.purchase_ceiling,
        Outputs(output_folder),
    )


def export_predictions(
    users: DataFrame, model: ChurnModel, settings: Settings, output_folder: str
) -> DataFrame:
    """Score ``build_user_recommendations`` output and write the report and the status file."""
    outputs = Outputs(output_folder)
    classified = predict(users, model)
    ceiling = model.calibration.purchase_ceiling
    churn_ensemble = model.ensembles[CHURN_STAGE]
    write_tasks = [
        lambda: publish_report(classified, churn_ensemble, settings, ceiling, outputs),
        lambda: publish_status(classified, outputs),
    ]
    return run_concurrently(users.sparkSession, write_tasks)[0]
