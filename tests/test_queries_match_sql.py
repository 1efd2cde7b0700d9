"""Tests that exact queries match their reference SQL implementations."""

import pytest

from holdfast.queries import (
    evaluation,
    explanations,
    features,
    monitoring,
    payments,
    retention,
    scoring,
    usage,
)
from tests.support import assert_same_rows, expected

EXACT_QUERIES = [
    usage.clean_usage,
    usage.usage_features,
    usage.activation_lag,
    usage.early_usage_features,
    usage.usage_trend_by_time,
    usage.model_friction,
    payments.purchase_features,
    payments.link_payments,
    payments.unlinked_payments,
    payments.payment_flags,
    payments.country_fail_rates,
    payments.payment_features,
    payments.failing_high_risk_users,
    payments.country_risk_from_train,
    features.first_quiz,
    features.quiz_features,
    features.subscription_features,
    features.scoring_population,
    features.feature_table,
    features.feature_vectors,
    features.feature_table_upsert,
    features.churn_labels,
    features.training_constants,
    monitoring.input_quality_report,
    monitoring.cohort_sizes,
    monitoring.cohort_feature_drift,
    monitoring.feature_signal,
    monitoring.churn_by_segment,
    scoring.score_users,
    scoring.decision_threshold,
    scoring.classify_churn,
    scoring.class_distribution,
    scoring.churn_status_export,
    scoring.status_preview,
    evaluation.classification_metrics,
    evaluation.two_stage_confusion,
    evaluation.ranking_metrics,
    evaluation.threshold_sweep,
    evaluation.risk_deciles,
    explanations.feature_attributions,
    explanations.attribution_summary,
    explanations.attribution_spread,
    explanations.top_reasons,
    explanations.reason_frequency,
    retention.user_profiles,
    retention.recommend_models,
    retention.reengagement_action,
    retention.loyalty_discount,
    retention.payment_recovery_action,
    retention.uplift_band,
    retention.retention_report,
    retention.outreach_queue,
    retention.campaign_summary,
    retention.recommendation_demand,
]


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(
    features.training_constants,
    scoring.decision_threshold,
    evaluation.classification_metrics,
    evaluation.ranking_metrics,
    monitoring.feature_signal,
    retention.outreach_queue,
)
def test_query_matches_sql_without_labelled_users(spark, unlabelled_folder, query):
    assert_same_rows(
        query(spark, unlabelled_folder), expected(query.__name__, unlabelled_folder)
    )
