"""Determine cohort membership and derive training labels from churn status.

Train users come from the roster. Test users also come from the roster if it contains any;
otherwise they are inferred from usage and subscriptions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.totals import named_columns
from holdfast.operators.joins import lookup_join
from holdfast.operators.signup import first_row_per_user
from holdfast.schema import (
    COHORT_SCOPE,
    INVOLUNTARY,
    NOT_CHURNED,
    TEST,
    TRAIN,
    VOLUNTARY,
    Scope,
    user_key,
)

# An unrecognised status produces null labels, which excludes the user from training.
_LABELS = {
    "churned": (
        f"CASE WHEN churn_status = '{NOT_CHURNED}' THEN 0"
        f" WHEN churn_status IN ('{VOLUNTARY}', '{INVOLUNTARY}') THEN 1 END"
    ),
    "is_invol": (
        f"CASE WHEN churn_status = '{INVOLUNTARY}' THEN 1"
        f" WHEN churn_status IN ('{NOT_CHURNED}', '{VOLUNTARY}') THEN 0 END"
    ),
}


def _select_test_ids(df: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    return df.filter(f"cohort = '{TEST}' AND user_id IS NOT NULL").selectExpr(
        *user_key(scope)
    )


def has_test_list(roster: DataFrame) -> bool:
    """Return whether the roster contains any test users."""
    return not _select_test_ids(roster).isEmpty()


def _infer_test_users(
    roster: DataFrame, generations: DataFrame, subscriptions: DataFrame, scope: Scope
) -> DataFrame | None:
    """Infer test users for scopes that have none in the roster.

    Returns None early at cohort scope if the roster already contains test users.
    """
    if scope == COHORT_SCOPE and has_test_list(roster):
        return None
    listed_scopes = _select_test_ids(roster, scope).select(*scope).distinct()
    observed_ids = (
        _select_test_ids(generations, scope)
        .union(_select_test_ids(subscriptions, scope))
        .distinct()
    )
    return lookup_join(observed_ids, listed_scopes, scope, "left_anti")


def population(
    roster: DataFrame,
    generations: DataFrame,
    subscriptions: DataFrame,
    scope: Scope = COHORT_SCOPE,
) -> DataFrame:
    """One row per train or test user, with the train user's first ``churn_status``."""
    users = roster.selectExpr(
        *user_key(scope),
        "row_seq",
        f"if(cohort = '{TRAIN}', churn_status, NULL) AS churn_status",
    )
    inferred_users = _infer_test_users(roster, generations, subscriptions, scope)
    if inferred_users is not None:
        users = users.unionByName(inferred_users, allowMissingColumns=True)
    return first_row_per_user(users, ["churn_status"], scope)


def scoring_candidates(
    roster: DataFrame, generations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return every candidate test user with ``listed``, ``inferred`` and ``scored`` flags."""
    listed_ids = _select_test_ids(roster)
    observed_ids = _select_test_ids(generations).union(_select_test_ids(subscriptions))
    eligibility_column = "listed" if has_test_list(roster) else "inferred"
    return (
        listed_ids.selectExpr("user_id", "true AS on_list")
        .union(observed_ids.selectExpr("user_id", "false AS on_list"))
        .groupBy("user_id")
        .agg(*named_columns({"listed": "any(on_list)", "inferred": "any(NOT on_list)"}))
        .selectExpr("*", f"{eligibility_column} AS scored")
    )


def with_labels(users: DataFrame) -> DataFrame:
    """Add the labels ``churned`` and ``is_invol`` to rows that have a ``churn_status``."""
    return users.select("*", *named_columns(_LABELS))


def labelled(users: DataFrame) -> DataFrame:
    """Add labels and keep only the labelled users, for training and evaluation."""
    return with_labels(users).filter("churned IS NOT NULL")


def train_users(roster: DataFrame) -> DataFrame:
    """One row per train user of the list, with their first ``churn_status``."""
    return first_row_per_user(roster.filter(f"cohort = '{TRAIN}'"), ["churn_status"])


def observed_classes(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each user's ``cohort`` and ``churn_class``: a valid status or ``unlabelled``."""
    churn_class = "if(churned IS NULL, 'unlabelled', churn_status) AS churn_class"
    return with_labels(users).selectExpr("cohort", churn_class, *keep)
