"""Sign-up features: subscription plan, country and quiz answers.

A user may have multiple subscription or quiz rows. Deduplication keeps the entire *first row*, the
one with the lowest ``row_seq``; its nulls are never filled from later rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.lookups import encode_ordinal
from holdfast.functions.parsing import parse_timestamp
from holdfast.functions.text import normalise_text
from holdfast.functions.totals import flag_columns
from holdfast.schema import COHORT_SCOPE, QUIZ_FEATURES, Scope, user_join_key, user_key
from holdfast.sources.roles import QUIZ_ANSWERS
from holdfast.sources.settings import Tiers

# Maps each team-size answer to a head count; other answers default to 1.
TEAM_SIZES = {"small": 3, "growing": 10, "midsize": 30, "enterprise": 100}

# SQL predicate for each quiz flag. Matching is case- and whitespace-sensitive.
QUIZ_FLAGS = {
    "quiz_high_cost": "frustration IN ('high-cost', 'High cost of top models')",
    "quiz_hard_prompt": (
        "frustration IN ('hard-prompt', 'Hard to prompt', 'confusing', 'AI is confusing to me')"
    ),
    "quiz_inconsistent": "frustration IN ('inconsistent', 'Inconsistent results')",
    "quiz_limited": "frustration IN ('limited', 'Limited generations')",
    "is_beginner": "experience = 'beginner'",
    "is_expert": "experience IN ('advanced', 'expert')",
    "is_invited": "flow_type = 'invited'",
    "is_personal": "flow_type = 'personal'",
    "usage_limited": "usage_plan = 'limited'",
    "wants_video": "first_feature RLIKE '[Vv]ideo|[Cc]inema|[Cc]ommercial|[Vv]iral'",
    "is_filmmaker_role": "role RLIKE '[Ff]ilm|[Cc]inema|[Cc]reator|[Dd]irector'",
    "from_youtube": "source = 'youtube'",
    "from_twitter": "source = 'twitter'",
    "from_instagram": "source = 'instagram'",
}


def first_row_agg(columns: Sequence[str]) -> Column:
    """Aggregate ``columns`` from a group's row with the lowest ``row_seq`` into the struct ``first``."""
    return F.min_by(F.struct(*columns), "row_seq").alias("first")


def first_row_per_user(
    df: DataFrame, columns: Sequence[str], scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Deduplicate by user, keeping ``columns`` from each user's first row.

    Unlike a ranking window, the aggregate drops duplicates before the shuffle.
    """
    return (
        df.filter("user_id IS NOT NULL")
        .groupBy(*user_join_key(scope))
        .agg(first_row_agg(columns))
        .select(*user_key(scope), "first.*")
    )


def subscription_starts(subscriptions: DataFrame) -> DataFrame:
    """Return ``subscribed_at`` from each subscriber's first row, or null if it cannot be parsed."""
    parsed = subscriptions.withColumn(
        "subscribed_at", parse_timestamp("subscription_start_date")
    )
    return first_row_per_user(parsed, ["subscribed_at"])


def subscription_features(
    subscriptions: DataFrame, tiers: Tiers, scope: Scope = COHORT_SCOPE
) -> DataFrame:
    """Return each subscriber's ``plan_tier``, ``user_country_tier`` and ``subscribed_at``."""
    feature_cols = {
        "plan_tier": encode_ordinal(tiers.plans, "subscription_plan", default=1),
        "user_country_tier": encode_ordinal(tiers.countries, "country_code", default=0),
        "subscribed_at": parse_timestamp("subscription_start_date"),
    }
    return first_row_per_user(
        subscriptions.withColumns(feature_cols), list(feature_cols), scope
    )


def first_quiz(quiz_answers: DataFrame) -> DataFrame:
    """Return the raw answers from each user's first quiz."""
    return first_row_per_user(quiz_answers, ["row_seq", *QUIZ_ANSWERS])


def quiz_features(quiz_answers: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Encode each user's first quiz as 14 flags and a team size.

    Answers are encoded before deduplication, so free text is never shuffled.
    """
    team_size = encode_ordinal(TEAM_SIZES, "team_size", default=1).alias(
        "team_size_num"
    )
    encoded = quiz_answers.select(
        *user_key(scope), "row_seq", *flag_columns(QUIZ_FLAGS), team_size
    )
    return first_row_per_user(encoded, list(QUIZ_FEATURES), scope)


def with_profile(users: DataFrame, quiz_answers: DataFrame) -> DataFrame:
    """Add the profile columns used for recommendations. ``users`` must contain ``used_models``.

    ``role`` and ``experience`` are normalised; ``first_feature`` (the user's goal) is not. Missing
    values become empty strings or arrays, never null.
    """
    answers = first_row_per_user(quiz_answers, ["role", "experience", "first_feature"])
    return users.join(answers.hint("merge"), user_key(), "left").withColumns(
        {
            "role": normalise_text("role"),
            "experience": normalise_text("experience"),
            "first_feature": F.expr("coalesce(first_feature, '')"),
            "used_models": F.expr("coalesce(used_models, array())"),
        }
    )
