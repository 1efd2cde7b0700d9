"""Recommend generation models from configured lists or by popularity among similar users."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.lookups import typed_literal
from holdfast.functions.text import normalise_text
from holdfast.operators import actions
from holdfast.operators.joins import lookup_join
from holdfast.operators.signup import first_row_per_user
from holdfast.schema import user_join_key
from holdfast.sources.scratch import materialize
from holdfast.sources.small import collect_small
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)

FALLBACK = "fallback"
PICKS_PER_GROUP = 3
FALLBACK_PICKS = 6


def most_used_models(generations: DataFrame, quiz_answers: DataFrame) -> DataFrame:
    """Return the top models by ``users`` overall, per goal and per role, with their ``pick_rank``.

    Users are deduplicated per model, so heavy users do not skew the ranking.
    """
    user_models = (
        generations.selectExpr(*user_join_key(), "generation_type AS model_id")
        .dropna()
        .distinct()
    )
    answers = first_row_per_user(quiz_answers, ["first_feature", "role"])
    goal_key = "'goal.' || nullif(first_feature, '')"
    role_key = "'role.' || nullif(role, '')"
    pick_keys = f"explode(array('{FALLBACK}', {goal_key}, {role_key}))"
    rank = "row_number() OVER (PARTITION BY pick_key ORDER BY count DESC, model_id)"
    return (
        user_models.join(
            answers.withColumn("role", normalise_text("role")).hint("merge"),
            user_join_key(),
            "left",
        )
        .selectExpr(f"{pick_keys} AS pick_key", "model_id")
        .filter("pick_key IS NOT NULL")
        .groupBy("pick_key", "model_id")
        .count()
        .selectExpr("pick_key", f"{rank} AS pick_rank", "model_id", "count AS users")
        .filter(f"pick_rank <= {FALLBACK_PICKS}")
        .filter(f"pick_rank <= {PICKS_PER_GROUP} OR pick_key = '{FALLBACK}'")
    )


def collect_model_picks(ranked_models: DataFrame) -> DataFrame:
    """Group ``most_used_models`` into ranked ``models`` arrays, like the ``model_picks`` setting."""
    models = F.expr(
        "sort_array(collect_list(struct(pick_rank, model_id))).model_id AS models"
    )
    return ranked_models.groupBy("pick_key").agg(models)


class Recommender:
    """Recommend models from configured lists, falling back to lists derived from usage.

    Attributes:
        models: All models that can be recommended. User profiles only need to track these.
    """

    def __init__(
        self, model_picks: Mapping[str, Sequence[str]] | None, tables: SourceTables
    ):
        self._given = model_picks
        if model_picks is not None:
            self.models = sorted(
                {model for models in model_picks.values() for model in models}
            )
            return
        log.warning(
            "no model_picks were given; recommending the models that are used most"
        )
        ranked_models = most_used_models(tables.generations, tables.quiz_answers)
        self._derived = materialize(collect_model_picks(ranked_models), "model-picks")
        models = self._derived.select(F.explode("models")).distinct()
        self.models = sorted(
            model for (model,) in collect_small(models, "the most used models")
        )

    def recommend(self, profiles: DataFrame) -> DataFrame:
        """Add ``model_1`` and ``model_2``: untried models from the goal, role or fallback list."""
        if self._given is not None:
            return actions.with_recommendations(profiles, self._given)
        # Answers are free text, so there may be too many derived lists to inline in the query plan.
        picks = self._derived
        fallback_row = picks.filter(F.col("pick_key") == FALLBACK).first()
        join_keys = {
            "_goal": F.expr("'goal.' || first_feature"),
            "_role": F.expr("'role.' || role"),
        }
        candidates = (
            profiles.withColumns(join_keys)
            .transform(lookup_join, picks.toDF("_goal", "_by_goal"), ["_goal"], "left")
            .transform(lookup_join, picks.toDF("_role", "_by_role"), ["_role"], "left")
        )
        fallback_models = typed_literal(
            fallback_row.models if fallback_row else [], "array<string>"
        )
        recommendations = actions.with_untried_models(
            candidates, F.col("_by_goal"), F.col("_by_role"), fallback_models
        )
        return recommendations.select(*profiles.columns, "model_1", "model_2")
