"""A scoring run that checkpoints each stage so it can resume after an interruption."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.totals import named_columns
from holdfast.functions.trees import Ensemble
from holdfast.operators import explain, features, report
from holdfast.operators.picks import Recommender
from holdfast.operators.scoring import training_constants
from holdfast.plans.scoring import (
    ScoredUsers,
    select_classification_columns,
    with_reasons,
)
from holdfast.schema import CHURN_STAGE, NOT_CHURNED, TEST, user_key
from holdfast.sources.files import HadoopFiles
from holdfast.sources.settings import Settings
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)

RUN_STAGES = ("features", "classes", "reasons", "report")


class ResumableRun:
    """Manages the stage checkpoints of a scoring run over a fixed set of inputs.

    Each stage attempt writes to its own folder. Once the output is complete, a commit marker
    pointing to that folder is created atomically. Readers follow only these markers, so partial
    output is never read and the report is published atomically.
    """

    def __init__(self, spark: SparkSession, work_folder: str):
        self._spark = spark
        self._files = HadoopFiles(spark)
        self._folder = work_folder

    def attempt_folder(self, stage: str, run_id: int) -> str:
        """Return the output folder for a stage in the given run."""
        return f"{self._folder}/{stage}/run-{run_id}"

    def _record_path(self, stage: str) -> str:
        return f"{self._folder}/completed/{stage}.json"

    def is_complete(self, stage: str) -> bool:
        """Return whether a stage's output has been committed."""
        return self._files.exists(self._record_path(stage))

    def _record(self, stage: str) -> dict[str, Any]:
        if not self.is_complete(stage):
            raise LookupError(f"stage {stage} of {self._folder} is not complete")
        return self._files.read_json(self._record_path(stage))

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        commit_marker = self._record(stage)
        reader = self._spark.read.schema(StructType.fromJson(commit_marker["schema"]))
        return reader.parquet(self.attempt_folder(stage, commit_marker["run"]))

    def run(
        self,
        tables: SourceTables,
        ensembles: Mapping[str, Ensemble],
        settings: Settings,
        through: str = RUN_STAGES[-1],
    ) -> list[str]:
        """Run the pending stages up to and including ``through``, and return their names."""
        requested = RUN_STAGES[: RUN_STAGES.index(through) + 1]
        pending = [stage for stage in requested if not self.is_complete(stage)]
        if not pending:
            return []
        run_id = len(self._files.entries(f"{self._folder}/runs")) + 1
        self._files.create_json(
            f"{self._folder}/runs/{run_id}.json", {"pending": pending}
        )

        builders: dict[str, Callable[[], DataFrame]] = {
            "features": lambda: features.feature_table(tables, settings.tiers),
            "classes": lambda: self._classes(ensembles),
            "reasons": lambda: self._reasons(ensembles[CHURN_STAGE], settings),
            "report": lambda: self._report(tables, settings),
        }
        for stage in pending:
            df = builders[stage]()
            df.write.parquet(self.attempt_folder(stage, run_id))
            commit_marker = {"run": run_id, "schema": df.schema.jsonValue()}
            self._files.create_json(self._record_path(stage), commit_marker)
            log.info("run %d completed stage %s", run_id, stage)
        return pending

    def _test_features(self) -> DataFrame:
        return self.read("features").filter(f"cohort = '{TEST}'")

    def _classes(self, ensembles: Mapping[str, Ensemble]) -> DataFrame:
        return select_classification_columns(
            ScoredUsers.of(self.read("features"), ensembles, keep=()).classified
        )

    def _reasons(self, churn_ensemble: Ensemble, settings: Settings) -> DataFrame:
        return explain.reason_rows(
            with_reasons(self._test_features(), churn_ensemble, settings)
        )

    def _report(self, tables: SourceTables, settings: Settings) -> DataFrame:
        users = self._test_features()
        test_tables = tables.cohort(TEST)
        recommender = Recommender(settings.model_picks, tables)
        profiles = features.profiles(
            users.select(*user_key()),
            test_tables.generations,
            test_tables.quiz_answers,
            recommender.models,
        ).select("user_id", *features.PROFILE_COLUMNS)
        enriched_users = (
            users.join(self.read("classes").hint("merge"), "user_id")
            .join(profiles.hint("merge"), "user_id")
            .transform(recommender.recommend)
            .transform(explain.attach_reason_rows, self.read("reasons"))
        )
        purchase_ceiling = (
            training_constants(self.read("features")).first().purchase_ceiling
        )
        return report.retention_report(enriched_users, settings, purchase_ceiling)

    def _stage_summary(self, stage: str) -> DataFrame:
        df = self.read(stage)
        has_churn_type = "churn_type" in df.columns
        agg_exprs = {
            "stage": f"'{stage}'",
            "finished_in_run": f"int({self._record(stage)['run']})",
            "row_count": "count(*)",
            "user_ids": "count(DISTINCT user_id)",
            "flagged_users": (
                f"count_if(churn_type != '{NOT_CHURNED}')"
                if has_churn_type
                else "bigint(NULL)"
            ),
        }
        return df.agg(*named_columns(agg_exprs))

    def summary(self) -> DataFrame:
        """Return the run ID, row count and user counts of each stage. All stages must be complete."""
        return reduce(DataFrame.union, map(self._stage_summary, RUN_STAGES))
