"""Monthly retention campaign that offers each user a discount at most once."""

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.parsing import utc_month
from holdfast.operators.actions import with_discount
from holdfast.operators.features import feature_table
from holdfast.plans.scoring import predict
from holdfast.schema import INVOLUNTARY, TEST
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.models import ChurnModel
from holdfast.sources.settings import Tiers
from holdfast.sources.small import collect_small, create_small_table
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "run_month date, user_id string, churn_prob double, churn_type string,"
    " previous_type string, discount_pct int, offered_month date"
)
_OFFERS_SCHEMA = "user_id string, offered_month date, discount_pct int"


def list_load_months(tables: SourceTables) -> list[date]:
    """Return the sorted start dates of the UTC months in which test cohort events were loaded."""
    months = tables.cohort(TEST).load_times().select(utc_month("loaded_at")).distinct()
    return sorted(
        month for (month,) in collect_small(months, "the list of load months")
    )


class OfferLedger:
    """Stores each test user's churn risk per run, and at most one discount offer per user.

    Each run commits its history first and derives its offers from it. If a run fails between the
    two commits, the next run backfills the missing offers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._history = BatchTable(spark, f"{folder}/history")
        self._offers = BatchTable(spark, f"{folder}/offers")

    def history(self) -> DataFrame:
        """Return one row per ``run_month`` and user. ``discount_pct`` is set only in the offer month."""
        return self._read(self._history, _HISTORY_SCHEMA)

    def offers(self) -> DataFrame:
        """Return ``user_id``, ``offered_month`` and ``discount_pct`` for all offers to date."""
        return self._read(self._offers, _OFFERS_SCHEMA)

    def run_month(
        self, month: date, tables: SourceTables, model: ChurnModel, tiers: Tiers
    ) -> bool:
        """Run the campaign as of month end. Return False if the month already ran, otherwise True.

        Events loaded and subscribers who start in later months are excluded. A user is offered the
        discount in the first run that predicts involuntary churn (failed payments) for them.
        """
        run_id = 100 * month.year + month.month
        previous_runs = self._history.batches()
        if previous_runs:
            self._record_offers(previous_runs[-1])
        if run_id in previous_runs:
            return False
        if run_id < max(previous_runs, default=run_id):
            raise ValueError(f"month {run_id} cannot follow month {previous_runs[-1]}")

        cutoff = datetime(
            month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc
        )
        snapshot = tables.cohort(TEST).where_events(F.col("loaded_at") < cutoff)
        users = feature_table(snapshot, tiers, keep=["subscribed_at"])
        users = users.filter(
            F.isnull("subscribed_at") | (F.col("subscribed_at") < cutoff)
        )
        users = with_discount(predict(users, model), model.calibration.purchase_ceiling)

        last_run = (
            self._history.added_by(previous_runs[-1])
            if previous_runs
            else self.history()
        )
        previous_types = last_run.selectExpr("user_id", "churn_type AS previous_type")
        existing_offers = self.offers().select("user_id", "offered_month")
        is_eligible = f"churn_type = '{INVOLUNTARY}' AND offered_month IS NULL"
        history_rows = (
            users.withColumn("run_month", F.lit(month.replace(day=1)))
            .join(previous_types.hint("merge"), "user_id", "left")
            .join(existing_offers.hint("merge"), "user_id", "left")
            .selectExpr(
                "run_month",
                "user_id",
                "churn_prob",
                "churn_type",
                "previous_type",
                f"if({is_eligible}, discount_pct, NULL) AS discount_pct",
                f"if({is_eligible}, run_month, offered_month) AS offered_month",
            )
        )
        self._history.append(run_id, history_rows)
        self._record_offers(run_id)
        log.info("ran the campaign for month %d", run_id)
        return True

    def _read(self, table: BatchTable, schema: str) -> DataFrame:
        return (
            table.read()
            if table.batches()
            else create_small_table(self._spark, [], schema)
        )

    def _record_offers(self, run_id: int) -> None:
        new_offers = self._history.added_by(run_id).filter("offered_month = run_month")
        self._offers.append(
            run_id, new_offers.select("user_id", "offered_month", "discount_pct")
        )
