"""Streaming jobs that link payment attempts to users and compute billing country risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import links, payments
from holdfast.operators.joins import KeyFilter
from holdfast.session import run_concurrently
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.roles import ATTEMPTS, PURCHASES
from holdfast.sources.scratch import materialize
from holdfast.streaming.job import StreamJob


class CountryRiskStream(StreamJob):
    """Publishes every country's failure rate and the high-risk list after each batch.

    Attempts from any country change the mean that all countries are compared with, so each batch
    merges its counts into the previous totals and recomputes risk for all countries. The table has
    one row per cohort and country.
    """

    inputs = (ATTEMPTS,)

    def __init__(self, spark: SparkSession, folder: str, purchases: DataFrame):
        super().__init__(spark, folder)
        self._shared = materialize(
            links.shared_transactions(links.buyers_of(purchases)), "shared"
        )

    def changes(self, attempts: DataFrame) -> DataFrame:
        columns = (*links.transaction_key(), "country", "attempts", "fail_count")
        return payments.attempts_to_charges(attempts).select(*columns)

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        totals = payments.country_totals(batch_df, self._shared)
        previous_totals = self.table.read_before(batch_id)
        if previous_totals is not None:
            totals = (
                totals.union(previous_totals.select(*totals.columns))
                .groupBy("cohort", "country")
                .agg(*payments.COUNTRY_TOTALS.merged())
            )
        self.table.replace(batch_id, payments.with_country_failure_rates(totals))


class PaymentLinkStream(StreamJob):
    """Links payment attempts to users from separate streams of attempts and purchases.

    Either side may arrive first with unbounded delay, but Spark's stream-stream outer join requires
    a time bound. The job therefore stores both sides in append-only tables. Each batch joins its
    new unlinked attempts (those without a user) to all known buyers, and earlier ones to its new
    buyers. It scans each table once and shuffles only the rows for its own transactions. An attempt
    without a buyer is stored as ``none``, and that row is filtered out on read once its transaction
    is in ``linked_late``.
    """

    inputs = (ATTEMPTS, PURCHASES)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ownerless = BatchTable(spark, f"{folder}/ownerless")
        self._buyers = BatchTable(spark, f"{folder}/buyers")
        self._linked_late = BatchTable(spark, f"{folder}/linked_late")

    def changes(self, attempts: DataFrame, purchases: DataFrame) -> DataFrame:
        """Union both streams. Purchase rows are identified by a null ``link``."""
        buyers = purchases.select(*links.transaction_key(), "user_id")
        return links.with_initial_link(attempts).unionByName(
            buyers, allowMissingColumns=True
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        join_key = links.transaction_key()
        unlinked = batch_df.filter(f"link IS NOT NULL AND {links.LINKABLE}")
        buyers = links.buyers_of(batch_df.filter("link IS NULL"))
        previous_unlinked = unlinked.limit(0)
        previous_buyers = buyers.limit(0)
        history = [
            table.read_before(batch_id) for table in (self._ownerless, self._buyers)
        ]
        if history[0] is not None:
            key_filter = KeyFilter(
                unlinked.select(*join_key).union(buyers.select(*join_key))
            )
            read_tasks = (
                partial(materialize, key_filter.keep(df), "history") for df in history
            )
            previous_unlinked, previous_buyers = run_concurrently(
                self.spark, read_tasks
            )

        unseen_buyers = buyers.join(previous_buyers, buyers.columns, "left_anti")
        append_tasks = [
            lambda: self._ownerless.append(batch_id, unlinked),
            lambda: self._buyers.append(batch_id, unseen_buyers),
        ]
        run_concurrently(self.spark, append_tasks)
        new_unlinked = self._ownerless.added_by(batch_id)
        new_buyers = self._buyers.added_by(batch_id)

        known_buyers = previous_buyers.union(new_buyers)
        placeholder_buyers = links.placeholder_buyers(new_unlinked, known_buyers)
        output_df = (
            batch_df.filter(f"link IS NOT NULL AND NOT ({links.LINKABLE})")
            .union(
                links.attach_buyers(
                    new_unlinked, known_buyers.union(placeholder_buyers)
                )
            )
            .union(links.attach_buyers(previous_unlinked, new_buyers))
        )
        unmatched_keys = links.placeholder_buyers(
            previous_unlinked, previous_buyers
        ).select(*join_key)
        self._linked_late.append(
            batch_id, unmatched_keys.intersect(new_buyers.select(*join_key).distinct())
        )
        self.table.append(batch_id, output_df)

    def read(self) -> DataFrame:
        batch_id = self.table.newest_batch()
        attempts = self.table.read(batch_id)
        linked_late = self._linked_late.read(batch_id)
        unmatched = attempts.filter(links.LINKABLE).join(
            linked_late, links.transaction_key(), "left_anti"
        )
        return attempts.filter(f"NOT ({links.LINKABLE})").unionByName(unmatched)
