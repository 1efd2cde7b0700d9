"""A persisted feature table that is updated incrementally, without rereading historical events."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.parsing import utc_month
from holdfast.operators import links, payments, purchases, signup, usage
from holdfast.operators.features import assemble
from holdfast.operators.joins import KeyFilter
from holdfast.operators.population import has_test_list, population
from holdfast.schema import user_join_key
from holdfast.session import run_concurrently
from holdfast.sources.batch_table import BatchTable, latest_per_key
from holdfast.sources.scratch import materialize
from holdfast.sources.settings import Tiers
from holdfast.sources.small import collect_small
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)


def _merge_usage(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*user_join_key(), "generation_type").agg(
        *usage.USAGE_TOTALS.merged()
    )


def _merge_purchases(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*user_join_key()).agg(*purchases.PURCHASE_TOTALS.merged())


def _build_transaction_filter(*dfs: DataFrame) -> KeyFilter:
    keys = (df.select(*links.transaction_key()).dropna() for df in dfs)
    return KeyFilter(reduce(DataFrame.union, keys))


class FeatureStore:
    """The feature table and the mergeable event aggregates it is derived from.

    Each update aggregates its new events and appends the results to the stored aggregates. It then
    identifies the affected users, recomputes only their features from the aggregates, and upserts
    them. Stored aggregates are filtered at read time, so only rows relevant to the update are
    shuffled or re-aggregated. The feature table commits last, so readers see the previous snapshot
    until the update completes.
    """

    def __init__(self, spark: SparkSession, folder: str, tiers: Tiers):
        self._spark = spark
        self._tiers = tiers
        self._usage = BatchTable(spark, f"{folder}/usage", _merge_usage)
        self._purchases = BatchTable(spark, f"{folder}/purchases", _merge_purchases)
        self._buyers = BatchTable(spark, f"{folder}/buyers", links.buyers_of)
        self._charges = BatchTable(spark, f"{folder}/charges", payments.merge_charges)
        self._rates = BatchTable(spark, f"{folder}/country_rates")
        self._features = BatchTable(
            spark, f"{folder}/features", latest_per_key(*user_join_key())
        )

    def updates(self) -> list[int]:
        """Return the IDs of the committed updates, oldest first."""
        return self._features.batches()

    def unfinished(self) -> list[int]:
        """Return the IDs of updates that started but did not commit (at most one)."""
        aggregate_tables = (self._usage, self._purchases, self._buyers, self._charges)
        started_ids = {
            batch_id for table in aggregate_tables for batch_id in table.batches()
        }
        return sorted(started_ids - set(self.updates()))

    def read(self, update: int | None = None) -> DataFrame:
        """Read the latest feature table, or its snapshot as of the given update."""
        return self._features.read(update)

    def apply(self, update: int, tables: SourceTables) -> bool:
        """Apply an update idempotently. Return False if it was already applied, otherwise True.

        Args:
            update: A monotonically increasing update ID.
            tables: The update's new usage, purchases and payment attempts, together with the full
                user list, subscriptions and quizzes, which must not change between updates.
        """
        applied_ids = self.updates()
        if update in applied_ids:
            return False
        if unfinished_ids := set(self.unfinished()) - {update}:
            raise ValueError(
                f"update {min(unfinished_ids)} stopped midway and must be applied first"
            )
        if update < max(applied_ids, default=update):
            raise ValueError(f"update {update} cannot follow update {max(applied_ids)}")
        self._summarize(update, tables)
        rows = (
            self._changed_rows(update, tables)
            if applied_ids
            else self._first_rows(update, tables)
        )
        self._features.append(update, rows)
        log.info("applied update %d", update)
        return True

    def _summarize(self, update: int, tables: SourceTables) -> None:
        charges = payments.attempts_to_charges(tables.payment_attempts, self._tiers)
        aggregates = {
            self._usage: usage.model_totals(usage.clean_usage(tables.generations)),
            self._purchases: purchases.purchase_totals(tables.purchases),
            self._charges: payments.merge_charges(charges),
            self._buyers: links.buyers_of(tables.purchases),
        }
        write_tasks = (
            partial(table.append, update, df) for table, df in aggregates.items()
        )
        run_concurrently(self._spark, write_tasks)

    def _first_rows(self, update: int, tables: SourceTables) -> DataFrame:
        charges = self._charges.read()
        buyers = self._buyers.read()
        self._rates.replace(update, payments.country_rates(charges, buyers))
        user_charges = payments.assign_charges(charges, buyers)
        usage_totals = self._usage.read()
        users = population(tables.user_roster, usage_totals, tables.subscriptions)
        return self._assemble(
            users, tables, usage_totals, self._purchases.read(), user_charges
        )

    def _changed_rows(self, update: int, tables: SourceTables) -> DataFrame:
        """Recompute features for the users affected by an update whose aggregates are stored.

        These are users with new rows, buyers of transactions with new payment attempts, and users
        whose billing country entered or left the high-risk list.
        """
        changes = (
            self._usage.added_by(update),
            self._purchases.added_by(update),
            self._add_payments(update),
            self._charges_whose_risk_changed(update),
        )
        user_filter = KeyFilter(
            reduce(DataFrame.union, (df.select(*user_join_key()) for df in changes))
        )
        usage_totals, purchase_totals, charges, buyers = (
            table.read(folded=False)
            for table in (self._usage, self._purchases, self._charges, self._buyers)
        )
        usage_totals = _merge_usage(user_filter.keep(usage_totals))
        purchase_totals = _merge_purchases(user_filter.keep(purchase_totals))
        buyers = materialize(links.buyers_of(user_filter.keep(buyers)), "buyers")
        charges = user_filter.keep(charges).union(
            _build_transaction_filter(buyers).keep(charges)
        )

        filtered_tables = tables.map_user_tables(user_filter.keep)
        user_sources = (usage_totals, filtered_tables.subscriptions)
        if has_test_list(tables.user_roster):
            user_sources = tuple(df.limit(0) for df in user_sources)
        users = population(filtered_tables.user_roster, *user_sources)
        return self._assemble(
            users,
            filtered_tables,
            usage_totals,
            purchase_totals,
            payments.assign_charges(charges, buyers),
        )

    def _add_payments(self, update: int) -> DataFrame:
        """Update country failure rates incrementally and return the new charges joined to users.

        A new buyer changes how many times a transaction's earlier attempts are counted, so for each
        transaction in the update, its old contribution to the totals is replaced with the new one.
        """
        new_charges = self._charges.added_by(update)
        new_buyers = self._buyers.added_by(update)
        transaction_filter = _build_transaction_filter(new_charges, new_buyers)
        read_tasks = (
            partial(
                materialize,
                transaction_filter.keep(table.read_before(update, folded=False)),
                "earlier",
            )
            for table in (self._charges, self._buyers)
        )
        old_charges, old_buyers = run_concurrently(self._spark, read_tasks)
        buyers = links.buyers_of(old_buyers.union(new_buyers))

        def compute_contribution(
            charges: DataFrame, transaction_buyers: DataFrame
        ) -> DataFrame:
            return payments.country_totals(
                charges, links.shared_transactions(transaction_buyers)
            )

        old_contribution = compute_contribution(
            old_charges, links.buyers_of(old_buyers)
        )
        totals = (
            compute_contribution(old_charges.union(new_charges), buyers)
            .union(
                old_contribution.selectExpr(
                    "cohort", "country", "-attempts", "-failures"
                )
            )
            .union(self._rates.read_before(update).select(*old_contribution.columns))
            .groupBy("cohort", "country")
            .agg(*payments.COUNTRY_TOTALS.merged())
        )
        self._rates.replace(update, payments.with_country_failure_rates(totals))
        return payments.assign_charges(new_charges, buyers)

    def _charges_whose_risk_changed(self, update: int) -> DataFrame:
        """Return charges, joined to users, from countries that entered or left the high-risk list."""
        high_risk = (
            self._rates.read_before(update)
            .union(self._rates.read())
            .filter("high_risk")
        )
        changed_countries = (
            high_risk.groupBy("cohort", "country")
            .count()
            .filter("count = 1")
            .drop("count")
        )
        charges = self._charges.read(folded=False)
        if changed_countries.isEmpty():
            return charges.limit(0)
        charges = materialize(KeyFilter(changed_countries).keep(charges), "charges")
        buyers = _build_transaction_filter(charges).keep(
            self._buyers.read(folded=False)
        )
        return payments.assign_charges(charges, buyers)

    def _assemble(
        self,
        users: DataFrame,
        tables: SourceTables,
        usage_totals: DataFrame,
        purchase_totals: DataFrame,
        user_charges: DataFrame,
    ) -> DataFrame:
        builders = [
            lambda: payments.build_payment_features(user_charges, self._rates.read()),
            lambda: purchases.purchase_features_from_totals(purchase_totals),
            lambda: signup.subscription_features(tables.subscriptions, self._tiers),
            lambda: signup.quiz_features(tables.quiz_answers),
            lambda: usage.usage_block(usage_totals),
        ]
        return assemble(users, run_concurrently(self._spark, builders))


def _get_load_watermarks(tables: SourceTables, cutoff: datetime) -> dict:
    """Return the latest ``loaded_at`` in microseconds per month; pre-cutoff loads use the key None."""
    month = F.when(F.col("loaded_at") >= cutoff, utc_month("loaded_at"))
    watermarks = (
        tables.load_times().groupBy(month).agg(F.max(F.unix_micros("loaded_at")))
    )
    return dict(collect_small(watermarks, "the list of load months"))


def apply_incremental_loads(
    store: FeatureStore, tables: SourceTables, cutoff: datetime
) -> None:
    """Apply all events loaded after the store's watermark, one UTC month at a time.

    A new store is initialised with a single batch of the events loaded before the cutoff. Each
    update's ID is its latest ``loaded_at`` in microseconds, so the store tracks its own watermark
    and an incremental run can start at any time between two loads.
    """

    def get_pending_events() -> SourceTables:
        applied_ids = store.updates()
        if not applied_ids:
            return tables
        return tables.where_events(
            F.col("loaded_at") > F.timestamp_micros(F.lit(applied_ids[-1]))
        )

    def apply_through(watermark: int) -> None:
        within_watermark = F.col("loaded_at") <= F.timestamp_micros(F.lit(watermark))
        store.apply(watermark, get_pending_events().where_events(within_watermark))

    for watermark in store.unfinished():
        apply_through(watermark)
    watermarks = _get_load_watermarks(get_pending_events(), cutoff)
    if not store.updates():
        watermarks.setdefault(None, min([0, *watermarks.values()]) - 1)
    for watermark in sorted(watermarks.values()):
        apply_through(watermark)
