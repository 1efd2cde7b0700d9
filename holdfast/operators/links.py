"""Resolve payment attempts to users.

An attempt with a ``user_id`` keeps it. An *orphan* attempt (null ``user_id``) is attributed to
every user who has a purchase with the same transaction id in the same scope; those users are the
transaction's *buyers*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.totals import named_columns
from holdfast.operators.joins import salted_join
from holdfast.schema import COHORT_SCOPE, Scope

LINKABLE = "user_id IS NULL AND transaction_id IS NOT NULL"

LINKED_COLUMNS = (
    "cohort",
    "transaction_id",
    "user_id",
    "link",
    "amount_in_usd",
    "failure_code",
    "billing_address_country",
)


def transaction_key(scope: Scope = COHORT_SCOPE) -> list[str]:
    """Return the key columns that identify a transaction."""
    return ["transaction_id", *scope]


def orphan_transaction_id() -> Column:
    """Return a grouping key that is the transaction id for orphan attempts and null otherwise."""
    return F.expr("if(user_id IS NULL, transaction_id, NULL) AS transaction_id")


def buyers_of(purchases: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Return the distinct non-null (transaction, user) pairs in ``purchases``."""
    return (
        purchases.filter("transaction_id IS NOT NULL AND user_id IS NOT NULL")
        .select(*transaction_key(scope), "user_id")
        .distinct()
    )


def buyer_counts(buyers: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Count the ``buyers`` per transaction."""
    return buyers.groupBy(*transaction_key(scope)).agg(F.expr("count(*) AS buyers"))


def shared_transactions(buyers: DataFrame, scope: Scope = COHORT_SCOPE) -> DataFrame:
    """Return ``buyer_counts`` for the few transactions with more than one buyer."""
    return buyer_counts(buyers, scope).filter("buyers > 1")


def placeholder_buyers(orphan_attempts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return a null placeholder buyer for each transaction with orphan attempts and no buyer.

    Adding these rows to the buyers lets an inner join preserve unmatched attempts.
    """
    return (
        orphan_attempts.select(*buyers.columns)
        .unionByName(buyers)
        .groupBy(*transaction_key())
        .agg(F.expr("count(user_id) AS buyers"))
        .filter("buyers = 0")
        .selectExpr(*transaction_key(), "string(NULL) AS user_id")
    )


def with_initial_link(attempts: DataFrame) -> DataFrame:
    """Initialise ``link`` to ``own`` for attempts with a ``user_id`` and ``none`` otherwise."""
    link = F.expr("if(user_id IS NULL, 'none', 'own')")
    return attempts.withColumn("link", link).select(*LINKED_COLUMNS)


def attach_buyers(orphan_attempts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Join orphan attempts to ``buyers`` on the transaction key, returning one row per match.

    Salting handles skew from transactions with many attempts. Skew from transactions with many
    buyers is left to AQE, which can split skewed partitions on either side of an inner join.
    """
    attempt_columns = (
        column for column in LINKED_COLUMNS if column not in ("user_id", "link")
    )
    return (
        salted_join(orphan_attempts.select(*attempt_columns), buyers, transaction_key())
        .withColumn("link", F.expr("if(user_id IS NULL, 'none', 'purchase')"))
        .select(*LINKED_COLUMNS)
    )


def link_payments(attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Resolve each attempt's user and set ``link`` to ``own``, ``purchase`` or ``none``.

    An orphan attempt produces one row per buyer, or one row with a null user if it has no buyer.
    """
    orphan_attempts = attempts.filter(LINKABLE)
    buyers = buyers_of(purchases)
    joined = attach_buyers(
        orphan_attempts, buyers.union(placeholder_buyers(orphan_attempts, buyers))
    )
    return with_initial_link(attempts.filter(f"NOT ({LINKABLE})")).unionByName(joined)


def audit_links(attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Summarise linked and unlinked attempts per cohort and payment outcome."""
    totals = attempts.groupBy(
        "cohort",
        F.expr("if(failure_code IS NULL, 'paid', 'failed') AS outcome"),
        F.expr("user_id IS NOT NULL AS owned"),
        orphan_transaction_id(),
    ).agg(
        *named_columns({"tries": "count(*)", "usd": "sum(nanvl(amount_in_usd, NULL))"})
    )
    audit_aggs = {
        "attempts": "sum(tries)",
        "own_user": "sum(if(owned, tries, 0))",
        "linked": "sum(if(buyers > 0, tries, 0))",
        "unlinked": "sum(if(lost, tries, 0))",
        "ambiguous": "sum(if(buyers > 1, tries, 0))",
        "unlinked_share": "sum(if(lost, tries, 0)) / sum(tries)",
        "unlinked_usd": "coalesce(sum(usd) FILTER (WHERE lost), 0D)",
    }
    return (
        totals.join(
            buyer_counts(buyers_of(purchases)).hint("merge"), transaction_key(), "left"
        )
        .withColumn("lost", F.expr("NOT owned AND buyers IS NULL"))
        .groupBy("cohort", "outcome")
        .agg(*named_columns(audit_aggs))
    )
