"""Data quality reports on feature inputs: dropped, duplicate, defaulted and missing rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parsing import parse_number, parse_timestamp
from holdfast.functions.totals import AggregateSpec, named_columns
from holdfast.operators import links, payments
from holdfast.operators.population import population
from holdfast.schema import CHURN_TYPES, TRAIN, user_key
from holdfast.sources import roles
from holdfast.sources.tables import SourceTables


def _is_unparseable(column: str, parsed: Column) -> Column:
    return F.col(column).isNotNull() & parsed.isNull()


def _bad_value_rules() -> dict[str, Column]:
    """Return a predicate per table for values that the feature pipeline replaces with defaults."""
    return {
        roles.ROSTER.table: F.expr(
            f"cohort = '{TRAIN}' AND (churn_status IN {CHURN_TYPES}) IS NOT TRUE"
        ),
        roles.GENERATIONS.table: _is_unparseable(
            "created_at", parse_timestamp("created_at")
        )
        | _is_unparseable("credit_cost", parse_number("credit_cost"))
        | _is_unparseable("duration", parse_number("duration")),
        roles.SUBSCRIPTIONS.table: _is_unparseable(
            "subscription_start_date", parse_timestamp("subscription_start_date")
        ),
        roles.PURCHASES.table: F.expr("nanvl(purchase_amount_dollars, NULL) IS NULL"),
        roles.ATTEMPTS.table: F.expr("nanvl(amount_in_usd, NULL) IS NULL"),
        roles.QUIZZES.table: F.expr(
            f"coalesce({', '.join(roles.QUIZ_ANSWERS)}) IS NULL"
        ),
    }


def input_quality(tables: SourceTables) -> DataFrame:
    """Count null user ids, duplicates, unlisted users and invalid values per table and cohort."""
    bad_value_rules = _bad_value_rules()
    deduplicated_dfs = (
        tables.of(role)
        .groupBy("cohort", *role.columns)
        .agg(F.expr("count(*) AS copies"))
        .select(
            F.lit(role.table).alias("table_name"),
            *user_key(),
            "copies",
            bad_value_rules[role.table].alias("bad"),
        )
        for role in roles.ROLES
    )
    row_counts = AggregateSpec(
        sums={
            "row_count": "copies",
            "repeated_rows": "copies - 1",
            "bad_value_rows": "if(bad, copies, 0)",
        }
    )
    report_aggs = {
        "row_count": "sum(row_count)",
        "null_user_rows": "sum(if(user_id IS NULL, row_count, 0))",
        "repeated_rows": "sum(repeated_rows)",
        "users": "count(user_id)",
        "unlisted_users": "count(user_id) FILTER (WHERE NOT listed)",
        "shared_users": "count(user_id) FILTER (WHERE cohorts > 1)",
        "bad_value_rows": "sum(bad_value_rows)",
    }
    # Aggregation leaves one row per user, table and cohort, so no window partition exceeds 12 rows.
    on_roster = f"any(table_name = '{roles.ROSTER.table}')"
    return (
        reduce(DataFrame.union, deduplicated_dfs)
        .groupBy("table_name", *user_key())
        .agg(*row_counts.of_rows())
        .repartition("user_id")
        .selectExpr(
            "*",
            f"{on_roster} OVER (PARTITION BY user_id, cohort) AS listed",
            "count(*) OVER (PARTITION BY user_id, table_name) AS cohorts",
        )
        .groupBy("table_name", "cohort")
        .agg(*named_columns(report_aggs))
    )


def source_coverage(tables: SourceTables) -> DataFrame:
    """Count the users in each cohort and how many are missing from each source."""
    charges = payments.attempts_to_charges(tables.payment_attempts)
    sources = {
        "usage": tables.generations,
        "subscription": tables.subscriptions,
        "purchases": tables.purchases,
        "payments": payments.assign_charges(charges, links.buyers_of(tables.purchases)),
        "quiz": tables.quiz_answers,
    }
    users = population(tables.user_roster, tables.generations, tables.subscriptions)
    source_user_dfs = (
        table.selectExpr(*user_key(), f"'{name}' AS seen_in")
        for name, table in {**sources, "population": users}.items()
    )
    coverage = AggregateSpec(
        counts={
            "users": "true",
            **{f"no_{name}": f"NOT in_{name}" for name in sources},
            "no_data": " AND ".join(f"NOT in_{name}" for name in sources),
            "complete": " AND ".join(f"in_{name}" for name in sources),
        }
    )
    presence_flags = {
        f"in_{name}": f"any(seen_in = '{name}')" for name in (*sources, "population")
    }
    return (
        reduce(DataFrame.union, source_user_dfs)
        .groupBy(*user_key())
        .agg(*named_columns(presence_flags))
        .filter("in_population")
        .groupBy("cohort")
        .agg(*coverage.of_rows())
    )
