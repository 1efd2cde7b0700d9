"""The six input table types (roles), and the rules for detecting them by header and file name."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.parsing import parse_number
from holdfast.schema import TEST, TRAIN


@dataclass(frozen=True)
class Role:
    """The definition of one input table type.

    Attributes:
        name: The short name used in catalogs and reports.
        table: The name of the source table.
        signature: The header columns that identify a file of this type.
        columns: The business columns with their SQL types.
        optional: The columns that a file may omit.
        ordered: True if the table is deduplicated to each user's first row (tables with
            ``row_seq``), False for an event log that uses every row (tables with ``loaded_at``).
    """

    name: str
    table: str
    signature: tuple[str, ...]
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    ordered: bool = False

    @property
    def required(self) -> list[str]:
        """The columns that a file of this type must have."""
        return [column for column in self.columns if column not in self.optional]

    @property
    def table_schema(self) -> str:
        """The DDL schema of the source table, including metadata columns."""
        ordering_ddl = "row_seq bigint" if self.ordered else "loaded_at timestamp"
        business_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )
        return f"{business_ddl}, cohort string, {ordering_ddl}"

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast string columns to their declared types. Unparseable numbers become null."""
        numeric_columns = (
            name for name, sql_type in self.columns.items() if sql_type == "double"
        )
        return raw_df.withColumns(
            {name: parse_number(name) for name in numeric_columns}
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


QUIZ_ANSWERS = (
    "frustration",
    "first_feature",
    "flow_type",
    "experience",
    "usage_plan",
    "role",
    "source",
    "team_size",
)

ROSTER = Role(
    name="users",
    table="user_roster",
    signature=("churn_status",),
    columns=_string_columns("user_id", "churn_status"),
    ordered=True,
)
GENERATIONS = Role(
    name="gens",
    table="generations",
    signature=("generation_id", "credit_cost", "generation_type"),
    columns=_string_columns(
        "user_id", "generation_id", "created_at", "status", "credit_cost"
    )
    | _string_columns("generation_type", "resolution", "duration"),
)
SUBSCRIPTIONS = Role(
    name="props",
    table="subscriptions",
    signature=("subscription_start_date", "subscription_plan"),
    columns=_string_columns(
        "user_id", "subscription_start_date", "subscription_plan", "country_code"
    ),
    ordered=True,
)
PURCHASES = Role(
    name="purch",
    table="purchases",
    signature=("purchase_type", "purchase_amount_dollars"),
    columns=_string_columns("user_id", "transaction_id", "purchase_type")
    | {"purchase_amount_dollars": "double"},
)
ATTEMPTS = Role(
    name="txn",
    table="payment_attempts",
    signature=("failure_code", "card_brand", "card_funding"),
    columns=_string_columns("transaction_id", "user_id")
    | {"amount_in_usd": "double"}
    | _string_columns("failure_code", "card_brand", "card_funding")
    | _string_columns("bank_country", "billing_address_country", "card_country")
    | _string_columns(
        "cvc_check", "card_3d_secure_support", "is_3d_secure_authenticated"
    )
    | _string_columns("digital_wallet", "is_business", "is_virtual", "is_prepaid"),
    optional=("user_id",),
)
QUIZZES = Role(
    name="quizzes",
    table="quiz_answers",
    signature=("frustration", "first_feature", "flow_type"),
    columns=_string_columns("user_id", *QUIZ_ANSWERS),
    ordered=True,
)

# In priority order: a header that matches several signatures gets the first matching role.
ROLES = (ROSTER, GENERATIONS, SUBSCRIPTIONS, PURCHASES, ATTEMPTS, QUIZZES)

# Every role is required in both cohorts, except the test roster, as test users can be inferred.
REQUIRED_INPUTS = tuple(
    (cohort, role.name)
    for cohort in (TRAIN, TEST)
    for role in ROLES
    if (cohort, role) != (TEST, ROSTER)
)

# Substrings of a lowercased file name that identify the file's cohort.
COHORT_MARKERS = {TRAIN: "train_", TEST: "test_"}

# Substrings of a lowercased file name that identify a run's output rather than an input.
OUTPUT_MARKERS = ("predictions", "submission")


def detect_role(header: Collection[str]) -> Role | None:
    """Return the first role whose signature matches the header, or None."""
    return next((role for role in ROLES if set(role.signature) <= set(header)), None)
